"""Continuous decoding of a topic into a typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftwood.plans import topics


def start_event_ingest(records: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Decode streaming topic records and append them to a Parquet table.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in ``checkpoint``, so after a restart the stream goes
    on where it stopped and no record is written twice.
    """
    writer = (
        topics.decode_events(records)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
