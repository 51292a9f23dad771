"""Document collections."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def wait_for_rows(read: Callable[[], DataFrame], timeout_s: float = 300, poll_s: float = 10) -> int:
    """Row count of the source once it holds rows, polling every ``poll_s`` seconds.

    A missing source counts as empty. Raises :class:`TimeoutError` when the
    source is still empty after ``timeout_s`` seconds.
    """
    deadline = time.monotonic() + timeout_s
    while True:
        try:
            n = read().count()
        except AnalysisException:
            n = 0
        if n > 0:
            return n
        if time.monotonic() + poll_s > deadline:
            raise TimeoutError(f"source still empty after {timeout_s:.0f} s")
        time.sleep(poll_s)


def read_document_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A collection dumped as JSON lines, read with a declared schema.

    Missing fields read as NULL. A field declared as a string keeps a nested
    object as its raw JSON text, so keys the schema does not name survive.
    """
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").json(path)


def write_document_collection(docs: DataFrame, path: str) -> None:
    """Replace the collection at ``path`` with ``docs`` as JSON lines; times keep microseconds."""
    docs.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
