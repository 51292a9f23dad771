"""File sources: JSON and XML documents, JSON lines, CSV text.

Whole-document formats are read one document per task, so large inputs
should be many files; line-oriented formats split within files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_records(spark: SparkSession, path: str, array_field: str, record_schema: str) -> DataFrame:
    """One row per element of the top-level array ``array_field`` of each JSON document.

    The record schema is declared, so no inference pass runs and field
    order is kept; ``source_file`` and ``record_index`` say where each
    record came from.
    """
    docs = (
        spark.read.schema(f"`{array_field}` array<struct<{record_schema}>>")
        .option("multiLine", "true")
        .json(path)
        .select(F.input_file_name().alias("source_file"), F.col(f"`{array_field}`"))
    )
    return docs.select("source_file", F.posexplode(f"`{array_field}`").alias("record_index", "_r")).select(
        "source_file", "record_index", "_r.*")


def read_xml_records(spark: SparkSession, path: str, row_tag: str, record_schema: str) -> DataFrame:
    """One row per ``row_tag`` element of the XML documents under ``path``.

    Surrounding spaces are kept so attributes stay as written; elements not
    declared in ``record_schema`` (sibling header blocks) are not read.
    """
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .schema(record_schema)
        .load(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One unparsed ``value`` per line of the text files under ``path``."""
    return spark.read.text(path)
