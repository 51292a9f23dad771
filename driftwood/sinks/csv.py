"""CSV objects in the dialect of Python's ``csv`` module.

Fields are quoted only when they hold the delimiter, a double quote, CR or
LF; quotes are doubled; spaces are kept. Every column is written as text the
caller has already formatted, so the file does not depend on Spark's number
and time formatting.

Fields keep their line breaks exactly, whether CR, LF or CRLF. Lines of a single
object end in CRLF; lines of output in several parts end in LF, as Spark's
writer turns a line feed inside a field into the line end. Readers name the line
end for the same reason: when it is detected, a CRLF inside a field becomes LF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.runtime import shared_root

#: Line ends of a single object and of output in several parts.
OBJECT_LINE_END, PARTS_LINE_END = "\r\n", "\n"

# Stands for NULL on write and read; chosen so no real field equals it.
_NULL_MARK = "\u0000NULL\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "lineSep": PARTS_LINE_END,
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string (formatting is the caller's business)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def csv_field(c: Column) -> Column:
    """One field: quoted, with doubled quotes, when it holds , " CR or LF."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(columns: Sequence[str]) -> Column:
    """A CSV record (without line end) of the given columns."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    single_object: bool = False,
    header_when_empty: bool = False,
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as CSV text at ``path``, replacing what was there.

    ``single_object`` writes one part file whose records are encoded by
    column expressions and written as text lines ending in CRLF, so field
    contents are kept byte for byte (a newline inside a quoted field stays
    a newline); with ``order_by`` the rows are globally sorted, the sort
    runs distributed and only the final concatenating write is one task. With no rows
    that object is empty text, without a header, unless
    ``header_when_empty``. Otherwise Spark's CSV writer writes one part per
    task, each with its header, in the same dialect. ``columns`` picks the
    written columns (default all), so a sort key need not be written.
    """
    spark = df.sparkSession
    columns = list(columns or df.columns)
    if not single_object:
        out = df.orderBy(*order_by) if order_by else df
        as_text(out.select(*columns)).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
        return
    header = ",".join(c if not any(ch in c for ch in ',"\r\n') else '"' + c.replace('"', '""') + '"'
                      for c in columns)
    if df.isEmpty():
        rows = [(header,)] if header_when_empty else []
        spark.createDataFrame(rows, "value string").coalesce(1).write.mode("overwrite").text(path)
        return
    sort_cols = [f"_s{i}" for i in range(len(order_by))]
    body = df.select(
        F.lit(1).alias("_part"),
        *[F.col(c).alias(s) for c, s in zip(order_by, sort_cols)],
        csv_line(columns).alias("value"),
    )
    head = spark.range(1).select(
        F.lit(0).alias("_part"),
        *[F.lit(None).cast(body.schema[s].dataType).alias(s) for s in sort_cols],
        F.lit(header).alias("value"),
    )
    lines = head.unionByName(body).orderBy("_part", *sort_cols).select("value")
    # Sort in parallel and keep the sorted ranges (a reliable checkpoint in
    # the shared folder); the single writing task then only concatenates
    # them in range order instead of sorting every range itself.
    shared_root(spark)
    lines.checkpoint(eager=True).coalesce(1).write.mode("overwrite").option("lineSep", OBJECT_LINE_END).text(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None, line_end: str | None = None) -> DataFrame:
    """Read CSV with every column as text; an empty field is the empty string.

    Quoted fields may span lines, so a file is read by one task; large inputs
    come in many files. ``columns`` fixes the schema (all strings), skips schema
    inference and must match the header of every file. ``line_end`` is what ends
    a line; without it, it is detected and a CRLF inside a field becomes LF. CSV
    has no NULL, so an absent field reads as the empty string too.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if line_end:
        reader = reader.option("lineSep", line_end)
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    df = reader.csv(path)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
