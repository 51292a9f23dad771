"""How filters interact: what each removes, in every order in which they can run.

Documents are first condensed to mask cells: one row per part of the corpus and
set of filters that its documents fail, with counts. A recursive query then
extends filter prefixes by unused letters; every row carries a cell and the
filters applied so far, so each level of the recursion emits the metrics of that
step without looking at a document again.

Null and empty texts have no words and count as equal to each other. A null part
counts as the empty string. Of rows that repeat a ``doc_id`` and its text, one
counts as the original and the others as its copies. Documents without labels, or
with null ones, are neither good nor toxic; of repeated labels one that says so is
enough. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import Scratch

#: The letter of the filter for copies, which compares documents with each other.
COPY = "E"

_STEPS = """
WITH RECURSIVE steps MAX RECURSION LEVEL {levels} AS (
    SELECT part, failed, documents, good, toxic, '' AS prefix, 0 AS applied, 0 AS bit FROM {{cells}}
    UNION ALL
    SELECT part, failed, documents, good, toxic, concat(prefix, next.letter), applied | bit, next.bit
    FROM steps LATERAL VIEW explode(filter({filters}, f -> (applied | bit) & f.bit = 0)) AS next
)
SELECT part, prefix,
    sum(if(failed & (applied | bit) = 0, documents, 0)) AS kept,
    sum(if(failed & bit != 0 AND failed & applied = 0, documents, 0)) AS removed,
    sum(if(failed & bit != 0 AND failed & applied != 0, documents, 0)) AS redundant,
    sum(if(failed = bit, documents, 0)) AS unique_fails,
    sum(if(failed & bit != 0 AND failed & applied = 0, good, 0)) AS good_lost,
    sum(if(failed & bit != 0 AND failed & applied = 0, toxic, 0)) AS toxic_lost
FROM steps WHERE prefix != '' GROUP BY part, prefix
"""


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The filters that look at one document: too short, repetitive, shouting, odd characters."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def mask_cells(documents: DataFrame, labels: DataFrame, scratch: Scratch, part: str = "source") -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed, documents, good, toxic``.

    ``failed`` has one bit per letter, ``A`` the lowest. Copies are found with one
    minimum per distinct text, aggregated before the shuffle, so a text that a
    third of all documents share costs one row per task: every document counts as
    a copy at first, then the first of each text moves to the cell without that bit.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda word: word != "").alias("words"),
    )
    failures = text_failures(F.col("text"), F.col("words"))
    bits = reduce(lambda a, b: a.bitwiseOR(b), [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())])
    judged = split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"), bits.alias("failed"))
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).cast("long").alias("toxic"),
    )
    labelled = scratch.keep(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]))

    copy = 1 << len(failures)
    row = F.struct("doc_id", "part", "failed", "good", "toxic")
    firsts = labelled.groupBy("text_key").agg(F.min(row).alias("first")).select("first.*")
    moved = [
        labelled.select("part", (F.col("failed") + copy).alias("failed"), F.lit(1).alias("sign"), "good", "toxic"),
        firsts.select("part", (F.col("failed") + copy).alias("failed"), F.lit(-1).alias("sign"), "good", "toxic"),
        firsts.select("part", "failed", F.lit(1).alias("sign"), "good", "toxic"),
    ]
    return reduce(DataFrame.union, moved).groupBy("part", "failed").agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("good")).alias("good"), F.sum(F.col("sign") * F.col("toxic")).alias("toxic")
    )


def audit_orders(cells: DataFrame, letters: str, scratch: Scratch) -> DataFrame:
    """The metrics of every step of every order of ``letters`` over stored ``cells``.

    A prefix is worked out once for all orders that begin with it. ``shapley`` is
    what a filter removes, summed over all orders. The recursion makes a few hundred
    rows per cell, whatever the number of documents; Spark's limit on the
    rows of a recursion is lifted while it runs, as the parts of a corpus may be many.
    """
    spark = cells.sparkSession
    filters = "array({})".format(", ".join(f"named_struct('letter', '{letter}', 'bit', {1 << i})" for i, letter in enumerate(letters)))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        steps = scratch.keep(spark.sql(_STEPS.format(levels=len(letters) + 1, filters=filters), cells=cells))
    finally:
        spark.conf.set(limit, before)

    step = F.length("prefix")
    orders_with = F.element_at(F.array(*[F.lit(factorial(len(letters) - n)) for n in range(1, len(letters) + 1)]), step)
    share = F.sum(F.col("removed") * orders_with).over(Window.partitionBy("part", F.right("prefix", F.lit(1))))
    orders = steps.filter(step == len(letters)).select("part", F.col("prefix").alias("filter_order"))
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    orders = orders.withColumn("prefix", F.substr("filter_order", F.lit(1), F.col("step")))
    return orders.join(steps.withColumn("shapley", share), ["part", "prefix"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(documents: DataFrame, labels: DataFrame, scratch: Scratch, part: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step; ``labels`` has ``doc_id, quality, toxic``."""
    return audit_orders(scratch.keep(mask_cells(documents, labels, scratch, part)), "ABCD" + COPY, scratch)
