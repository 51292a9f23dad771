"""A training corpus from raw documents, in five stages.

Every stage takes the session, the documents that the stage before it kept,
and the folder of the input tables. All but the last return the columns of
``documents``. Each stage's result is written as Parquet before the next one
reads it, so a stage can be repeated without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import bpe, decontaminate, language_id, line_dedup, near_dup
from driftwood.llm.queries import RANK_FILE
from driftwood.llm.storage import Scratch
from driftwood.runtime import configure, read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the learned languages."""
    models = language_id.fit_models(docs)
    return language_id.identify_languages(docs, models).filter("NOT rejected").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that stood in an earlier document, and documents of which nothing is left; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_repeated_lines(docs, Scratch(spark, "corpus_pipeline_lines"), drop_emptied=True)
    if "n_chars" in cleaned.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_dup.near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, and whether they decode to the very bytes of the text."""
    tokens = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = bpe.decode(bpe.encode(docs, tokens), tokens)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("exact", exact).drop("decoded")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        done = scratch.keep(stage(spark, docs, sf_dir))
        scratch.drop(docs)
        docs = done
    return docs
