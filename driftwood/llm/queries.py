"""The operators applied to the tables of a folder, each over its whole table.

Every function takes the session and the folder that holds ``<table>.parquet``
and returns the operator's result with its texts, ids or spans condensed to a
few columns that can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import bpe, decontaminate, filter_audit, html_text, knn_join, language_id, line_dedup, near_dup, sharding, substring_dedup, token_files, url_filter, whitening
from driftwood.llm.storage import Scratch
from driftwood.runtime import configure, read_table

RANK_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: The id that ends a document in the token files.
END_ID = 0

URL_RULES = (
    url_filter.ListedRule("org", "/", "allow"),
    url_filter.ListedRule("example.org", "/es/", "block"),
    url_filter.ListedRule("example.org", "/en/1", "block"),
    url_filter.ListedRule("com", "/fr/", "allow"),
    url_filter.ListedRule("com", "/de/", "block"),
)


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _session(spark: SparkSession) -> SparkSession:
    """Session settings, with Arrow batches small enough for long texts."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def best_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product for every 50th vector, among all vectors."""
    scratch = Scratch(_session(spark), "knn_join")
    vectors = knn_join.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    found = knn_join.knn_join(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5, scratch.keep)
    return found


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """BPE ids of every document and their decoding, as counts and checksums."""
    tokens = bpe.read_ranks(_session(spark), _tokenizer_file(RANK_FILE, tokenizer_dir))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(documents, tokens).drop("text"), tokens)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_dup.near_duplicates(read_table(_session(spark), tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's place and checksum."""
    with open(_tokenizer_file(TOKENIZER_FILE, tokenizer_dir), encoding="utf-8") as file:
        definition = file.read()
    path = Scratch(_session(spark), "token_files").path()
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), definition, path, END_ID)
    return token_files.ids_checksum(token_files.read_token_files(spark, path))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by listed rules, else by rules mined from labelled pages.

    A page's URL names the document that it shows by the last number of its
    path; that document's label is the page's. Toxic or low-quality counts as
    unwanted.
    """
    pages = read_table(_session(spark), tables_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_filter.url_path(F.col("url")), r"(\d+)[^/\d]*$", 1).try_cast("long")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    tokens = url_filter.url_tokens(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url")))
    labelled = pages.select(shown.alias("doc_id"), tokens.alias("tokens")).join(labels, "doc_id").select("tokens", "unwanted")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.mine_rules(labelled)).drop("url")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal size."""
    scratch = Scratch(_session(spark), "sharding")
    records = scratch.keep(sharding.record_keys(read_table(spark, tables_dir, "documents")))
    placed = sharding.assign_shards(records, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier three-line windows."""
    documents = read_table(_session(spark), tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents, Scratch(spark, "line_dedup"), removed="removed_lines")


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold an item of the benchmark, with the item and how much of it was found."""
    documents = read_table(_session(spark), tables_dir, "documents")
    return decontaminate.find_leaks(documents, read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that learn from three quarters of them."""
    documents = read_table(_session(spark), tables_dir, "documents")
    models = language_id.fit_models(documents.filter(~language_id.held_out(F.col("doc_id"))))
    judged = language_id.identify_languages(documents.select("doc_id", "text"), models)
    return judged.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(_session(spark), tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors on their 32 leading components, one row per vector and component."""
    scratch = Scratch(_session(spark), "whitening")
    vectors = scratch.keep(whitening.fixed_point_vectors(read_table(spark, tables_dir, "embeddings")))
    parts = F.arrays_zip("whitened", "explained")
    rows = whitening.whiten(vectors, scratch).select("vec_id", "n", "deviation", "identity_error", F.posexplode(parts).alias("position", "part"))
    return rows.select("vec_id", (F.col("position") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can run."""
    scratch = Scratch(_session(spark), "filter_audit")
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), scratch)


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    documents = read_table(_session(spark), tables_dir, "documents")
    return substring_dedup.remove_repeated_strings(documents, Scratch(spark, "substring_dedup")).drop("kept")
