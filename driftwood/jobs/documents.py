"""Document jobs: XML nutrition records and JSON pet records to flat tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from driftwood import runtime
from driftwood.plans import documents
from driftwood.sinks.tables import append_rows, replace_table

log = logging.getLogger(__name__)

FOOD_KEYS = ["doc_id", "food_index"]


def _foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = runtime.read_table(runtime.configure(spark), tables_dir, "food_docs")
    return documents.flatten_foods(docs)


def foods_xml_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the food records of the XML documents and replace the target table."""
    path = runtime.published_path(spark, "foods")
    table = replace_table(_foods(spark, tables_dir), path)
    log.info("loaded %d food rows into %s", table.count(), path)
    return table


def foods_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five food records in document order."""
    foods = _foods(spark, tables_dir).select("doc_id", "food_index", "name", "manufacturer")
    return documents.first_records(foods, FOOD_KEYS, 5)


def pets_json_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the pet records of the JSON documents and replace the target table."""
    docs = runtime.read_table(runtime.configure(spark), tables_dir, "pet_docs")
    path = runtime.published_path(spark, "pets")
    return replace_table(documents.flatten_pets(docs), path)


def document_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every JSON and XML document of a load; those set aside go to a quarantine with their text."""
    runtime.configure(spark)
    pets, foods = (runtime.read_table(spark, tables_dir, name) for name in ("pet_docs", "food_docs"))
    folder = runtime.run_dir(spark, "document_load_log")
    load = runtime.cut_lineage(documents.load_log(pets, foods), f"{folder}/log")
    append_rows(load.filter("status <> 'loaded'"), f"{folder}/quarantine")
    return load.drop("body")
