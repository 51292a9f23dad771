"""File readers against the table-held documents they mirror."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from driftwood.functions.text import strip_space
from driftwood.plans import documents
from driftwood.sinks.csv import read_csv_text, write_csv
from driftwood.sources.files import read_json_records, read_lines, read_xml_records
from tests.oracle import rows_of


def _write_docs(src, out_dir, suffix):
    os.makedirs(out_dir)
    for r in pq.read_table(src).to_pylist():
        with open(os.path.join(out_dir, f"doc-{r['doc_id']:05d}.{suffix}"), "w", encoding="utf-8") as f:
            f.write(r["body"])


def test_json_files_match_table_documents(spark, sf001, tmp_path):
    folder = str(tmp_path / "pets")
    _write_docs(os.path.join(sf001, "pet_docs.parquet"), folder, "json")
    from_files = read_json_records(spark, folder, "pets", documents.PET_RECORD)
    from_files = from_files.select("name", "species", "birthYear", "photo", F.col("owner.name"), F.col("owner.city"))
    table = documents.flatten_pets(spark.read.parquet(os.path.join(sf001, "pet_docs.parquet")))
    assert rows_of(from_files) == rows_of(table.select("name", "species", "birthYear", "photo", "`owner.name`",
                                                       "`owner.city`"))


def test_xml_files_match_table_documents(spark, sf001, tmp_path):
    folder = str(tmp_path / "foods")
    _write_docs(os.path.join(sf001, "food_docs.parquet"), folder, "xml")
    recs = read_xml_records(spark, folder, "food", documents.FOOD_RECORD)
    got = recs.select(F.nullif(strip_space(F.col("name")), F.lit("")).alias("name"),
                      F.col("calories._total").alias("t"))
    want = documents.flatten_foods(spark.read.parquet(os.path.join(sf001, "food_docs.parquet")))
    assert rows_of(got) == rows_of(want.select("name", F.col("calories_total").alias("t")))


def test_lines_and_csv_round_trip(spark, sf001, tmp_path):
    readings = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    path = str(tmp_path / "readings.csv")
    write_csv(readings, path)
    back = read_csv_text(spark, path, readings.columns)
    assert rows_of(back) == rows_of(readings.fillna(""))
    header = ",".join(readings.columns)
    lines = read_lines(spark, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert lines.filter(F.col("value") == header).count() == len(files)


def test_document_dump_round_trip(spark, sf001, tmp_path):
    from driftwood.sources.documents import read_document_dump, write_document_collection
    docs = spark.read.parquet(os.path.join(sf001, "session_docs.parquet"))
    path = str(tmp_path / "session_docs.jsonl")
    write_document_collection(docs, path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    assert rows_of(read_document_dump(spark, path, schema)) == rows_of(docs)


def test_device_object_kept_as_text(spark, tmp_path):
    from driftwood.sources.documents import read_document_dump
    # Made-up document dump with a nested device object holding an unknown key.
    path = tmp_path / "docs.jsonl"
    path.write_text('{"session_id": "s1", "device": {"type": "mobile", "extra": {"k": 1}}}\n{"session_id": "s2"}\n')
    rows = read_document_dump(spark, str(path), "session_id string, device string").orderBy("session_id").collect()
    assert '"extra"' in rows[0]["device"] and rows[1]["device"] is None
