"""Log files, document loads and pruned reads: what was read, skipped or set aside."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from driftwood import runtime
from driftwood.functions.jsonfields import json_object
from driftwood.jobs import documents as document_jobs
from driftwood.jobs.sensors import clean_log_files
from driftwood.plans import documents
from driftwood.plans.warehouse import SessionWarehouse
from driftwood.sinks.csv import OBJECT_LINE_END, PARTS_LINE_END, read_csv_text, write_csv

# Made-up texts with every kind of line break.
FIELDS = ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "end\r\n", 'q"x, y', " pad ", "", "\\", '\\"']


@pytest.mark.parametrize(("single_object", "line_end"), [(True, OBJECT_LINE_END), (False, PARTS_LINE_END)])
def test_line_breaks_in_fields_survive(spark, tmp_path, single_object, line_end):
    rows = spark.createDataFrame([(str(i), text, "z") for i, text in enumerate(FIELDS)], "i string, text string, z string")
    write_csv(rows, str(tmp_path / "csv"), single_object=single_object)
    back = read_csv_text(spark, str(tmp_path / "csv"), rows.columns, line_end)
    assert {r["i"]: (r["text"], r["z"]) for r in back.collect()} == {str(i): (text, "z") for i, text in enumerate(FIELDS)}


def _write_log(folder, lines, files):
    """Spread made-up log lines over CSV files, each with the header."""
    os.makedirs(folder)
    for i in range(files):
        with open(f"{folder}/{i}.csv", "w", newline="") as out:
            out.write("\n".join(["reading_id,room_id,noted_date,temp,out/in", *lines[i::files]]) + "\n")


def test_split_over_files_does_not_change_the_clean_log(spark, tmp_path):
    lines = [f'"r,{i}\n""x""\r\n",,2025-03-{i % 7 + 1:02d} 10:00:00,{i}.5,In' for i in range(40)]
    lines += [lines[20], "x,room,31-02-2025 10:00,7,In", "y,room,2025-03-01 10:00:00,7,Out"]
    results = []
    for files in (1, 5):
        _write_log(str(tmp_path / str(files)), lines, files)
        results.append(sorted(tuple(r[:5]) for r in clean_log_files(spark, str(tmp_path / str(files)), "\n").fillna("NULL").collect()))
    assert results[0] == results[1]
    # 41 readings: the 5th and 95th percentiles are 2.5 and 37.5, and 20.5 comes twice.
    assert len(results[0]) == 35 and results[0][0][:2] == ('r,10\n"x"\r\n', "NULL")


def test_every_document_is_accounted_for(spark):
    # Made-up bodies, each with the expected status and number of records.
    pets = [
        ('{"pets": [{"name": "a"}, {}]}', "loaded", 2), (' \n{"pets": []} ', "loaded", 0), ('{"pets": [{}, 1, null]}', "loaded", 1),
        ('{"pets": [{"name": "a"}', "malformed", 0), ('{"pets": []} tail', "malformed", 0), ('{"pets": []}] tail', "malformed", 0),
        ('{"pets": []}} tail', "malformed", 0), ('{"pets": []}, {}', "malformed", 0), ("", "malformed", 0), (None, "malformed", 0),
        ("[]", "wrong_shape", 0), ("null", "wrong_shape", 0), ('"pets"', "wrong_shape", 0), ('{"pets": {}}', "wrong_shape", 0), ('{"pets": null}', "wrong_shape", 0),
    ]
    foods = [
        ("<nutrition><food/><x><food/></x><food>a</food></nutrition>", "loaded", 2), ("<nutrition/>", "loaded", 0),
        ('<?xml version="1.0" encoding="ISO-8859-1"?><nutrition><food>\u6f22</food></nutrition>', "loaded", 1),
        ("<nutrition><food/>", "malformed", 0), ("<nutrition/> tail", "malformed", 0), ("<nutrition/><nutrition/>", "malformed", 0),
        ("", "malformed", 0), (None, "malformed", 0), ("<a>&b;</a>", "malformed", 0), ("<foods><food/></foods>", "wrong_shape", 0),
    ]
    tables = [spark.createDataFrame([(i, f"{i}.txt", row[0]) for i, row in enumerate(rows)], "doc_id long, file_name string, body string") for rows in (pets, foods)]
    found = {(r["source"], r["doc_id"]): (r["status"], r["records"], r["body"]) for r in documents.load_log(*tables).collect()}
    for source, rows in (("pets", pets), ("foods", foods)):
        for i, (body, status, records) in enumerate(rows):
            assert found.pop((source, i)) == (status, records, None if status == "loaded" else body), body
    assert not found


def test_logged_records_add_up_to_the_loaded_tables(spark, sf001):
    records = dict(document_jobs.document_load_log(spark, sf001).groupBy("source").agg(F.sum("records")).collect())
    assert records == {"pets": document_jobs.pets_json_to_table(spark, sf001).count(), "foods": document_jobs.foods_xml_to_table(spark, sf001).count()}


def test_json_object_refuses_text_after_its_end(spark):
    runtime.configure(spark)
    texts = spark.createDataFrame([('{"a": 1}',), ('{"a": 1}] x',), ('{"a": 1}} x',), ('{"a": 1}, 2',)], "text string")
    assert [r[0] for r in texts.select(json_object(F.col("text")).isNotNull()).collect()] == [True, False, False, False]


def test_range_read_skips_files_of_other_dates(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "stored_sessions.parquet"))
    warehouse = SessionWarehouse(runtime.configure(spark), runtime.run_dir(spark, "test"))
    warehouse.seed(stored)
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    dates = stored.groupBy(F.to_date("start_time").alias("d")).count().collect()
    inside = [r["count"] for r in dates if first <= r["d"] <= last]
    found = warehouse.range_read(first, last).first()
    assert (found["sessions"], found["dates_read"], found["dates_skipped"]) == (sum(inside), len(inside), len(dates) - len(inside))
    files = {os.path.join(folder, name) for folder, _, names in os.walk(warehouse.table_path) for name in names if name.endswith(".parquet")}
    assert found["files_read"] + found["files_skipped"] == len(files)
    assert found["files_read"] == sum("start_date=2025-03-" in file for file in files)
    assert warehouse.range_read(dt.date(1990, 1, 1), dt.date(1990, 1, 2)).first()[:4] == (0, 0, len(dates), 0)
