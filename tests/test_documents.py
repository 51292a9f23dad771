"""Document flattening checked against Python's own XML and JSON parsers, document by document."""

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from driftwood.jobs import documents as jobs
from driftwood.plans import documents

_PATHS = [("name", "name", None), ("manufacturer", "mfr", None), ("serving_value", "serving", None),
          ("serving_units", "serving", "units"), ("calories_total", "calories", "total"),
          ("calories_fat", "calories", "fat"), ("total_fat", "total-fat", None),
          ("saturated_fat", "saturated-fat", None), ("cholesterol", "cholesterol", None),
          ("sodium", "sodium", None), ("carb", "carb", None), ("fiber", "fiber", None),
          ("protein", "protein", None), ("vitamin_a", "vitamins/a", None), ("vitamin_c", "vitamins/c", None),
          ("calcium", "minerals/ca", None), ("iron", "minerals/fe", None)]


def _expected_foods(rows):
    out = []
    for r in rows:
        root = ET.fromstring(r["body"].encode("utf-8"))
        for i, food in enumerate(root.findall("food")):
            vals = []
            for _, path, attr in _PATHS:
                el = food.find(path)
                if el is None:
                    vals.append(None)
                elif attr is not None:
                    vals.append(el.get(attr))
                else:
                    text = (el.text or "").strip()
                    vals.append(text or None)
            out.append((r["doc_id"], i, *vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_foods_match_python_xml(spark, data_root, sf):
    path = os.path.join(data_root, sf)
    rows = pq.read_table(os.path.join(path, "food_docs.parquet")).to_pylist()
    got = sorted((tuple(r) for r in jobs.foods_xml_to_table(spark, path).collect()), key=repr)
    assert got == _expected_foods(rows)


def test_foods_edge_records(spark):
    # Made-up nutrition documents: a single record, padding, an empty element,
    # a missing group, a serving without units and an escaped ampersand.
    body = ('<?xml version="1.0"?><nutrition><daily-values><sodium units="mg">2400</sodium></daily-values>'
            '<food><name>  Fish &amp; Chips </name><mfr></mfr><serving>11</serving>'
            '<calories total=" 4.5 " fat="1"/><vitamins><a>1</a><c/></vitamins></food></nutrition>')
    docs = spark.createDataFrame([(7, "f.xml", body)], "doc_id bigint, file_name string, body string")
    r = documents.flatten_foods(docs).collect()
    assert len(r) == 1
    row = r[0].asDict()
    assert row["name"] == "Fish & Chips" and row["manufacturer"] is None
    assert row["serving_value"] == "11" and row["serving_units"] is None
    assert row["calories_total"] == " 4.5 " and row["vitamin_c"] is None and row["calcium"] is None


def test_preview_is_first_five(spark, sf001):
    got = [(r["doc_id"], r["food_index"]) for r in jobs.foods_preview(spark, sf001).collect()]
    allrows = sorted((r["doc_id"], r["food_index"]) for r in jobs.foods_xml_to_table(spark, sf001).collect())
    assert sorted(got) == allrows[:5]


def _expected_pets(rows):
    out = []
    for r in rows:
        for i, p in enumerate(json.loads(r["body"]).get("pets") or []):
            foods = p.get("favFoods")
            joined = ", ".join(str(x) for x in foods if x is not None) if isinstance(foods, list) else None
            owner = p.get("owner") if isinstance(p.get("owner"), dict) else {}
            out.append((r["doc_id"], i, p.get("name"), p.get("species"), joined, p.get("birthYear"),
                        p.get("photo"), owner.get("name"), owner.get("city")))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pets_match_python_json(spark, data_root, sf):
    path = os.path.join(data_root, sf)
    rows = pq.read_table(os.path.join(path, "pet_docs.parquet")).to_pylist()
    got = sorted((tuple(r) for r in jobs.pets_json_to_table(spark, path).collect()), key=repr)
    assert got == _expected_pets(rows)
