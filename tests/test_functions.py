"""Column functions against brute-force Python versions on generated inputs."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from driftwood.functions.arrays import clean_array, join_array
from driftwood.functions.numeric import parse_decimal_number
from driftwood.functions.text import lower_or_default, normalize_label, strip_space
from driftwood.functions.timefmt import duration_minutes, format_utc_iso, parse_iso_instant

_SPACES = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", " ", " ", " ",
           " ", "　", "​", "﻿"]


def test_strip_matches_python(spark):
    rng = random.Random(7)
    values = []
    for _ in range(400):
        core = "".join(rng.choice("ab Ü_​" + "".join(_SPACES[:3])) for _ in range(rng.randint(0, 6)))
        left = "".join(rng.choice(_SPACES) for _ in range(rng.randint(0, 3)))
        right = "".join(rng.choice(_SPACES) for _ in range(rng.randint(0, 3)))
        values.append(left + core + right)
    values += [None, "", "   "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["s"] for r in df.select("i", strip_space(F.col("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else v.strip()), repr(v)


def _expected_instant(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", s):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def test_iso_parsing_matches_python(spark):
    rng = random.Random(11)
    values = []
    for _ in range(600):
        y, mo, d = rng.randint(1999, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice(["T", " ", "t", "  "])
        frac = rng.choice(["", "", ".1", ".123", ".123456", ".1234567"])
        zone = rng.choice(["", "Z", "+03:00", "-05:00", "+14:00", "+0300", "z"])
        s = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:02d}{frac}{zone}"
        values.append(rng.choice([s, s, s, " " + s, s[:-1], s.replace("-", "", 2)]))
    values += [None, "", "unknown", "1740823200", "20250301T100000", "2025", "2025-03-01"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_iso_instant(F.col("v")).alias("t")).collect()}
    assert sum(1 for i in got if got[i] is not None) > 50
    for i, v in enumerate(values):
        assert got[i] == _expected_instant(v), repr(v)


def test_duration_and_format(spark):
    rows = [(dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10, 0, 0, 300000)),
            (dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10, 0, 1)),
            (dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 11, 0, 0, 5)),
            (dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10, 0, 0, 299999))]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    out = df.select(duration_minutes(F.col("s"), F.col("e")).alias("d"), format_utc_iso(F.col("e")).alias("f")).collect()
    assert [str(r["d"]) for r in out] == ["0.01", "0.02", "60.00", "0.00"]
    assert [r["f"] for r in out] == ["2025-03-01T10:00:00.3Z", "2025-03-01T10:00:01Z", "2025-03-01T11:00:00.000005Z",
                                     "2025-03-01T10:00:00.299999Z"]


def test_numbers_labels_and_arrays(spark):
    nums = [" 27 ", "-3.5", "+2", "1e3", "NaN", "inf", "Infinity", "err", "", None, ".5", "5.", "1,5"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(nums)], "i int, v string")
    got = [r["x"] for r in df.orderBy("i").select(parse_decimal_number(F.col("v")).alias("x")).collect()]
    assert got == [27.0, -3.5, 2.0, 1000.0, None, None, None, None, None, None, 0.5, 5.0, None]
    labels = spark.createDataFrame([(" Tablet ",), (None,), ("  ",), ("MOBILE",)], "v string")
    assert [r[0] for r in labels.select(normalize_label(F.col("v"))).collect()] == ["tablet", "unknown", "unknown",
                                                                                    "mobile"]
    assert [r[0] for r in labels.select(lower_or_default(F.col("v"))).collect()] == [" tablet ", "unknown", "  ",
                                                                                     "mobile"]
    arrs = spark.createDataFrame([(["b", None, "a", "b"],), (None,), ([],)], "v array<string>")
    assert [r[0] for r in arrs.select(clean_array(F.col("v"))).collect()] == [["b", "a"], [], []]
    assert [r[0] for r in arrs.select(join_array(F.col("v"))).collect()] == ["b, a, b", None, ""]


def test_only_a_single_json_object_has_fields(spark):
    from driftwood.functions.jsonfields import json_field

    # Made-up device texts; only the first two are one JSON object.
    texts = ['{"type":"mobile"}', ' {"type":"tv","type":"mobile"} ', '{"type":"mobile"} junk', "{'type':'mobile'}", '{"type":"mobile"}{}', '{"type":"mobile"},{}', '["type"]', "", None]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = [row[0] for row in spark.createDataFrame([(t,) for t in texts], "d string").select(json_field(F.col("d"), "type")).collect()]
    assert found == ["mobile", "mobile", *[None] * 7]


def test_numbers_too_large_for_a_double_are_missing(spark):
    from driftwood.functions.numeric import parse_decimal_number

    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "t string")
    assert [row[0] for row in rows.select(parse_decimal_number(F.col("t"))).collect()] == [None, None, 1000.0]
