"""Sharding by sampled splitters: shards of nearly equal size over any skew.

Records are ordered by a hash of their text, then by a hash of their id. A
size-weighted sample of these keys gives quantile boundaries for many more
ranges than there are shards. The exact size of every range is then counted,
ranges that came out overfull are subdivided, and the ranges are packed into
shards, the largest first, each into the emptiest shard.

Equal texts share a range, and so a shard, unless they take up too much of a
shard: then the boundaries fall inside the group, by the hash of the id.

A record's size is the UTF-8 length of its text plus one; a null text has no
bytes. Rows without an id, and repeated rows, are placed like any others.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys drawn for the boundaries, on average.
SAMPLE_KEYS = 20_000
#: Ranges per shard; the shards' sizes differ by a part of a range.
RANGES_PER_SHARD = 64
#: A group of equal texts stays together up to this part of a shard.
WHOLE_GROUP = 0.5
_LOWEST = -(1 << 63)


def record_keys(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The small columns that sharding works on: id, size, checksum, and the two parts of the key."""
    value = F.coalesce(F.col(text), F.lit(""))
    return documents.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(value) + F.lit(1)).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.xxhash64(value).alias("text_key"),
        F.xxhash64(F.col(doc_id), F.lit("order")).alias("id_key"),
    )


def sample_keys(records: DataFrame, total: int) -> list[tuple[int, int, float]]:
    """Keys drawn with a chance in proportion to their size, and the bytes that each stands for.

    The draw is decided by a hash of the id, so a repeated task draws the same keys.
    """
    step = max(1.0, total / SAMPLE_KEYS)
    chance = (F.xxhash64("id_key", F.lit("draw")).cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    drawn = records.filter(chance < F.col("size") / F.lit(step)).select("text_key", "id_key", "size")
    return sorted((row[0], row[1], max(float(row[2]), step)) for row in drawn.collect())


def boundaries(sample: list[tuple[int, int, float]], ranges: int) -> list[tuple[int, int]]:
    """The first key of every range but the first, at the weighted quantiles of the sample.

    A boundary that falls into a group of equal texts moves to the group's
    start, unless the group spans whole ranges.
    """
    weight = sum(x[2] for x in sample)
    cuts, passed = [], 0.0
    for text_key, id_key, own in sample:
        if passed + own > (len(cuts) + 1) * weight / ranges:
            cuts += [(text_key, id_key)] * (int((passed + own) * ranges / weight) - len(cuts))
        passed += own
    texts = [text_key for text_key, _ in cuts]
    large = {t for i, t in enumerate(texts) if i and texts[i - 1] == t}
    whole = {(t, _LOWEST) for t in texts}
    beyond = {(t + 1, _LOWEST) for t in large if t + 1 < 1 << 63}
    return sorted(whole | beyond | {cut for cut in cuts if cut[0] in large})


def range_number(cuts: list[tuple[int, int]]) -> Column:
    """The number of boundaries at or below a record's key.

    The boundaries are looked up by the top byte of the key first, so a record
    is compared with a few of them only.
    """
    if not cuts:
        return F.lit(0)
    tops: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for text_key, id_key in cuts:
        tops[text_key >> 56].append((text_key, id_key))
    before = [bisect_left(cuts, (top << 56, _LOWEST)) for top in range(-128, 128)]
    values = ", ".join(
        "array(" + ", ".join(f"struct({_long(t)} AS text_key, {_long(i)} AS id_key)" for t, i in tops[top]) + ")" if tops[top] else "CAST(array() AS array<struct<text_key:bigint,id_key:bigint>>)"
        for top in range(-128, 128)
    )
    slot = "CAST(shiftright(text_key, 56) AS int) + 129"
    starts = ", ".join(map(str, before))
    within = f"size(filter(element_at(array({values}), {slot}), c -> c <= struct(text_key, id_key)))"
    return F.expr(f"element_at(array({starts}), {slot}) + {within}")


def _long(value: int) -> str:
    return f"{value}L" if value > _LOWEST else "(-9223372036854775807L - 1L)"


def pack(units: list[tuple[int, list]], shards: int) -> dict:
    """Put units of (size, ranges) into shards, the largest first, each into the emptiest shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, ranges in sorted(units, key=lambda unit: (-unit[0], unit[1])):
        load, shard = heapq.heappop(loads)
        placed |= dict.fromkeys(ranges, shard)
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(records: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (a gapless number from 0 in each shard).

    ``records`` comes from ``record_keys`` and should be stored, as it is read
    several times. What the driver holds is the sample and one row per range.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    cuts = boundaries(sample_keys(records, total), ranges) if total else []
    fair = max(1.0, total / ranges)
    ranged = records.withColumn("range_no", range_number(cuts))
    counted = ranged.groupBy("range_no").agg(F.sum("size").alias("bytes")).collect()
    parts = {number: -(-size // int(2 * fair)) for number, size in counted if size > 2 * fair}
    split = F.lit(0)
    if parts:
        sizes = F.create_map(*[F.lit(x) for item in parts.items() for x in item])
        split = F.pmod(F.xxhash64("text_key", F.lit("part")), F.coalesce(sizes[F.col("range_no")], F.lit(1))).cast("int")
    ranged = ranged.withColumn("part", split)
    filled = ranged.groupBy("range_no", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()

    groups: dict = defaultdict(list)
    for number, part, size, n in filled:
        start = cuts[number - 1] if number else None
        inside = start and (number < len(cuts) and cuts[number][0] == start[0] or start[1] != _LOWEST)
        groups[("text", start[0]) if inside else (number, part)].append(((number, part), size, n))
    units = []
    for members in groups.values():
        size = sum(x[1] for x in members)
        if size <= WHOLE_GROUP * total / shards:
            units.append((size, [x[0] for x in members]))
        else:
            units += [(x[1], [x[0]]) for x in members]
    placed = pack(units, shards)

    counts = {(number, part): n for number, part, _, n in filled}
    used = [0] * shards
    rows = []
    for key in sorted(placed):
        rows.append((*key, placed[key], used[placed[key]]))
        used[placed[key]] += counts[key]
    plan = records.sparkSession.createDataFrame(rows, "range_no int, part int, shard int, base long")
    in_range = Window.partitionBy("range_no", "part").orderBy("text_key", "id_key", "doc_id")
    placed_rows = ranged.withColumn("place", F.row_number().over(in_range)).join(F.broadcast(plan), ["range_no", "part"])
    return placed_rows.withColumn("slot", F.col("base") + F.col("place") - 1).drop("range_no", "part", "base", "place")
