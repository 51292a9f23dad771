"""Near-duplicate documents: MinHash with tensored banding, confirmed on full sets.

A document is the set of its distinct five-word shingles. Instead of one
independent band per table, two small collections of bands are computed and
every pair of a band of the first with one of the second forms a table key, so
``BANDS`` * ``BANDS`` tables cost 2 * ``BANDS`` * ``ROWS`` minhashes.

1. Every text is signed: set size, a 128-bit hash of the set, and the bands of
   both collections.
2. Documents with equal sets fall together; one of them stands for all.
3. Bands that no other representative has are dropped; the pairs of the others
   are the table keys.
4. Each key has a centre: of its documents, the one that shares most with
   others. Each document is compared with the centre that most of its keys
   name. Copies of one original meet it here, without listing pairs among them.
5. Where a band still joins documents of different components, the documents
   outside its largest component are compared with all others there, if they
   share a table key and if set sizes and larger sketches, made for documents
   with table keys only, allow the similarity at all. Each pair comes up once,
   at the first band it shares.

Comparisons use the full shingle sets of both texts. There is no limit on
partners, key groups or components.

Null texts and texts without words have no shingles and link with nothing; a
text of fewer than five words is one shingle. Rows without ``doc_id`` are not
judged. Repeated rows (same ``doc_id``) count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components
from driftwood.llm.storage import Scratch
from driftwood.llm.textscan import LOWER, hash_spans, mix, pieces, text_bytes, word_spans

SHINGLE_WORDS = 5
#: Documents link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Bands in each collection, and minhashes in a band. A pair at the limit of
#: similarity shares a table key with a probability of 0.9997, one at 0.8 with 0.99998.
BANDS, ROWS = 16, 3
#: Minhashes in the sketch, each cut to four bits, and how many of them two linked
#: documents have in common at least. A pair at the limit of similarity shares 392 of
#: 512 on average, and fewer than 352 once in 60,000 times.
SKETCH, COMMON = 512, 352
_SCANNED = 1 << 18
_PAIR_ROWS = 256
#: Documents in a slice of a band, on average.
_SLICE = 256


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, ranges = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    runs = words[: max(0, len(words) - SHINGLE_WORDS + 1)].copy()
    for i in range(1, SHINGLE_WORDS):
        runs = mix(runs * np.uint64(31) + words[i : i + len(runs)])
    sets = []
    for first, last in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(runs[first : last - SHINGLE_WORDS + 1]))
        elif last > first:
            short = words[first : first + 1]
            for i in range(first + 1, last):
                short = mix(short * np.uint64(31) + words[i])
            sets.append(mix(short + np.uint64(last - first)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """The least value of each non-empty set under ``count`` hash functions, one row per set."""
    sizes = np.array([len(x) for x in sets], np.int64)
    begins, values = np.cumsum(sizes) - sizes, np.concatenate(sets)
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(values * factor, begins) for factor in factors], axis=1)


def sign(sets: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Set hash and bands of non-empty shingle sets."""
    sizes = np.array([len(x) for x in sets], np.int64)
    begins, values = np.cumsum(sizes) - sizes, np.concatenate(sets)
    least = minhashes(sets, 2 * BANDS * ROWS)
    bands = np.zeros((len(sets), 2 * BANDS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands * np.uint64(31) + least[:, row::ROWS])
    bands = mix(bands + np.arange(2 * BANDS, dtype=np.uint64))
    return {
        "set_a": np.add.reduceat(mix(values), begins).view(np.int64),
        "set_b": np.add.reduceat(mix(values ^ np.uint64(0x5555555555555555)), begins).view(np.int64),
        "bands": bands.view(np.int64),
    }


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1]).cast(pa.list_(pa.int64()))


def signatures(documents: DataFrame) -> DataFrame:
    """Sign every document (doc_id, text): ``n_shingles``, ``set_a``, ``set_b`` and ``bands``; null where empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", _SCANNED):
            sets = shingle_sets(piece.column("text"))
            sizes = np.array([len(x) for x in sets], np.int64)
            filled = np.flatnonzero(sizes)
            place = np.full(len(sets), -1, np.int64)
            place[filled] = np.arange(len(filled))
            spots = pa.array(place, mask=place < 0)
            columns = [piece.column("doc_id"), pa.array(sizes)]
            if len(filled):
                signed = sign([sets[i] for i in filled])
                columns += [pa.array(signed["set_a"]).take(spots), pa.array(signed["set_b"]).take(spots), _lists(signed["bands"]).take(spots)]
            else:
                columns += [pa.nulls(len(sets), t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def sketches(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a ``sketch`` of many short minhashes for documents that have shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", _SCANNED):
            sets = shingle_sets(piece.column("text"))
            nibbles = (mix(minhashes(sets, SKETCH)) & np.uint64(15)).astype(np.uint8)
            packed = np.ascontiguousarray(nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), _lists(packed)], names=["doc_id", "n_shingles", "sketch"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, sketch array<long>")


def table_keys(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document and table key, without keys that only one document has.

    Most documents have no near copy. Their bands are alone, or nearly so, and
    never multiply into table keys.
    """
    bands = representatives.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1").select("value")
    alive = bands.join(shared, "value").groupBy("doc_id").agg(F.collect_list(F.when(F.col("band") < BANDS, F.col("value"))).alias("one"), F.collect_list(F.when(F.col("band") >= BANDS, F.col("value"))).alias("two"))
    keys = alive.select("doc_id", F.explode("one").alias("first"), "two").select("doc_id", F.explode("two").alias("second"), "first")
    keys = scratch.keep(keys.select("doc_id", F.xxhash64("first", "second").alias("key")))
    groups = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    return keys.join(groups, "key")


def with_centres(keys: DataFrame) -> DataFrame:
    """Replace the group size ``n`` of each key by its ``centre``: the document whose groups are largest together."""
    reach = keys.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    centres = keys.join(reach, "doc_id").groupBy("key").agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("order"))).alias("top"))
    return keys.drop("n").join(centres.select("key", (-F.col("top.order")).alias("centre")), "key")


def _sets_by_id(batch: pa.RecordBatch, doc_id: str, text: str) -> list[np.ndarray]:
    """The shingle set of each row's text, computed once for rows of the same document."""
    _, first, place = np.unique(batch.column(doc_id).to_numpy(), return_index=True, return_inverse=True)
    sets = shingle_sets(batch.column(text).take(pa.array(first)))
    return [sets[i] for i in place]


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAIR_ROWS):
                part = batch.slice(start, _PAIR_ROWS)
                rows = zip(_sets_by_id(part, "a", "text_a"), _sets_by_id(part, "b", "text_b"), strict=True)
                linked = []
                for one, two in rows:
                    shared = len(np.intersect1d(one, two, assume_unique=True))
                    linked.append(100 * shared >= SIMILARITY * (len(one) + len(two) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def open_pairs(members: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that share a table key, may be similar enough, and are not in one component yet.

    The documents of a band, and those outside its largest component, are cut
    into slices of about ``_SLICE``. Each pair of slices is joined by itself, so
    a band that very many documents share is spread over many tasks.
    """
    rows = members.select("*", F.posexplode(F.slice("bands", 1, BANDS)).alias("band", "value"))
    tally = rows.groupBy("value", "component").agg(F.count("*").alias("n")).groupBy("value")
    tally = tally.agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest")).filter("components > 1")
    slices = tally.select("value", F.col("largest.component").alias("largest"), F.ceil(F.col("n") / _SLICE).alias("slices"), F.ceil((F.col("n") - F.col("largest.n")) / _SLICE).alias("own_slices"))
    rows = rows.join(slices, "value").withColumn("stray", F.col("component") != F.col("largest"))
    place, own_place = [F.pmod(F.xxhash64("doc_id"), F.col(c)) for c in ("slices", "own_slices")]
    own = rows.filter("stray").withColumn("own_slice", own_place).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    own = own.select("value", "slice", "own_slice", *[F.col(c).alias(f"own_{c}") for c in ("doc_id", "component", "n_shingles", "sketch", "bands")])
    rows = rows.withColumn("slice", place).withColumn("own_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("own_slices") - 1)))
    equal = [F.col("bands")[i] == F.col("own_bands")[i] for i in range(2 * BANDS)]
    first = F.coalesce(*[F.when(equal[i], i) for i in range(BANDS)])
    similar = (
        (F.col("component") != F.col("own_component"))
        & (~F.col("stray") | (F.col("doc_id") < F.col("own_doc_id")))
        & (100 * F.least("n_shingles", "own_n_shingles") >= SIMILARITY * F.greatest("n_shingles", "own_n_shingles"))
        & (_common(F.col("sketch"), F.col("own_sketch")) >= COMMON)
        & (first == F.col("band"))
        & reduce(or_, equal[BANDS:])
    )
    same_block = reduce(and_, [rows[c] == own[c] for c in ("value", "slice", "own_slice")])
    pairs = rows.join(own, same_block & similar)
    return pairs.select(F.greatest("doc_id", "own_doc_id").alias("a"), F.least("doc_id", "own_doc_id").alias("b"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` for each document."""
    scratch = Scratch(documents.sparkSession, "near_duplicates")
    # The JVM never compiles methods of more bytecode than this, such as the comparison of
    # sketches in one generated method; Spark then splits it into smaller ones.
    documents.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    documents = documents.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = scratch.keep(signatures(documents))
    groups = signed.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
    representatives = scratch.keep(signed.join(groups.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    keys = scratch.keep(with_centres(scratch.keep(table_keys(representatives, scratch))))
    involved = keys.select("doc_id").distinct()
    texts = scratch.keep(documents.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    votes = keys.filter("doc_id != centre").groupBy("doc_id", "centre").agg(F.count("*").alias("n"))
    nearest = votes.groupBy(F.col("doc_id").alias("a")).agg((-F.max(F.struct("n", (-F.col("centre")).alias("order")))["order"]).alias("b"))
    links = scratch.keep(confirm(nearest, texts))
    found = connected_components(links, scratch)

    labels = texts.select("doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = scratch.keep(labels.join(sketches(texts), "doc_id").join(representatives.select("doc_id", "bands"), "doc_id"))
    pairs = open_pairs(members)
    more = scratch.keep(confirm(pairs, texts))
    final = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), scratch)

    same_set = signed.join(groups, ["set_a", "set_b", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep"))
    result = same_set.join(final.withColumnRenamed("node", "rep"), "rep", "left")
    result = result.select("doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    result = scratch.keep(result.withColumn("kept", F.col("doc_id") == F.col("component_id")))
    scratch.drop(signed, representatives, keys, texts, links, members, more)
    return result


def _common(one: Column, two: Column) -> Column:
    """How many four-bit values two sketches have in common."""
    differing = F.lit(0)
    for i in range(SKETCH // 16):
        bits = one[i].bitwiseXOR(two[i])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing += F.bit_count(bits)
    return F.lit(SKETCH) - differing
