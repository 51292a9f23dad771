"""Exact removal of byte strings that already stand in an earlier document.

Every byte goes that is covered by a string of ``LENGTH`` bytes which also starts
in a document with a smaller ``doc_id``. Strings are compared on the input, not on
what is left of it, and never cross documents.

Not every string is shuffled. Each one is led by an anchor, the ``ANCHOR`` bytes in
it with the smallest hash, and neighbouring strings with the same anchor form a
piece. Equal strings have equal anchors wherever they stand, so pieces are dealt
into buckets by anchor and compared there:

1. pieces whose anchor stands in a single document hold nothing repeated;
2. the others are compared as a whole: one that occurs in an earlier document is
   covered, which settles copied passages except at their ends;
3. single strings are compared only where a piece is in the first document that has
   it, at every place there, and only on a side of the anchor where it shares
   ``HALF`` more bytes with another document: a repeated string holds at least that
   many on one side.

A bucket gets one row of packed arrays from each batch of texts, and the number of
buckets grows with the text, so a bucket stays small. Pieces and strings are compared
by keys of 128 bits.

What lies on disk between the steps stays below twice the text. Pieces take more room
than anything else, so each of ``ROUNDS`` shares of the anchors is shuffled and
compared on its own, which reads the texts once more for each share. Strings to be
compared singly travel as passages and not as keys, since neighbours have all bytes
but one in common.

Null and empty texts stay as they are and count zero bytes. Rows without ``doc_id``
are neither searched nor cut. Repeated rows (same ``doc_id`` and text) count as one
document and are treated alike. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.storage import Scratch
from driftwood.llm.textscan import mix, pieces, text_bytes

LENGTH = 50
ANCHOR = 16
#: Anchors that a string holds.
_CHOICE = LENGTH - ANCHOR + 1
HALF = (LENGTH - ANCHOR) // 2
_SEEDS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))
#: Text whose pieces are compared in one bucket.
BUCKET_BYTES = 16 << 20
#: Shares of the anchors whose pieces are shuffled and compared one after another.
ROUNDS = 2
_PIECE = {"anchor_key": "u8", "key": "u8", "doc_id": "i8", "start": "i4", "n": "u1", "anchor": "u1", "before": "u2", "after": "u2"}
_PASSAGE = {"doc_id": "i8", "start": "i4", "n": "u1"}
_SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("bucket", pa.int32())])
_SPAN_DDL = "doc_id long, start int, n int, bucket int"


def _words(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    padded = np.concatenate([raw, np.zeros(LENGTH + 8, np.uint8)])
    return np.ndarray(len(raw) + LENGTH, "<u8", padded, strides=(1,))


def _hashes(words: np.ndarray, starts: np.ndarray | slice, length: int, seed: np.uint64) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes from each of ``starts`` on."""
    offsets = [*range(0, length - 8, 8), length - 8]
    value = seed
    for offset in offsets:
        part = words[offset : offset + starts.stop] if isinstance(starts, slice) else words[starts + offset]
        value = mix((part ^ value) + seed)
    return value


def _string_starts(bounds: np.ndarray) -> np.ndarray:
    """Positions at which a string of full length starts within its own document."""
    counts = np.maximum(np.diff(bounds) - (LENGTH - 1), 0)
    first = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - first, counts)


def _packed(bucket: np.ndarray, fields: dict[str, np.ndarray], types: dict[str, str]) -> pa.RecordBatch:
    """One row per bucket, with the values of each field as bytes."""
    order = np.argsort(bucket, kind="stable")
    buckets, first = np.unique(bucket[order], return_index=True)
    bounds = np.append(first, len(order))
    columns = [pa.array(buckets.astype(np.int32))]
    for name, kind in types.items():
        values = fields[name].astype(kind)[order]
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        columns.append(pa.Array.from_buffers(pa.binary(), len(buckets), [None, offsets, pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(columns, ["bucket", *types])


def _unpacked(batches: Iterator[pa.RecordBatch], types: dict[str, str]) -> dict[str, np.ndarray]:
    rows = list(batches)
    return {name: np.frombuffer(b"".join(value for batch in rows for value in batch.column(name).to_pylist()), kind) for name, kind in types.items()}


def _take(fields: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in fields.items()}


def piece_finder(buckets: int, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the pieces of every document whose anchors are in one of ``ROUNDS`` shares: first string, number of strings, where the anchor is in the first one, and keys of all of it, the anchor and its sides."""

    def find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            raw, bounds = text_bytes(batch.column("text"))
            starts = _string_starts(bounds)
            if not len(starts):
                continue
            words = _words(raw)
            anchors = _hashes(words, slice(0, len(raw)), ANCHOR, _SEEDS[0])
            # The smallest hash of each string, of equal ones the last: high half hash, low half falling position.
            order = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(raw), 0, -1).astype(np.uint64)
            width = 1
            while width < _CHOICE:
                step = min(width, _CHOICE - width)
                order = np.minimum(order[:-step], order[step:])
                width += step
            chosen = len(raw) - (order[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            first = np.flatnonzero(np.diff(chosen, prepend=-1))
            n = np.diff(first, append=len(chosen))
            bucket = _bucket(anchors[chosen[first]], buckets * ROUNDS)
            own = bucket % ROUNDS == share
            if not own.any():
                continue
            first, n, bucket = first[own], n[own], bucket[own] // ROUNDS
            begin, at = starts[first], chosen[first]
            ends = (_hashes(words, begin, LENGTH, _SEEDS[1]), _hashes(words, begin + n - 1, LENGTH, _SEEDS[1]))
            row = np.searchsorted(bounds, begin, "right") - 1
            found = {
                "anchor_key": anchors[at],
                "key": mix(ends[0] + mix(ends[1] + n.astype(np.uint64))),
                "doc_id": batch.column("doc_id").to_numpy()[row],
                "start": begin - bounds[row],
                "n": n,
                "anchor": at - begin,
                "before": _hashes(words, np.maximum(at - HALF, 0), HALF, _SEEDS[0]),
                "after": _hashes(words, at + ANCHOR, HALF, _SEEDS[1]),
            }
            yield _packed(bucket, found, _PIECE)

    return find_pieces


def _bucket(anchor_key: np.ndarray, buckets: int) -> np.ndarray:
    """By the low half, as anchors are chosen for a small high half."""
    return ((anchor_key & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def _covers(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """All positions from each of ``start`` on, ``n`` each."""
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _in_several_documents(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether the key of each row occurs in more than one document."""
    if not len(key):
        return np.zeros(0, bool)
    order = np.argsort(key)
    ordered, docs = key[order], doc[order]
    edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    several = np.minimum.reduceat(docs, edges) < np.maximum.reduceat(docs, edges)
    found = np.empty(len(key), bool)
    found[order] = np.repeat(several, np.diff(edges, append=len(key)))
    return found


def _in_earlier_document(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same keys as each row."""
    order = np.lexsort((doc, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    first = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.empty(len(order), bool)
    found[order] = doc[order] > first
    return found


def _span_rows(doc: np.ndarray, start: np.ndarray, n: np.ndarray, bucket: pa.Array | None = None) -> pa.RecordBatch:
    bucket = pa.nulls(len(doc), pa.int32()) if bucket is None else bucket
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), bucket], schema=_SPAN)


def piece_comparer(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the strings that stand in an earlier document, without ``bucket``, and those still to be compared one by one, with it."""

    def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _unpacked(batches, _PIECE)
        found = _take(found, _in_several_documents(found["anchor_key"], found["doc_id"]))
        again = _in_earlier_document(found["doc_id"], found["key"], found["anchor_key"])
        yield _span_rows(*(found[name][again] for name in ("doc_id", "start", "n")))
        found = _take(found, ~again)
        start, n = found["start"].astype(np.int64), found["n"].astype(np.int64)
        middle = np.clip(start + found["anchor"] - HALF + 1, start, start + n)
        for side, first, stop in (("before", start, middle), ("after", middle, start + n)):
            some = np.flatnonzero(stop > first)
            key = mix(found["anchor_key"][some] + found[side][some].astype(np.uint64))
            some = some[_in_several_documents(key, found["doc_id"][some])]
            bucket = _bucket(found["anchor_key"][some], buckets).astype(np.int32)
            yield _span_rows(found["doc_id"][some], first[some], (stop - first)[some], pa.array(bucket))

    return compare_pieces


def _spans(batch: pa.RecordBatch, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """All ``spans`` of a batch: their row, start in the bytes of the batch, number of strings, and bucket."""
    lists = batch.column("spans")
    row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(lists)
    start, n, bucket = (pc.fill_null(pc.struct_field(flat, name), 0).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("start", "n", "bucket"))
    return row, start + bounds[row], n, bucket


def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings in each of the ``spans`` of a document, once for all that overlap."""
    for batch in pieces(batches, "text"):
        raw, bounds = text_bytes(batch.column("text"))
        row, start, n, bucket = _spans(batch, bounds)
        order = np.argsort(bucket, kind="stable")
        row, start, n, bucket = row[order], start[order], n[order], bucket[order]
        packed = _packed(bucket, {"doc_id": batch.column("doc_id").to_numpy()[row], "start": start - bounds[row], "n": n}, _PASSAGE)
        size = n + LENGTH - 1
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        offsets = np.append(0, np.cumsum(size))[np.append(first, len(bucket))]
        text = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw[_covers(start, size)])])
        yield pa.RecordBatch.from_arrays([*packed.columns, text], [*packed.schema.names, "text"])


def compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single strings of all passages that stand in an earlier document, neighbours as one row."""
    found = _unpacked(batches, _PASSAGE | {"text": "u1"})
    n = found["n"].astype(np.int64)
    size = n + LENGTH - 1
    words, at = _words(found["text"]), _covers(np.cumsum(size) - size, n)
    again = _in_earlier_document(np.repeat(found["doc_id"], n), *(_hashes(words, at, LENGTH, seed) for seed in _SEEDS))
    doc, start = np.repeat(found["doc_id"], n)[again], _covers(found["start"].astype(np.int64), n)[again]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    if len(doc):
        first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)))
        last = np.append(first[1:], len(doc)) - 1
        yield _span_rows(doc[first], start[first], start[last] - start[first] + 1)


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(F.col("doc_id").alias("span_doc")).agg(F.collect_list(F.struct("start", "n", "bucket")).alias("spans"))


def _packed_ddl(types: dict[str, str]) -> str:
    return ", ".join(["bucket int", *(f"`{name}` binary" for name in types)])


def repeated_strings(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Where strings of earlier documents start: ``doc_id, start, n`` for ``n`` strings from byte ``start`` on."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    least = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(ceil(size / BUCKET_BYTES), least)

    def compare_share(share: int) -> DataFrame:
        per_round = max(ceil(buckets / ROUNDS), least)
        found = texts.mapInArrow(piece_finder(per_round, share), _packed_ddl(_PIECE)).repartitionById(per_round, F.col("bucket"))
        return scratch.keep(found.mapInArrow(piece_comparer(buckets), _SPAN_DDL))

    compared = reduce(DataFrame.union, [compare_share(share) for share in range(ROUNDS)])
    undecided = _by_document(compared.filter("bucket IS NOT NULL"))
    parts = texts.join(undecided, F.col("doc_id") == F.col("span_doc")).select("doc_id", "text", "spans")
    passages = scratch.keep(parts.mapInArrow(find_passages, _packed_ddl(_PASSAGE | {"text": "u1"})))
    strings = passages.repartitionById(buckets, F.col("bucket")).mapInArrow(compare_strings, _SPAN_DDL)
    return compared.filter("bucket IS NULL").union(strings)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        raw, bounds = text_bytes(batch.column("text"))
        _, start, n, _ = _spans(batch, bounds)
        edges = np.zeros(len(raw) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + n + LENGTH - 1, -1)
        covered = np.cumsum(edges[:-1]) > 0
        kept, removed, runs = [], [], []
        for i in range(batch.num_rows):
            own, gone = raw[bounds[i] : bounds[i + 1]], covered[bounds[i] : bounds[i + 1]]
            kept.append(own[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        sizes = np.diff(bounds)
        digests = [hashlib.sha256(rest).hexdigest() for rest in kept]
        columns = [batch.column("doc_id"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()), pa.array(digests)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_strings(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, sizes, maximal removed runs, and the remaining bytes ``kept`` with their SHA-256.

    The remaining bytes need not be valid UTF-8, as a cut can fall inside a character.
    """
    searched = Scratch(documents.sparkSession, "repeated_strings")
    spans = scratch.keep(_by_document(repeated_strings(documents, searched)))
    searched.clear()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, F.col("doc_id") == F.col("span_doc"), "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return rows.select("doc_id", "text", "spans").mapInArrow(_cut, schema)
