"""Byte-level BPE encoding and decoding with a rank file.

Encoding is a two-tier lookup. A text is split into pre-tokens; those that are
in the vocabulary as a whole get their id from a minimal perfect hash, for a
whole batch at once. Each distinct remaining pre-token is merged once, with a
heap of the adjacent pairs over a linked list of its bytes, and remembered by
the worker for later batches.

Null texts count as empty and give no ids. Texts are never cut.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftwood.llm.perfect_hash import PerfectHash
from driftwood.llm.pretokens import hash_tokens, plain_rows, split_plain, split_text
from driftwood.llm.textscan import hash_spans, pieces, take_ranges, text_bytes

#: Distinct merged pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Of these, how many are held as Python objects, which take ten times the memory of packed ones.
UNPACKED = 30_000
#: Text encoded at once, which bounds the work arrays of a worker.
_PIECE = 1 << 20


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The byte strings of a rank file, by id; ids run from 0 without gaps."""
    if "://" in path:
        lines = [row[0] for row in spark.read.text(path).collect()]  # one line per vocabulary entry
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line)}
    return [ranks[i] for i in range(len(ranks))]


def merge_bytes(piece: bytes, ranks: dict[bytes, int], sizes: list[int]) -> list[int]:
    """The ids of one pre-token: the adjacent pair of lowest rank merges first, the leftmost on a tie.

    ``ends[i]`` links the part that starts at byte ``i`` to the next one and
    ``starts`` links back; ``sizes`` has the length of each vocabulary entry.
    """
    n = len(piece)
    rank = ranks.get
    heap = [r * n + i for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
    heapify(heap)
    ends = list(range(1, n + 1))
    starts = list(range(-1, n))
    while heap:
        r, i = divmod(heappop(heap), n)
        j = ends[i]
        if not j or j == n or (k := ends[j]) - i != sizes[r]:
            continue  # one of the two has merged with another neighbour since
        ends[i], ends[j] = k, 0
        starts[k] = i
        if k < n and (r := rank(piece[i : ends[k]])) is not None:
            heappush(heap, r * n + i)
        if i and (r := rank(piece[(h := starts[i]) : k])) is not None:
            heappush(heap, r * n + h)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class SpanEncoder:
    """Turns the pre-tokens of a batch into ids; subclasses say how a missing one is encoded."""

    def __init__(self) -> None:
        self._recent: dict[int, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        """Start with no packed pre-tokens: their sorted hashes, and where in ``_packed_ids`` the ids of each are."""
        self._keys = np.empty(0, np.uint64)
        self._begins, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)
        self._packed_ids = np.empty(0, "<u4")

    def _pack_recent(self) -> None:
        if len(self._keys) + len(self._recent) > REMEMBERED:
            self._forget()
        keys = np.concatenate([self._keys, np.fromiter(self._recent, np.uint64, len(self._recent))])
        lengths = np.concatenate([self._lengths, np.fromiter(map(len, self._recent.values()), np.int32, len(self._recent)) // 4])
        added = lengths[len(self._keys) :]
        begins = np.concatenate([self._begins, len(self._packed_ids) + np.cumsum(added) - added])
        self._packed_ids = np.concatenate([self._packed_ids, np.frombuffer(b"".join(self._recent.values()), "<u4")])
        order = np.argsort(keys)
        self._keys, self._begins, self._lengths = keys[order], begins[order].astype(np.int32), lengths[order]
        self._recent = {}

    def whole(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each pre-token that is known to be a single id, else -1."""
        return np.full(len(hashes), -1, np.int64)

    def encode_missing(self, tokens: list[bytes]) -> list[bytes]:
        """The ids of each pre-token as little-endian 32-bit integers."""
        raise NotImplementedError

    def encode_foreign(self, text: str) -> bytes:
        """The same for a whole text that holds other than ASCII and accented Latin letters."""
        tokens = split_text(text)
        if not tokens:
            return b""
        ids, counts = self._spans(hash_tokens(tokens), lambda i: tokens[i])
        return ids.astype("<u4").tobytes()

    def _spans(self, hashes: np.ndarray, token_at) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each pre-token has."""
        single = self.whole(hashes)
        missing = np.flatnonzero(single < 0)
        counts = np.ones(len(hashes), np.int64)
        if not len(missing):
            return single, counts
        distinct, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
        slots = np.searchsorted(self._keys, distinct)
        packed = np.zeros(len(distinct), bool)
        inside = slots < len(self._keys)
        packed[inside] = self._keys[slots[inside]] == distinct[inside]
        slots, places = slots[packed], missing[first[~packed]]
        keys = distinct[~packed].tolist()
        new = [i for i, key in enumerate(keys) if key not in self._recent]
        if new:
            found = self.encode_missing([token_at(places[i]) for i in new])
            self._recent.update(zip((keys[i] for i in new), found, strict=True))
        others = [self._recent[key] for key in keys]
        lengths = np.empty(len(distinct), np.int64)
        lengths[packed] = self._lengths[slots]
        lengths[~packed] = np.fromiter(map(len, others), np.int64, len(others)) // 4
        begins = np.cumsum(lengths) - lengths
        flat = np.empty(int(lengths.sum()), "<u4")
        flat[take_ranges(begins[packed], lengths[packed])] = self._packed_ids[take_ranges(self._begins[slots], lengths[packed])]
        flat[take_ranges(begins[~packed], lengths[~packed])] = np.frombuffer(b"".join(others), "<u4")
        if len(self._recent) > UNPACKED:
            self._pack_recent()
        counts[missing] = lengths[inverse]
        ids = np.empty(int(counts.sum()), np.int64)
        ends = np.cumsum(counts)
        hits = single >= 0
        ids[ends[hits] - 1] = single[hits]
        spots = take_ranges((ends - counts)[missing], counts[missing])
        ids[spots] = flat[take_ranges(begins[inverse], lengths[inverse])]
        return ids, counts

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of every row of a string column."""
        data, offsets = text_bytes(column)
        plain = plain_rows(data, offsets)
        lengths = np.diff(offsets)
        if plain.all():
            chosen, bounds = data, offsets
        else:
            chosen = data[take_ranges(offsets[:-1][plain], lengths[plain])]
            bounds = np.concatenate([[0], np.cumsum(lengths[plain])]).astype(np.int64)
        starts, ends, ranges = split_plain(chosen, bounds)
        raw = chosen.tobytes()
        ids, counts = self._spans(hash_spans(chosen, starts, ends), lambda i: raw[starts[i] : ends[i]])
        totals = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        per_row = np.zeros(len(plain), np.int64)
        per_row[plain] = np.diff(totals[ranges])
        if not plain.all():
            others = {int(i): np.frombuffer(self.encode_foreign(column[int(i)].as_py()), "<u4") for i in np.flatnonzero(~plain)}
            for i, own in others.items():
                per_row[i] = len(own)
            ends_by_row = np.cumsum(per_row)
            joined = np.empty(int(ends_by_row[-1]), np.int64)
            begins = ends_by_row - per_row
            joined[take_ranges(begins[plain], per_row[plain])] = ids
            for i, own in others.items():
                joined[begins[i] : ends_by_row[i]] = own
            ids = joined
        row_offsets = np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(row_offsets), pa.array(ids.astype(np.int32)))


class RankEncoder(SpanEncoder):
    """Encodes by the ranks of a vocabulary."""

    def __init__(self, tokens: list[bytes], table: PerfectHash) -> None:
        super().__init__()
        self._ranks = {token: i for i, token in enumerate(tokens)}
        self._sizes = [len(token) for token in tokens]
        self._table = table

    def whole(self, hashes: np.ndarray) -> np.ndarray:
        return self._table.lookup(hashes)

    def encode_missing(self, tokens: list[bytes]) -> list[bytes]:
        return [pack(f"<{len(ids)}I", *ids) for token in tokens for ids in (merge_bytes(token, self._ranks, self._sizes),)]


def vocabulary_table(tokens: list[bytes]) -> PerfectHash:
    """The perfect hash of a vocabulary: hash of the bytes to id."""
    return PerfectHash.build(hash_tokens(tokens), np.arange(len(tokens), dtype=np.int64))


class _Shared:
    """Holds a vocabulary in a broadcast and its encoder once per worker."""

    def __init__(self, spark: SparkSession, tokens: list[bytes]) -> None:
        self.data = spark.sparkContext.broadcast((tokens, vocabulary_table(tokens)))
        self.key = hash(tuple(tokens))

    def encoder(self) -> RankEncoder:
        return _encoder(self)

    def __hash__(self) -> int:
        return self.key

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Shared) and self.key == other.key


@lru_cache(maxsize=2)
def _encoder(shared: _Shared) -> RankEncoder:
    return RankEncoder(*shared.data.value)


def encode(documents: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the BPE ids of ``text``.

    A column already named ``ids`` is replaced. ``tokens`` is the vocabulary
    in id order; it is a fixed file, so broadcasting it does not grow with
    the data.
    """
    shared = _Shared(documents.sparkSession, tokens)
    kept = documents.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.encoder()
        for piece in pieces(batches, text, _PIECE):
            column = encoder.encode(piece.column(text))
            yield pa.RecordBatch.from_arrays([*piece.columns, column], names=[*piece.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_ids(column: pa.ListArray, flat: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The bytes of every list of ids; ``flat`` holds all vocabulary entries, ``begins`` where each starts."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    ids = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    lengths = np.diff(begins)[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    out = [flat[take_ranges(begins[ids[i : i + 500_000]], lengths[i : i + 500_000])] for i in range(0, len(ids), 500_000)]
    data = np.concatenate(out) if out else np.empty(0, np.uint8)
    bounds = ends[offsets - offsets[0]].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())


def decode(encoded: DataFrame, tokens: list[bytes], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded`` (binary) with the bytes that ``ids`` stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    kept = encoded.drop(decoded)
    schema = T.StructType([*kept.schema.fields, T.StructField(decoded, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        flat = np.frombuffer(b"".join(vocabulary), np.uint8)
        begins = np.concatenate([[0], np.cumsum([len(token) for token in vocabulary])]).astype(np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                piece = batch.slice(start, 1000)
                column = piece.column(ids)
                if column.null_count:
                    column = pa.array([x or [] for x in column.to_pylist()], pa.list_(pa.int32()))
                column = decode_ids(column, flat, begins)
                yield pa.RecordBatch.from_arrays([*piece.columns, column], names=[*piece.schema.names, decoded])

    return kept.mapInArrow(run, schema)
