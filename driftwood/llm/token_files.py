"""Token files: the ids of a corpus as Parquet lists, written in document order.

Each file holds one range of document ids, sorted. A row has the document's
ids with an end id appended, their number, and the number of ids before it in
the same file, so a reader can place any document in the corpus-wide token
stream from the small columns alone.

Layout: ids are dictionary encoded (a vocabulary fits one dictionary page),
the ascending columns ``doc_id`` and ``offset`` are delta encoded, row groups
are small enough to skip, and pages carry Parquet's column and offset indexes,
so a read of a few documents or of the counts alone touches only their pages.

Null texts count as empty and consist of the end id. Rows without ``doc_id``
come first. Rows that share a ``doc_id`` are each written, side by side.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftwood.llm.bpe import SpanEncoder
from driftwood.llm.textscan import pieces, take_ranges

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
_JOINED = 4000


class LibraryEncoder(SpanEncoder):
    """Encodes with the tokenizers library, each distinct pre-token once.

    A byte-level model without normaliser treats pre-tokens independently, so
    the ids of a text are those of its pre-tokens in order. New pre-tokens are
    handed to the library many at a time, separated by line feeds.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_pretoken = not parts.get("normalizer") and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        self._feed = self._ids("\n")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_foreign(self, text: str) -> bytes:
        return np.array(self._ids(text), "<u4").tobytes()

    def encode_missing(self, tokens: list[bytes]) -> list[bytes]:
        found: list[bytes] = [b""] * len(tokens)
        words = [i for i, token in enumerate(tokens) if not token.isspace()]
        for i in set(range(len(tokens))) - set(words):
            found[i] = self.encode_foreign(tokens[i].decode())
        for k in range(0, len(words), _JOINED):
            some = words[k : k + _JOINED]
            ids = np.array(self._ids(b"\n".join(tokens[i] for i in some).decode()), "<u4")
            cuts = np.flatnonzero(ids == self._feed[0])
            begins, ends = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
            if len(begins) != len(some):
                raise ValueError("the tokenizer joins line feeds with words")
            for i, begin, end in zip(some, begins, ends, strict=True):
                found[i] = ids[begin:end].tobytes()
        return found

    def encode(self, column: pa.Array) -> pa.ListArray:
        if self.by_pretoken:
            return super().encode(column)
        texts = [text or "" for text in column.to_pylist()]
        rows = [x.ids for x in self._tokenizer.encode_batch(texts, add_special_tokens=False)]
        return pa.array(rows, pa.list_(pa.int32()))


_encoders: dict[str, LibraryEncoder] = {}


def _encoder(definition: str) -> LibraryEncoder:
    """One encoder per worker, so that what it remembers serves later tasks."""
    if definition not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[definition] = LibraryEncoder(definition)
    return _encoders[definition]


def append_id(column: pa.ListArray, end_id: int) -> pa.ListArray:
    """Every list with ``end_id`` after its last id."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int64)
    out = np.full(int(bounds[-1]), end_id, np.int32)
    out[take_ranges(bounds[:-1], lengths)] = values
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(out))


def write_token_files(documents: DataFrame, definition: str, path: str, end_id: int) -> None:
    """Encode ``documents`` (doc_id, text) into token files at the new folder ``path``.

    ``definition`` is the text of a tokenizer file. The documents are ranged
    and sorted by ``doc_id`` before they are encoded, as text moves more
    cheaply than ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(shared.value), 0
        for piece in pieces(batches, "text"):
            ids = append_id(encoder.encode(piece.column("text")), end_id)
            counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            ends = before + np.cumsum(counts)
            columns = [piece.column("doc_id"), pa.array(ends - counts), pa.array(counts), ids]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "offset", "n_tokens", "ids"])
            before = int(ends[-1])

    ranged = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ranged.mapInArrow(run, "doc_id long, offset long, n_tokens long, ids array<int>")
    (
        encoded.withColumn("file_no", F.spark_partition_id())
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#offset", "false")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files, with ``start``: the number of ids of all documents before it.

    The number of ids per file comes from the small columns; there is one row
    per file, so their running total is a small sum.
    """
    files = spark.read.parquet(path)
    totals = sorted(files.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).collect())
    starts, before = [], 0
    for file_no, n in totals:
        starts.append((file_no, before))
        before += n
    bases = spark.createDataFrame(starts, "file_no int, base long")
    placed = files.join(F.broadcast(bases), "file_no")
    return placed.select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")


def ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            offsets = column.offsets.to_numpy()
            values = column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            others = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "ids"]
            names = [name for name in batch.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(sums, pa.int64())], names=[*names, "ids_crc32"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.mapInArrow(run, f"{fields}, ids_crc32 long")
