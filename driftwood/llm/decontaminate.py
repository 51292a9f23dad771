"""Benchmark decontamination by latent semantic retrieval.

Documents are searched for the items of a benchmark, word for word or
paraphrased, in two passes over all texts.

1. The latent space comes from a distributed randomised SVD. Passages of
   ``WINDOW`` words are rows of a term matrix; each task adds its rows, with
   random signs, into ``SKETCH_ROWS`` sums, which keep the row space of the
   whole matrix. Term counts over all documents give the TF-IDF weights. The
   driver factors only the summed sketch, whose size is fixed.
2. Overlapping windows of every document are mapped to that space and compared
   with the benchmark's passages. A window with a high cosine that also shares
   words with the passage is a candidate. It is confirmed by the longest common
   subsequence of words with the whole item, and by an answer check: the end of
   the item, where a question carries its answer, must be there too.

Terms are hashed words without their punctuation, in lower case for A-Z; in
scripts written without spaces every character is a word. Benchmark items of
fewer than ``LEAST_WORDS`` words are too short to be recognised when reworded
and are found by their exact sequence of words. Null items and those without
words are not searched. Null and empty
documents match nothing; rows without ``doc_id`` are not judged. Equal items
are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.textscan import LOWER, hash_spans, mix, pieces, text_bytes, word_spans

TERMS, SKETCH_ROWS, DIMENSIONS = 8192, 128, 128
#: Documents are cut into blocks of STEP words; a window is three blocks, or two for short passages.
STEP, WINDOW, SHORT_WINDOW = 8, 24, 16
SHORT_PASSAGE = 14
LEAST_WORDS = 8
#: Least cosine of a window and a passage, least share of the passage's weight that the window's words have,
#: least share of an item's words in common order, and the same for its last words.
MIN_COSINE, MIN_SHARED, MIN_COMMON, MIN_ANSWER = 0.6, 0.4, 0.6, 0.4
#: Passages compared in one pass over the documents.
PASSAGES_PER_PASS = 4096
_WINDOWS_AT_ONCE = 1024
_GROUPS = 512

_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_PLAIN = LOWER.copy()
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def term_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a text column, and the range of each row."""
    data, offsets = text_bytes(column)
    if (data >= 0xE0).any():
        data, offsets = text_bytes(pc.replace_substring_regex(column, _UNSPACED, r" \1 "))
    data = _PLAIN[data]
    starts, ends, ranges = word_spans(data, offsets)
    return hash_spans(data, starts, ends), ranges


def _terms(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(TERMS)).astype(np.int64)


def add_passages(sketch: np.ndarray, words: np.ndarray, ranges: np.ndarray) -> None:
    """Add the passages of some texts to a sketch; its last row counts the terms."""
    row_of = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    place = (np.arange(len(words)) - ranges[row_of]) // WINDOW
    first = words[np.minimum(ranges[row_of] + place * WINDOW, len(words) - 1)] if len(words) else words
    draw = mix(first + place.astype(np.uint64))  # repeated tasks draw alike
    terms = _terms(words)
    sign = np.where(draw & np.uint64(1), 1.0, -1.0)
    row = ((draw >> np.uint64(1)) % np.uint64(SKETCH_ROWS)).astype(np.int64)
    sketch[:-1] += np.bincount(row * TERMS + terms, weights=sign, minlength=SKETCH_ROWS * TERMS).reshape(SKETCH_ROWS, TERMS)
    sketch[-1] += np.bincount(terms, minlength=TERMS)


def sketch_corpus(documents: DataFrame) -> np.ndarray:
    """The summed sketch of all documents (column ``text``) and, in the last row, the term counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((SKETCH_ROWS + 1, TERMS))
        for piece in pieces(batches, "text"):
            add_passages(sketch, *term_words(piece.column("text")))
        if sketch[-1].any():
            yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_ROWS + 1), pa.int32()), pa.array([x.astype("<f4").tobytes() for x in sketch])], names=["row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(TERMS)
        for value in table["sums"]:
            total += np.frombuffer(value.as_buffer(), "<f4")
        return pa.table({"row": table["row"].slice(0, 1), "sums": pa.array([total.astype("<f4").tobytes()])})

    parts = documents.select("text").mapInArrow(run, "row int, sums binary")
    partial = parts.groupBy("row", F.pmod(F.spark_partition_id(), F.lit(_GROUPS))).applyInArrow(add, "row int, sums binary")
    sketch = np.zeros((SKETCH_ROWS + 1, TERMS))
    for row in partial.groupBy("row").applyInArrow(add, "row int, sums binary").collect():  # one row per sketch row
        sketch[row["row"]] = np.frombuffer(row["sums"], "<f4")
    return sketch


def latent_space(sketch: np.ndarray, benchmark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The latent vector and the weight of every term, from the sketches of the corpus and of the benchmark.

    Weights are squared inverse frequencies, as common words tell little about
    a passage. One more term, without weight, stands for no word.
    """
    counts = sketch[-1] + benchmark[-1]
    weights = np.log((counts.sum() + 1) / (counts + 1)) ** 2
    rows = np.vstack([sketch[:-1], benchmark[:-1]]) * weights
    directions = np.linalg.svd(rows, full_matrices=False)[2][:DIMENSIONS]
    weights = np.append(weights, 0)
    latent = np.vstack([directions.T, np.zeros(len(directions))]) * weights[:, None]
    return np.ascontiguousarray(latent, np.float32), weights


@dataclass
class ShortItems:
    """Items of a benchmark that are searched word for word."""

    ids: list
    words: list[np.ndarray]


@dataclass
class Benchmark:
    """Items of a benchmark as words, and their passages as latent vectors."""

    ids: list
    words: list[np.ndarray]
    item: np.ndarray  # of each passage
    start: np.ndarray  # first word of the passage in the item
    length: np.ndarray
    weight: np.ndarray  # of its words together
    vectors: np.ndarray
    members: np.ndarray  # which terms each passage has

    @classmethod
    def index(cls, ids: list, words: list[np.ndarray], latent: np.ndarray, weights: np.ndarray) -> Benchmark:
        item, start, length, weight, vectors, members = [], [], [], [], [], []
        for i, own in enumerate(words):
            begins = [*range(0, max(1, len(own) - WINDOW), WINDOW), max(0, len(own) - WINDOW)]
            for begin in sorted(set(begins)):
                part = own[begin : begin + WINDOW]
                members.append(np.bincount(_terms(part), minlength=TERMS + 1) > 0)
                item.append(i)
                start.append(begin)
                length.append(len(part))
                weight.append(weights[_terms(part)].sum())
                vectors.append(latent[_terms(part)].sum(axis=0))
        matrix = np.array(vectors, np.float32)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) + 1e-9
        return cls(ids, words, np.array(item), np.array(start), np.array(length), np.array(weight), matrix, np.array(members))


def common_words(one: list[int], two: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = rest = (1 << len(one)) - 1
    for word in two:
        both = rest & places.get(word, 0)
        rest = ((rest + both) | (rest - both)) & full
    return len(one) - rest.bit_count()


def confirm(item: np.ndarray, text: np.ndarray) -> float:
    """The share of the item's words that the text has in the same order; 0 if too small or without the answer."""
    own, other = item.tolist(), text.tolist()
    share = common_words(own, other) / len(own)
    answer = own[-max(3, len(own) // 4) :]
    return share if share >= MIN_COMMON and common_words(answer, other) >= MIN_ANSWER * len(answer) else 0.0


def search(words: np.ndarray, ranges: np.ndarray, latent: np.ndarray, weights: np.ndarray, benchmark: Benchmark) -> dict[tuple[int, int], tuple[float, float, int]]:
    """For each text and item found in it: share in common order, cosine, first word."""
    sizes = np.diff(ranges)
    blocks = -(-sizes // STEP) + 2  # two empty ones, so that windows never reach the next text
    begins = np.concatenate([[0], np.cumsum(blocks)])
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    place = begins[row_of] * STEP + np.arange(len(words)) - ranges[row_of]
    padded = np.full(int(begins[-1]) * STEP + WINDOW, TERMS, np.int64)
    padded[place] = _terms(words)
    found: dict[tuple[int, int], tuple[float, float, int]] = {}
    short = benchmark.length <= SHORT_PASSAGE
    for first in range(0, int(begins[-1]), _WINDOWS_AT_ONCE):
        last = min(first + _WINDOWS_AT_ONCE + 2, int(begins[-1]))
        terms = padded[first * STEP : last * STEP].reshape(-1, STEP)
        sums = latent.take(terms[:, 0], axis=0)
        for i in range(1, STEP):
            sums += latent.take(terms[:, i], axis=0)
        sums = np.vstack([sums, np.zeros((2, sums.shape[1]), np.float32)])
        count = min(_WINDOWS_AT_ONCE, last - first)
        pairs = sums[:count] + sums[1 : count + 1]
        for chosen, width, windows in ((np.flatnonzero(short), SHORT_WINDOW, pairs), (np.flatnonzero(~short), WINDOW, pairs + sums[2 : count + 2])):
            if not len(chosen):
                continue
            lengths = np.linalg.norm(windows, axis=1) + 1e-9
            cosines = windows @ benchmark.vectors[chosen].T
            at, which = np.divmod(np.flatnonzero(cosines >= (MIN_COSINE * lengths)[:, None]), len(chosen))
            if not len(at):
                continue
            cosine, which, start = cosines[at, which] / lengths[at], chosen[which], (at + first) * STEP
            terms = padded[start[:, None] + np.arange(width)]
            shared = (benchmark.members[which[:, None], terms] * weights[terms]).sum(axis=1)
            texts = np.searchsorted(begins, start // STEP, "right") - 1
            for i in np.flatnonzero(shared >= MIN_SHARED * benchmark.weight[which]).tolist():
                text = int(texts[i])
                item = int(benchmark.item[which[i]])
                own = benchmark.words[item]
                here = int(start[i] - begins[text] * STEP - benchmark.start[which[i]])
                low, high = max(0, here - WINDOW // 2), min(int(sizes[text]), here + len(own) + WINDOW)
                share = confirm(own, words[ranges[text] + low : ranges[text] + high])
                if share and (share, float(cosine[i])) > found.get((text, item), (0.0, 0.0, 0))[:2]:
                    found[text, item] = share, float(cosine[i]), low
    return found


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive words."""
    count = max(0, len(words) - length + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(length):
        hashes = mix(hashes * np.uint64(31) + words[i : i + count])
    return hashes


def search_short(words: np.ndarray, ranges: np.ndarray, items: list[np.ndarray]) -> dict[tuple[int, int], tuple[float, float, int]]:
    """The same as ``search`` for items that must be there word for word."""
    known: dict[int, dict[int, list[int]]] = {}
    for i, own in enumerate(items):
        known.setdefault(len(own), {}).setdefault(int(_sequences(own, len(own))[0]), []).append(i)
    found: dict[tuple[int, int], tuple[float, float, int]] = {}
    for length, keys in known.items():
        hashes = _sequences(words, length)
        at = np.flatnonzero(np.isin(hashes, np.array(list(keys), np.uint64)))
        texts = np.searchsorted(ranges, at, "right") - 1
        inside = at + length <= ranges[texts + 1]
        for place, text in zip(at[inside].tolist(), texts[inside].tolist(), strict=True):
            for item in keys[int(hashes[place])]:
                found.setdefault((text, item), (1.0, 1.0, place - int(ranges[text])))
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``common`` (share of the item's words
    found in order), ``cosine``, ``first_word`` (where the search region
    starts). The benchmark is read in blocks of bounded size, each with one
    pass over the documents.
    """
    spark = documents.sparkSession
    documents = documents.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item).alias("text")).filter("item_id IS NOT NULL AND text IS NOT NULL")
    schema = "doc_id long, item_id long, common double, cosine double, first_word int"
    own = sketch_corpus(items)
    if not own[-1].any():
        return spark.createDataFrame([], schema)
    space = latent_space(sketch_corpus(documents), own)
    shared_space = spark.sparkContext.broadcast(space)

    def run_with(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (latent, weights), index = shared_space.value, shared.value
            for piece in pieces(batches, "text", 1 << 20):
                words = term_words(piece.column("text"))
                found = search(*words, latent, weights, index) if isinstance(index, Benchmark) else search_short(*words, index.words)
                if found:
                    names = piece.column("doc_id").to_pylist()
                    rows = [(names[row], index.ids[i], *values) for (row, i), values in found.items()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32()), strict=True)], names=["doc_id", "item_id", "common", "cosine", "first_word"])

        return run

    def passes() -> Iterator[DataFrame]:
        ids, texts, size = [], [], 0
        short = ShortItems([], [])
        for row in [*items.orderBy("item_id").toLocalIterator(), None]:
            if row is None or size >= PASSAGES_PER_PASS:
                if ids:
                    yield documents.mapInArrow(run_with(spark.sparkContext.broadcast(Benchmark.index(ids, texts, *space))), schema)
                ids, texts, size = [], [], 0
            if short.ids and (row is None or len(short.ids) >= PASSAGES_PER_PASS):
                yield documents.mapInArrow(run_with(spark.sparkContext.broadcast(short)), schema)
                short = ShortItems([], [])
            if row is not None:
                words = term_words(pa.array([row["text"]]))[0]
                if len(words) >= LEAST_WORDS:
                    ids.append(row["item_id"])
                    texts.append(words)
                    size += len(words) // WINDOW + 1
                elif len(words):
                    short.ids.append(row["item_id"])
                    short.words.append(words)

    result = spark.createDataFrame([], schema)
    for found in passes():
        result = result.union(found)
    return result


def remove_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaks = find_leaks(documents, benchmark, doc_id, text).select(F.col("doc_id").alias("leaked_id")).distinct()
    return documents.join(leaks, F.col(doc_id) == F.col("leaked_id"), "left_anti")
