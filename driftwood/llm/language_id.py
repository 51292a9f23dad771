"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of character sequences up to ``ORDER`` long. Texts
are lower-cased and every run of other characters than letters counts as one
space. The models of all languages are interpolated in advance and stored
together in sorted hash arrays, one for each length: a row holds the log
probability of the last character in every language. Scoring looks up the
longest known sequence at each character of the whole text and sums the rows.

The language with the lowest cross-entropy per character wins. A text is
rejected if it fits that language hardly better than texts of another language
do. Both are measured on labelled texts that the models have not learned from,
and short texts are allowed more.

The models are a classifier and are fitted on at most ``TRAINING_DOCUMENTS``
labelled documents of each language, drawn by a hash of their id; whole texts
are used. The label, the source and the id of a document are never inputs of
its prediction. Null texts and texts without letters are ``und`` with score 0,
and count as rejected. With no labelled texts at all, so is every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.textscan import mix, pieces

ORDER = 4
TRAINING_DOCUMENTS = 4000
#: Every so many drawn documents, one only calibrates the rejection.
CALIBRATION = 10
#: Where a text is rejected, on the way from the cross-entropy of its language to that of other languages.
REJECT_FROM = 0.7
#: Length up to which the cross-entropy of a text is mostly chance.
SHORT_TEXT = 200
UNKNOWN = "und"
_SPACE = np.uint32(32)
_PIECE = 1 << 19
_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)
    return _letters


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters and single spaces of all texts, each text's range of them, and its number of letters.

    A text with letters starts and ends with a space; one without is empty.
    """
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(text) + 1 for text in lowered])])
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, _SPACE)
    kept = letter.copy()
    kept[:-1] |= letter[1:]  # the space before a word
    kept[bounds[1:]] = False
    sums = np.concatenate([[0], np.cumsum(kept)])
    ranges = sums[bounds]
    counts = np.concatenate([[0], np.cumsum(letter)])[bounds]
    return codes[kept], ranges, np.diff(counts)


def sequence_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """A hash of the ``order`` characters that end at each position; the text is taken to follow spaces."""
    padded = np.concatenate([np.full(order - 1, _SPACE), codes]).astype(np.uint64)
    out = np.full(len(codes), order, np.uint64)
    for i in range(order):
        out = (out + padded[i : i + len(codes)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def count_sequences(documents: DataFrame) -> DataFrame:
    """How often each sequence of ``ORDER`` characters occurs in the texts of a language (lang, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", _PIECE):
            langs, texts = piece.column("lang").to_pylist(), piece.column("text").to_pylist()
            for lang in sorted(set(langs)):
                codes, _, _ = characters([text for own, text in zip(langs, texts, strict=True) if own == lang])
                _, first, counts = np.unique(sequence_hashes(codes, ORDER), return_index=True, return_counts=True)
                padded = np.concatenate([np.full(ORDER - 1, _SPACE), codes])
                grams = padded[first[:, None] + np.arange(ORDER)].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                names = [grams[i : i + ORDER] for i in range(0, len(grams), ORDER)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array(names), pa.array(counts)], names=["lang", "gram", "n"])

    return documents.mapInArrow(run, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: dict[str, int]) -> tuple[list[dict[str, float]], list[dict[str, float]]]:
    """Interpolated probabilities and back-off weights by sequence length, from the counts of the longest.

    Shorter sequences count the different characters seen before them. The
    discount of each length follows from how many sequences occur once and twice.
    """
    levels = [counts]
    for _ in range(ORDER - 1):
        shorter: dict[str, int] = {}
        for gram in levels[-1]:
            shorter[gram[1:]] = shorter.get(gram[1:], 0) + 1
        levels.append(shorter)
    levels.reverse()
    size = len(levels[0]) + 1
    probabilities: list[dict[str, float]] = []
    weights: list[dict[str, float]] = []
    for n, level in enumerate(levels):
        values = list(level.values())
        once, twice = values.count(1), values.count(2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        totals: dict[str, int] = {}
        kinds: dict[str, int] = {}
        for gram, count in level.items():
            totals[gram[:-1]] = totals.get(gram[:-1], 0) + count
            kinds[gram[:-1]] = kinds.get(gram[:-1], 0) + 1
        backoff = {context: discount * kinds[context] / total for context, total in totals.items()}
        lower = probabilities[-1] if n else {}
        probabilities.append({gram: (count - discount) / totals[gram[:-1]] + backoff[gram[:-1]] * (lower[gram[1:]] if n else 1 / size) for gram, count in level.items()})
        weights.append(backoff)
    return probabilities, weights


@dataclass
class Models:
    """The models of all languages as sorted hash arrays, by sequence length."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]  # one row per key, one column per language
    floor: np.ndarray  # for a character that no language has
    limits: np.ndarray  # typical cross-entropy of texts not learned from, and the excess that is allowed

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]]) -> Models:
        languages = sorted(counts)
        fitted = [kneser_ney(counts[language]) for language in languages]
        keys, logs = [], []
        for n in range(ORDER):
            grams = sorted(set().union(*(probabilities[n] for probabilities, _ in fitted)))
            table = np.empty((len(grams), len(languages)), np.float32)
            for column, (probabilities, weights) in enumerate(fitted):
                size = len(probabilities[0]) + 1
                table[:, column] = [np.log(_probability(gram, probabilities, weights, size)) for gram in grams]
            codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32)
            hashes = sequence_hashes(codes, n + 1)[n :: n + 1]
            order = np.argsort(hashes)
            keys.append(hashes[order])
            logs.append(table[order])
        floor = np.array([np.log(weights[0].get("", 1.0) / (len(probabilities[0]) + 1)) for probabilities, weights in fitted], np.float32)
        return cls(languages, keys, logs, floor, np.array([[0.0, np.inf]] * len(languages)))

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The cross-entropy per character of each text in each language, and its number of letters."""
        codes, ranges, letters = characters(texts)
        rows = np.empty((len(codes), len(self.languages)), np.float32)
        left = np.arange(len(codes))
        for n in range(ORDER - 1, -1, -1):
            wanted = sequence_hashes(codes, n + 1)[left]
            slots = np.minimum(np.searchsorted(self.keys[n], wanted), len(self.keys[n]) - 1)
            known = self.keys[n][slots] == wanted
            rows[left[known]] = self.logs[n][slots[known]]
            left = left[~known]
            if not len(left):
                break
        rows[left] = self.floor
        lengths = np.diff(ranges)
        out = np.full((len(texts), len(self.languages)), np.inf)
        filled = np.flatnonzero(lengths)
        if len(filled):
            out[filled] = -np.add.reduceat(rows, ranges[:-1][filled], axis=0, dtype=np.float64) / lengths[filled, None]
        return out, letters

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, a score from 0 to 1, and whether the text is rejected."""
        entropy, letters = self.score(texts)
        best = np.argmin(entropy, axis=1)
        least = entropy[np.arange(len(texts)), best]
        some = letters > 0
        with np.errstate(invalid="ignore"):
            odds = np.exp(-(entropy - least[:, None]) * np.minimum(letters, SHORT_TEXT)[:, None])
            typical, allowed = self.limits[best].T
            rejected = least - typical > allowed * np.sqrt(1 + SHORT_TEXT / np.maximum(letters, 1))
            score = np.where(some, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, some, strict=True)], score, rejected | ~some


def _probability(gram: str, probabilities: list[dict[str, float]], weights: list[dict[str, float]], size: int) -> float:
    """The interpolated probability of the last character after the others, seen or not."""
    factor = 1.0
    while gram:
        n = len(gram) - 1
        if gram in probabilities[n]:
            return factor * probabilities[n][gram]
        factor *= weights[n].get(gram[:-1], 1.0)
        gram = gram[1:]
    return factor / size


def _draw(value: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64(value, F.lit(salt)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def fit_models(labelled: DataFrame) -> Models | None:
    """Models of all languages in ``labelled`` (doc_id, text, lang); None if there are none."""
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = dict(labelled.groupBy("lang").count().collect())  # one row per language
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAINING_DOCUMENTS / n))])
    drawn = labelled.filter(_draw(F.col("doc_id"), "train") < share[F.col("lang")])
    calibrating = _draw(F.col("doc_id"), "calibrate") < 1 / CALIBRATION
    counts: dict[str, dict[str, int]] = {}
    for lang, gram, n in count_sequences(drawn.filter(~calibrating).select("lang", "text")).collect():
        counts.setdefault(lang, {})[gram] = n
    if not counts:
        return None
    models = Models.fit(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", _PIECE):
            entropy, letters = shared.value.score(piece.column("text").to_pylist())
            places = {lang: i for i, lang in enumerate(shared.value.languages)}
            own = []
            for lang, row, some in zip(piece.column("lang").to_pylist(), entropy, letters, strict=True):
                if lang in places and some:
                    others = np.delete(row, places[lang])
                    own.append((lang, row[places[lang]], others.min() if len(others) else np.inf))
            if own:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*own, strict=True)], names=["lang", "own", "other"])

    measured = drawn.filter(calibrating).select("lang", "text").mapInArrow(run, "lang string, own double, other double")
    for lang, own, other in measured.groupBy("lang").agg(F.percentile_approx("own", 0.5), F.percentile_approx("other", 0.5)).collect():
        models.limits[models.languages.index(lang)] = own, max(0.0, REJECT_FROM * (other - own))
    return models


def identify_languages(documents: DataFrame, models: Models | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``documents``; columns already so named are replaced."""
    added = ["lang_pred", "score", "rejected"]
    kept = documents.drop(*added)
    if models is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    shared = documents.sparkSession.sparkContext.broadcast(models)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, _PIECE):
            columns = [pa.array(x) for x in shared.value.judge(piece.column(text).to_pylist())]
            yield pa.RecordBatch.from_arrays([*piece.columns, *columns], names=[*piece.schema.names, *added])

    return kept.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double", "rejected boolean"]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
