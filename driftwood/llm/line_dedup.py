"""Removal of passages that stood earlier in the corpus, by overlapping windows.

Two kinds of windows are compared. A line window is three consecutive lines
that are not blank (split at line feeds). A text window is ``WINDOW_BYTES`` of
UTF-8, about 25 words, wherever it stands in its lines; it finds passages that
start or end inside a line or fill one long line.

A window that occurs more than once in the corpus is kept where it occurs first
(smallest ``doc_id``, then smallest position); every later occurrence covers
its lines, with the blank ones between them, or its words, and what is covered
is removed. Overlapping occurrences merge, so a long repeated passage goes as a
whole while single short lines that documents happen to share stay. A text of
at least ``WINDOW_BYTES`` that equals an earlier one goes entirely.

Text windows start at word boundaries chosen by the bytes beside them, about
every seventh, so equal passages have equal windows. A few words at either end
of a repeated passage can therefore stay, and rarely one of about 50 words that
has no such boundary in its first half. In scripts written without spaces every
character counts as a word.

Null and empty texts and rows without ``doc_id`` stay as they are. A document
of which nothing is left keeps its row with an empty text. Repeated rows (same
``doc_id``) count as one document and are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.storage import Scratch

WINDOW_LINES = 3
WINDOW_BYTES = 160

# Patterns over the bytes of a text, each read as one Latin-1 character.
_CHOSEN = "[" + "".join(f"\\x{byte:02x}" for byte in range(33, 256) if byte & 2) + "]"
#: First bytes of Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = r"(?:[\xe3-\xe9]|\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f])"
_START = rf"(?:(?<={_CHOSEN}[ \n])(?={_CHOSEN})|(?={_UNSPACED})(?<={_CHOSEN}{{2}}))"
#: The window at every such start. It takes in the two bytes before the start, which is faster than to look back from every byte.
_WINDOW = rf"(?s){_CHOSEN}(?: (?={_CHOSEN})|{_CHOSEN}(?={_UNSPACED}))(?=(.{{{WINDOW_BYTES}}}))"
#: The whole words at the start of a text that a window covers.
_COVERED = rf"(?s)\A.{{0,{WINDOW_BYTES}}}(?:(?<=[ \n])|(?={_UNSPACED})|\z)"


def _bytes(text: Column) -> Column:
    return F.decode(text.cast("binary"), "ISO-8859-1")


def _is_filled(line: Column) -> Column:
    return F.trim(line) != ""


def _keys(window: str) -> list[Column]:
    return [F.xxhash64(window).alias("key_a"), F.hash(F.lit(1), window).alias("key_b")]


def line_windows(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line window: ``doc_id``, number of its first line among those not blank, and a 96-bit key."""
    lines = documents.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.filter(F.split(F.col(text), "\n", -1), _is_filled).alias("lines"))
    windows = lines.filter(F.size("lines") >= WINDOW_LINES).select(
        "doc_id",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("lines") - (WINDOW_LINES - 1)), lambda i: F.slice("lines", i, WINDOW_LINES))).alias("pos", "window"),
    )
    return windows.select("doc_id", "pos", *_keys("window"))


def text_windows(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text window: ``doc_id``, number of its start, and a 96-bit key; number 0 is the whole text."""
    texts = documents.filter(F.col(doc_id).isNotNull() & (F.octet_length(text) >= WINDOW_BYTES)).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    spaced = texts.filter(_is_filled(F.col("text"))).select("doc_id", "text", _bytes(F.replace("text", F.lit("\n"), F.lit(" "))).alias("spaced"))
    windows = F.concat(F.array("text", F.substring("spaced", 1, WINDOW_BYTES)), F.regexp_extract_all("spaced", F.lit(_WINDOW), F.lit(1)))
    return spaced.select("doc_id", F.posexplode(windows).alias("pos", "window")).select("doc_id", "pos", *_keys("window"))


def later_occurrences(windows: DataFrame, scratch: Scratch) -> DataFrame:
    """Windows that occurred in an earlier document, or earlier in their own.

    ``windows`` has ``doc_id``, ``pos``, ``key_a``, ``key_b`` and any others. It
    is stored, since finding the windows costs more than reading them twice.
    Keys are counted first, by their first half alone and with partial
    aggregation, so a window shared by a third of all documents costs one row
    per task. Only windows whose key repeats are stored, compared in full and
    joined with their first occurrence. Adaptive execution splits both joins
    where a key is very common, which it can't do right after an aggregation, so
    the aggregated keys are stored as well.
    """
    windows = scratch.keep(windows)
    counted = scratch.keep(windows.groupBy("key_a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key_a"))
    repeated = scratch.keep(windows.join(counted, "key_a", "left_semi"))
    key = ["key_a", "key_b"]
    first = scratch.keep(repeated.groupBy(*key).agg(F.min(F.struct("doc_id", "pos")).alias("first")))
    return repeated.join(first, key).filter(F.struct("doc_id", "pos") > F.col("first")).drop("first", *key)


def repeated_positions(documents: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the sorted positions of its repeated ``line_windows`` and ``text_windows``; null where it has none of that kind."""
    of_lines = line_windows(documents, doc_id, text).withColumn("in_lines", F.lit(True))
    windows = of_lines.union(text_windows(documents, doc_id, text).withColumn("in_lines", F.lit(False)))
    sets = later_occurrences(windows, scratch).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.when(F.col("in_lines"), F.col("pos"))).alias("lines"), F.collect_set(F.when(~F.col("in_lines"), F.col("pos"))).alias("texts")
    )
    return sets.select("id", *[F.when(F.size(found) > 0, F.sort_array(found)).alias(name) for found, name in (("lines", "line_windows"), ("texts", "text_windows"))])


def _covered_lines(later: Column, filled: Column) -> Column:
    """The positions of all lines that the line windows ``later`` cover; ``filled`` has those of the lines that are not blank."""
    return F.array_distinct(F.flatten(F.transform(later, lambda p: F.sequence(F.get(filled, p), F.get(filled, p + (WINDOW_LINES - 1))))))


def _without_windows(later: Column, text: Column, parts: Column) -> Column:
    """``text``, cut at the starts of windows into ``parts``, without the words that the text windows ``later`` cover; all line feeds stay."""
    ends = F.concat(F.slice(later, 2, F.size(later)), F.array(F.size(parts) + 1))

    def rest(start: Column, end: Column) -> Column:
        own = F.array_join(F.slice(parts, start, end - start), "")
        covered = F.regexp_extract(own, _COVERED, 0)
        return F.concat(F.regexp_replace(covered, r"[^\n]+", ""), F.substr(own, F.length(covered) + 1))

    kept = F.concat(F.array_join(F.slice(parts, 1, F.get(later, F.lit(0)) - 1), ""), F.array_join(F.zip_with(later, ends, rest), ""))
    whole = F.regexp_replace(text, r"[^\n]+", "")
    return F.when(F.get(later, F.lit(0)) == 0, whole).otherwise(F.decode(F.encode(kept, "ISO-8859-1"), "UTF-8"))


def remove_repeated_lines(documents: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", removed: str | None = None, drop_emptied: bool = False) -> DataFrame:
    """``documents`` without the later occurrences of repeated windows.

    All columns stay. With ``removed``, a column of that name tells the
    positions of the lines that went as a whole, replacing a column already so
    named; lines that lost only some words are not among them. With
    ``drop_emptied``, documents of which nothing is left go, while those that
    were empty before stay. The repeated windows are found when this is called,
    the texts cut when the result is read.
    """
    repeats = Scratch(documents.sparkSession, "line_dedup_windows")
    later = scratch.keep(repeated_positions(documents, repeats, doc_id, text))
    repeats.clear()
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("own_id"))
    joined = rows.join(later, F.col("own_id") == F.col("id"), "left")
    own = F.col("row")[text]
    lines = F.split(own, "\n", -1)
    filled = F.filter(F.transform(lines, lambda line, i: F.when(_is_filled(line), i)), lambda i: i.isNotNull())
    # Columns of their own, so that they are computed once a text and not once a window.
    parted = joined.select(
        "row",
        "id",
        "line_windows",
        "text_windows",
        F.when(F.col("line_windows").isNotNull(), filled).alias("filled"),
        F.when(F.col("text_windows").isNotNull(), F.split(_bytes(own), _START, -1)).alias("parts"),
    )
    rest = F.when(F.col("text_windows").isNotNull(), _without_windows(F.col("text_windows"), own, F.col("parts"))).otherwise(own)
    covered = F.coalesce(_covered_lines(F.col("line_windows"), F.col("filled")), F.array().cast("array<int>"))
    changed = F.col("id").isNotNull()
    cut = parted.select("row", "id", covered.alias("covered"), F.when(changed, lines).alias("lines"), F.when(changed, F.split(rest, "\n", -1)).alias("rest"))
    emptied = F.filter(F.transform(F.arrays_zip("lines", "rest"), lambda line, i: F.when(_is_filled(line["lines"]) & ~_is_filled(line["rest"]), i)), lambda i: i.isNotNull())
    gone = F.when(F.col("id").isNotNull(), F.array_sort(F.array_union("covered", emptied)))
    marked = cut.select("row", "rest", gone.alias("gone"))
    kept = F.array_join(F.filter("rest", lambda line, i: ~F.array_contains("gone", i)), "\n")
    kept = F.when(_is_filled(F.replace(kept, F.lit("\n"), F.lit(" "))), kept).otherwise("")
    row = F.col("row").withField(text, F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(F.col("kept")))
    if removed:
        row = row.withField(removed, F.coalesce("gone", F.array().cast("array<int>")))
    rows = marked.select("row", "gone", kept.alias("kept"))
    if not drop_emptied:
        return rows.select(row.alias("row")).select("row.*")
    # A filter would move below the steps above and repeat all their work for each of its terms.
    emptied = (F.size("gone") > 0) & (F.col("kept") == "")
    return rows.select(F.explode(F.when(~F.coalesce(emptied, F.lit(False)), F.array(row))).alias("row")).select("row.*")
