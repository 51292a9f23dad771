"""Duplicates, leaks, shards, pages, URLs and vectors against brute force on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from driftwood.llm import decontaminate, html_text, knn_join, line_dedup, near_dup, sharding, url_filter
from driftwood.llm.storage import Scratch

DOCUMENTS = "doc_id long, text string, value string"


def _words(draw, n):
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Families of copies with growing changes, short and empty texts."""
    draw = random.Random(3)
    rows = [(1000, None), (1001, ""), (1002, " \t"), (1003, "One two"), (1004, "one TWO"), (1005, "one"), (1006, "word " * 3000)]
    for family in range(12):
        base = _words(draw, draw.choice([12, 60, 200]))
        for copy in range(12):
            own = list(base)
            for _ in range(copy * len(base) // 150):
                own[draw.randrange(len(own))] = draw.choice(("changed", "other"))
            rows.append((family * 12 + copy, " ".join(own)))
    return rows


def test_near_duplicates_equal_brute_force(spark, corpus):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc: shingles(text) for doc, text in corpus}
    component = {doc: doc for doc in sets}
    for _ in range(len(sets)):
        links = [(a, b) for a in sets for b in sets if b < a and sets[a] and sets[b] and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
        if not links:
            break
        for a, b in links:
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = {doc: new if own == old else own for doc, own in component.items()}
    found = near_dup.near_duplicates(spark.createDataFrame([(*row, "x") for row in corpus], DOCUMENTS)).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == {doc: (len(sets[doc]), component[doc]) for doc in sets}
    assert near_dup.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_later_windows_go_and_shared_single_lines_stay(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nz"), (4, None), (None, "a\nb\nc"), (5, "a\nb\nc\na\nb\nc"), (6, "\n\n\n"), (7, "c\nb\na")]
    documents = spark.createDataFrame([(doc, text, "x") for doc, text in rows], DOCUMENTS)
    found = line_dedup.remove_repeated_lines(documents, Scratch(spark, "test"), removed="value").collect()
    texts = {row["doc_id"]: row["text"] for row in found}
    # The window a b c of document 1 comes twice in document 5 and covers all its lines.
    assert texts == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nz", 4: None, None: "a\nb\nc", 5: "", 6: "\n\n\n", 7: "c\nb\na"}
    assert {row["doc_id"]: row["value"] for row in found}[2] == [1, 2, 3]


def test_passages_inside_lines_go_and_the_text_beside_them_stays(spark):
    draw = random.Random(8)
    passage, own, other = (" ".join(_words(draw, n)) for n in (120, 60, 60))
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(300))
    wrapped = passage.replace(" ", "\n", 1)
    rows = [(1, f"{own} {passage}"), (2, f"Début {other} {wrapped} Schluß"), (3, f"{own} {passage}"), (4, chinese), (5, f"前{chinese}後")]
    documents = spark.createDataFrame([(*row, "x") for row in rows], DOCUMENTS)
    texts = {row["doc_id"]: row["text"] for row in line_dedup.remove_repeated_lines(documents, Scratch(spark, "test")).collect()}
    assert texts[1] == rows[0][1] and texts[3] == "" and texts[4] == chinese
    assert texts[2].startswith(f"Début {other}") and texts[2].endswith(" Schluß")
    assert len(texts[2].split()) < 60 + 2 + 50
    assert texts[5][0] == "前" and texts[5][-1] == "後" and len(texts[5]) < 100


def test_blank_lines_are_no_part_of_line_windows(spark):
    rows = [(1, "A\n\n\nX\n\nB"), (2, "C\n\nX\n\nD"), (3, "k\n\nl\nm"), (4, "n\nk\nl\n\n\nm\no")]
    documents = spark.createDataFrame([(*row, "x") for row in rows], DOCUMENTS)
    found = {row["doc_id"]: (row["text"], row["value"]) for row in line_dedup.remove_repeated_lines(documents, Scratch(spark, "test"), removed="value").collect()}
    assert found == {1: (rows[0][1], []), 2: (rows[1][1], []), 3: (rows[2][1], []), 4: ("n\no", [1, 2, 3, 4, 5])}


def test_repeated_windows_equal_brute_force(spark):
    draw = random.Random(12)
    lines = [" ".join(_words(draw, draw.choice((3, 12, 40)))) for _ in range(12)]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 9)))) for i in range(40)] + [(50, None), (51, ""), (52, lines[0]), (52, lines[0])]
    # A window starts where the letters before and after a space both have the second bit set.
    starts = re.compile(r"(?<=[bcfgj] )(?=[bcfgj])")
    seen, expected = set(), {}
    for doc, text in sorted({doc: text or "" for doc, text in rows}.items()):
        filled, spaced = text.split("\n"), text.replace("\n", " ")
        line_windows = [tuple(filled[i : i + 3]) for i in range(len(filled) - 2)]
        cuts = [spaced[m.start() : m.start() + 160] for m in starts.finditer(spaced)]
        text_windows = [text, spaced[:160], *[cut for cut in cuts if len(cut) == 160]] if len(text) >= 160 else []
        for kind, windows in (("lines", line_windows), ("text", text_windows)):
            for position, window in enumerate(windows):
                # The whole text of a document and its first window are different things.
                key = (kind, window)
                if key in seen:
                    expected.setdefault(doc, {}).setdefault(kind, []).append(position)
                seen.add(key)
    found = line_dedup.repeated_positions(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark, "test")).collect()
    assert {row["id"]: {k: v for k, v in (("lines", row["line_windows"]), ("text", row["text_windows"])) if v} for row in found} == expected
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], DOCUMENTS), Scratch(spark, "test")).count() == 0


def test_documents_emptied_by_line_removal_are_dropped(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (3, ""), (4, None), (5, "\n\n"), (6, "a\nb\nc\nd")]
    documents = spark.createDataFrame([(*row, "x") for row in rows], DOCUMENTS)
    left = corpus_pipeline.remove_repeated_lines(spark, documents, "").collect()
    assert {row["doc_id"]: row["text"] for row in left} == {1: "a\nb\nc", 3: "", 4: None, 5: "\n\n", 6: "d"}


def test_leaks_are_found_word_for_word_and_changed(spark):
    draw = random.Random(4)
    items = [(i, " ".join(_words(draw, 30))) for i in range(20)]
    changed = items[1][1].split()
    changed[3], changed[11] = "altered", "again"
    filler = lambda: " ".join(_words(draw, 150))
    rows = [(1, f"{filler()} {items[0][1]} {filler()}"), (2, f"{filler()} {' '.join(changed)} {filler()}"), (3, None), (4, ""), *((i, filler()) for i in range(5, 60))]
    documents = spark.createDataFrame([(*row, "x") for row in rows], DOCUMENTS)
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(documents, benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(1, 0), (2, 1)}
    assert decontaminate.remove_leaks(documents, benchmark).count() == len(rows) - 2
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    draw = random.Random(5)
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(40))
    rows = [(1, "So: who wrote the Iliad? Homer."), (2, "who wrote the"), (3, "iliad"), (4, f"前文{chinese}後文"), (5, None), *((i, " ".join(_words(draw, 150))) for i in range(6, 40))]
    documents = spark.createDataFrame([(*row, "x") for row in rows], DOCUMENTS)
    benchmark = spark.createDataFrame([(1, "Who wrote the Iliad"), (2, chinese), (3, "?!")], "item_id long, text string")
    found = decontaminate.find_leaks(documents, benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == {(1, 1), (4, 2)}


def test_shards_are_even_and_keep_small_groups(spark):
    rows = [(i, "hot text " * 5 if i % 3 == 0 else f"text {i // 2} " * (1 + i % 7), "x") for i in range(6000)] + [(None, None, "x"), (7, "text 3 ", "x")]
    records = Scratch(spark, "test").keep(sharding.record_keys(spark.createDataFrame(rows, DOCUMENTS)))
    placed = sharding.assign_shards(records, 8).collect()
    sizes, slots = Counter(), {}
    for row in placed:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(placed) == len(rows) and len(sizes) == 8
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_knn_join_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = np.vstack([draw.normal(size=(300, 8)), np.ones((100, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [])]
    whole = knn_join.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = knn_join.knn_join(whole.filter("vec_id % 10 = 0"), whole, 5, Scratch(spark, "test").keep).collect()
    values = np.floor(256 * vectors).astype(np.int64)
    expected = set()
    for query in range(0, 400, 10):
        order = sorted((-int(values[query] @ values[i]), i) for i in range(400) if i != query)[:5]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(order)}
    assert {tuple(row) for row in found} == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("<p", "<p"),
        ("<nav>Menu</nav><article><h1>T &amp; t</h1><p>One,<b> two</b>.<p>Short<aside>no</aside></article><footer>no</footer>", "T & t One, two. Short"),
        ("<div class='cookie-notice'>no</div><main><p>Text, with a\n point.</p><section class='comments'><p>no</p></section></main><script>no</script>", "Text, with a point."),
        ("<div class='site has-sidebar'><div class='sidebar'>no</div><article><header class='entry-header'><h1>T</h1></header><p>One, two.</p></article></div>", "T One, two."),
        ("<div class='no-sidebar'><p>One, two, three.</p></div><div class='sidebar'>no</div>", "One, two, three."),
        (f"<div><p>Before.</p><div class='body'><p>{'One, two. ' * 40}</p></div><section><ul><li>a<li>b</ul></section><p>After.</p></div>", f"Before. {'One, two. ' * 40}a b After."),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_url_rules_and_mined_tokens(spark):
    rules = [url_filter.ListedRule("org", "/", "allow"), url_filter.ListedRule("a.org", "/x/", "block")]
    urls = ["http://A.org/x/1?q", "https://b.a.org/y", "http://za.org/x/", "http://org", None, "no url", "http://bad.net/casino/1", "http://good.net/news"]
    labelled = [(["host:net", "path:casino"], True)] * 40 + [(["host:net", "path:news"], False)] * 100 + [(None, True), (["host:net"], None)]
    mined = url_filter.mine_rules(spark.createDataFrame(labelled, "tokens array<string>, unwanted boolean"))
    assert mined == [("path:casino",)]
    found = url_filter.judge_urls(spark.createDataFrame([(url, "old") for url in urls], "url string, host string"), rules, mined).collect()
    assert [(row["host"], row["path"], row["rule"], row["verdict"]) for row in found] == [
        ("a.org", "/x/1", "a.org/x/", "block"),
        ("b.a.org", "/y", "org/", "allow"),
        ("za.org", "/x/", "org/", "allow"),
        ("org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("bad.net", "/casino/1", None, "block"),
        ("good.net", "/news", None, "allow"),
    ]
