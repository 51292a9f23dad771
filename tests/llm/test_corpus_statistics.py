"""Filter interactions and whitening against brute force on small made-up rows."""

import math
import re
from itertools import permutations

import numpy as np

from driftwood.llm import filter_audit, whitening
from driftwood.llm.storage import Scratch

LABELS = "doc_id long, quality int, toxic int"


def _failures(rows):
    failed = {}
    for doc, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc and (own or "") == text for other, own, _ in rows),
        }
        failed[doc] = {letter for letter, fails in rules.items() if fails}
    return failed


def test_filter_orders_equal_brute_force(spark):
    long = " ".join(f"word{i}" for i in range(220))
    texts = [None, "", long, long, long.upper(), "same " * 300, "same " * 300, "a | b", " one\x0btwo", long + " 5 %", "Short", long, "word " * 20000]
    rows = [(i, text, ["web", None, "", "books"][i % 4]) for i, text in enumerate(texts)]
    labels = [(2, 1, 0), (3, 1, None), (3, 0, 1), (5, None, 1), (11, 1, 1), (99, 1, 1)]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string, part string")
    found = filter_audit.audit_filters(documents, spark.createDataFrame(labels, LABELS), Scratch(spark, "test")).collect()

    failed = _failures(rows)
    good, toxic = {doc for doc, quality, _ in labels if quality == 1}, {doc for doc, _, is_toxic in labels if is_toxic == 1}
    expected, removed_by = {}, {}
    for part in {source or "" for _, _, source in rows}:
        own = [doc for doc, _, source in rows if (source or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, letter in enumerate(order, 1):
                failing = {doc for doc in own if letter in failed[doc]}
                gone, redundant = failing & left, failing - left
                left -= gone
                only = sum(failed[doc] == {letter} for doc in own)
                expected[part, "".join(order), step] = (len(left), len(gone), len(redundant), only, len(gone & good), len(gone & toxic))
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    assert len(found) == len(expected)
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in found} == expected
    assert all(r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert filter_audit.audit_filters(documents.limit(0), spark.createDataFrame([], LABELS), Scratch(spark, "test")).count() == 0


def test_whitened_vectors_equal_a_full_decomposition(spark):
    draw = np.random.default_rng(5)
    entries = (draw.standard_normal((300, 6)) * [5, 3, 3, 1, 0.5, 0]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, vector, "x") for i, vector in enumerate(entries + [entries[0]] + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    fixed = whitening.fixed_point_vectors(vectors)
    found = {row["vec_id"]: row for row in whitening.whiten(fixed, Scratch(spark, "test")).collect()}

    x = np.array([[math.floor(64 * entry) + 1_000_000 for entry in vector] for vector in entries + [entries[0]]])
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:5], axes.T[::-1][:5]
    expected = (x - sums / n) @ axes.T / np.sqrt(values)
    actual = np.array([found[i]["whitened"] for i in range(n)])
    assert sorted(found) == list(range(n))
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-7)
    assert [found[i]["deviation"] for i in range(n)] == np.square(n * x - sums).sum(axis=1).tolist()
    assert np.allclose(found[0]["explained"], values / x.var(axis=0).sum(), rtol=1e-9)
    assert found[0]["identity_error"] < 1e-9
    assert whitening.whiten(whitening.fixed_point_vectors(vectors.limit(0)), Scratch(spark, "test")).count() == 0


def test_equal_and_close_eigenvalues_keep_their_numbers():
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((8, 8)))[0]
    spectrum = np.array([9, 4, 4, 4, 1 + 1e-9, 1, 0, 0])
    matrix = rotation @ np.diag(spectrum) @ rotation.T
    matrix = (matrix + matrix.T) / 2
    assert [whitening.count_above(matrix, shift) for shift in (10, 5, 2, 0.5)] == [0, 1, 4, 6]
    values, vectors = whitening.leading_components(matrix, 32)
    assert np.allclose(values, spectrum[:6], rtol=0, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-8)
