"""Removal of repeated byte strings against brute force on small made-up texts."""

import hashlib
import random

import pyarrow as pa

from driftwood.llm import substring_dedup
from driftwood.llm.storage import Scratch


def _expected(rows, length=50):
    seen, result = {}, {}
    texts = {doc: (text or "").encode() for doc, text in rows}
    for doc, text in texts.items():
        for i in range(len(text) - length + 1):
            string = text[i : i + length]
            seen[string] = min(seen.get(string, doc), doc)
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] < doc:
                gone[i : i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        rest = bytes(byte for byte, is_gone in zip(text, gone) if not is_gone)
        result[doc] = (len(text), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    return result


def test_removed_bytes_equal_brute_force(spark):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeé漢", k=draw.randint(1, 9))) for _ in range(60)]
    passages = [" ".join(draw.choices(words, k=40)) for _ in range(12)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 400, "ab" * 300, "ba" * 60]
    for _ in range(150):
        parts = []
        for _ in range(draw.randint(1, 5)):
            passage = draw.choice(passages)
            start = draw.randrange(len(passage) // 2)
            parts += [passage[start : start + draw.choice((45, 50, 51, 52, 80, 400))], " ".join(draw.choices(words, k=draw.randint(0, 12)))]
        texts.append("".join(parts))
    texts += [texts[20], texts[20], " ".join(draw.choices(words, k=30000))]
    order = draw.sample(range(1000), len(texts))
    rows = list(zip(order, texts))
    documents = spark.createDataFrame([(doc, text, "x") for doc, text in rows + [rows[20]]], "doc_id long, text string, spans string")
    found = substring_dedup.remove_repeated_strings(documents.repartition(5), Scratch(spark, "test")).collect()
    assert len(found) == len(rows) + 1
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == _expected(rows)


def test_passage_that_stands_twice_in_its_first_document(spark):
    draw = random.Random(7)

    def text(size):
        return "".join(draw.choices("abcdefghij klmno", k=size))

    rows = []
    for doc in range(0, 60, 2):
        shared = text(draw.randint(50, 70))
        passage = text(60) + shared + text(60)
        rows += [(doc, text(40) + shared + text(40)), (doc + 1, passage + text(9) + passage)]
    found = substring_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark, "test")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == _expected(rows)


def test_no_documents_and_documents_without_id(spark):
    schema = "doc_id long, text string"
    assert substring_dedup.remove_repeated_strings(spark.createDataFrame([], schema), Scratch(spark, "test")).count() == 0
    documents = spark.createDataFrame([(None, "y" * 60), (1, "y" * 60)], schema)
    assert [r["n_removed"] for r in substring_dedup.remove_repeated_strings(documents, Scratch(spark, "test")).collect()] == [0, 0]


def test_comparing_moves_half_of_the_pieces_at_once_and_few_bytes_for_a_string():
    text = "".join(random.Random(3).choices("abcdefghij klmno", k=100_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    shares = [sum(found.nbytes for found in substring_dedup.piece_finder(8, share)([batch])) for share in range(substring_dedup.ROUNDS)]
    assert max(shares) < 0.6 * sum(shares)
    spans = [[{"start": start, "n": 17, "bucket": start % 5} for start in range(0, 90_000, 40)]]
    passages = list(substring_dedup.find_passages([batch.append_column("spans", pa.array(spans))]))
    assert sum(found.nbytes for found in passages) < 6 * 17 * len(spans[0])
