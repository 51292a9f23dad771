"""BPE, token files and language models on texts made up for the tests."""

import base64
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftwood.llm import bpe, language_id, token_files
from driftwood.llm.pretokens import SPLIT_PATTERN

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["'s", "'", "re", "'ll", " ", "  ", "\n", "\t", "a", "Zoé", "ß", "×", "1", "23", "!?", "_", "²", "\x1c", "\x85", "中", "\xa0", "hello", " the", "<|endoftext|>", "🎉"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return [None, "", " ", "word " * 5000, "x" * 3000, *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(2000))]


def test_bpe_equals_the_reference_library_and_decodes_exactly(spark, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, decoded string")
    tokens = bpe.read_ranks(spark, path)
    found = bpe.decode(bpe.encode(rows, tokens), tokens).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()



def test_remembered_pre_tokens_take_little_memory():
    tokens = [bytes([i]) for i in range(256)]
    encoder = bpe.RankEncoder(tokens, bpe.vocabulary_table(tokens))
    numbers = pa.array([" ".join(f"{i:07d}" for i in range(start, start + 1000)) for start in range(0, 100_000, 1000)])
    tracemalloc.start()
    for i in range(len(numbers)):
        encoder.encode(numbers.slice(i, 1))
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert used < 100 * 100_000
    assert encoder.encode(numbers).to_pylist() == [list(text.encode()) for text in numbers.to_pylist()]

def test_token_files_hold_the_library_ids_in_document_order(spark, texts, tmp_path):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    token_files.write_token_files(rows, definition, str(tmp_path / "tokens"), 0)
    found = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    sums = {row["doc_id"]: row["ids_crc32"] for row in token_files.ids_checksum(found).collect()}
    start = 0
    for row in sorted(found.collect()):
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert sums[row["doc_id"]] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(sums) == len(texts)


def test_languages_of_texts_not_learned_from(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    models = language_id.fit_models(documents.filter(~language_id.held_out(F.col("doc_id"))))
    judged = language_id.identify_languages(documents.filter(language_id.held_out(F.col("doc_id"))), models)
    right, rejected, n = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count_if("rejected"), F.count("*")).first()
    assert n > 100 and right > 0.97 and rejected <= 0.01 * n


def test_texts_without_letters_or_models(spark):
    rows = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !?", "en"), (4, "the cat and the dog", "en"), (5, "中文 " * 300, None)], "doc_id long, text string, lang string")
    assert {row["lang_pred"] for row in language_id.identify_languages(rows, None).collect()} == {"und"}
    learned = language_id.fit_models(spark.createDataFrame([(i, "the cat and the dog sat on the mat " * 3, "en") for i in range(50)], rows.schema))
    found = {row["doc_id"]: row for row in language_id.identify_languages(rows, learned).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["und", "und", "und", "en", "en"]
    assert [found[i]["rejected"] for i in range(1, 5)] == [True, True, True, False]
    assert all(0 <= row["score"] <= 1 for row in found.values())
