import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from quipu.llm import bpe, texts
from quipu.session import read_input
from tests.conftest import ODD

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_random_words_match_library(library):
    draw, words = random.Random(1), bpe.Vocabulary.load(PATH)
    texts = ["".join(draw.choices("abcdeinorst", k=draw.randrange(1, 14))) for _ in range(6000)]
    texts += [draw.choice("aeno") * draw.randrange(1, 90) for _ in range(200)]
    for text, ids in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert words.encode(text).tolist() == ids.ids, text


def test_odd_text_matches_library(library):
    words = bpe.Vocabulary.load(PATH)
    texts = ["", " \t\n", "It's WE'LL I'd", "ΟΔΟΣ ΣΑΣ", "İstanbul", "é ́x", "a\x1cb\x1fc\x85d\xa0e　f", "<|endoftext|>a<|startoftext|>", "½ ² ٣ 12345", "日本語👩‍💻", "a\x00b", "﻿x​y"]
    for text in texts:
        assert words.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_columns_match_library(spark, library):
    rows = [(1, None), (2, ""), (3, "The quick brown fox."), (4, "x" * 200 + " y"), (5, "\x85"), (5, "same id")]
    rows += [(10 + r["doc_id"], r["text"]) for r in read_input(spark, ODD, "documents").limit(200).collect() if r["doc_id"] is not None]
    df = spark.createDataFrame(rows, "id long, body string")
    got = sorted((r["id"], r["token_ids"], r["decoded"]) for r in bpe.with_tokens(df, "body", bpe.Vocabulary.load(PATH)).collect())
    encoded = [library.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    assert got == sorted((i, ids, library.decode(ids, skip_special_tokens=False)) for (i, _), ids in zip(rows, encoded))


def test_job_digests(spark, library):
    texts = {r["doc_id"]: r["text"] or "" for r in read_input(spark, ODD, "documents").collect()}
    for r in bpe.tokenized_documents(spark, ODD).collect()[:300]:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark):
    assert bpe.with_tokens(spark.createDataFrame([], "id long, body string"), "body").count() == 0


def test_a_task_needs_one_python_worker_and_leaves_nothing_to_other_operators(spark):
    plan = bpe.with_tokens(spark.createDataFrame([(1, "a b")], "id long, body string"), "body")._jdf.queryExecution().optimizedPlan().toString()
    assert sum(plan.count(step) for step in ("ArrowEvalPython", "MapInArrow")) == 1
    texts.KEPT["words"] = "kept"
    assert not list(texts.in_slices(iter([]), "text")) and not texts.KEPT
