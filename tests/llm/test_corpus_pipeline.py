import pytest

import corpus_pipeline
from quipu.session import read_input
from tests.conftest import MEDIUM


def test_stages_keep_the_documents_columns(spark):
    docs = read_input(spark, MEDIUM, "documents")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, MEDIUM).persist()
        counts.append(docs.count())
        if name != "tokens":
            assert docs.dtypes == columns, name
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > counts[0] / 2
    assert docs.where("n_tokens <> size(token_ids)").isEmpty()
    assert docs.where("decoded is null or (n_tokens > 0) <> (decoded <> '')").isEmpty()


def test_repeated_ids(spark):
    # Texts made up for the test.
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (4, c), (5, None), (5, ""), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, MEDIUM)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, a), (0, a), (1, a), (2, b), (3, c), (5, "")]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_odd_documents(spark, name, stage):
    """Made-up rows: no id, no text, repeated rows, one very long text, a leaked passage, and a column that documents lack."""
    leak = max((r["text"] for r in read_input(spark, MEDIUM, "benchmark").collect() if r["text"]), key=len)
    long = " ".join(f"word{i}" for i in range(60_000))
    rows = [(None, None), (1, None), (2, ""), (3, long), (4, "short text"), (4, "short text"), (5, leak), (None, leak)]
    docs = spark.createDataFrame([(i, t, None, None, None, "x") for i, t in rows], SCHEMA)
    got = stage(spark, docs, MEDIUM)
    assert "extra" not in got.columns
    ids = sorted(r["doc_id"] or 0 for r in got.select("doc_id").collect())
    everything = [0, 0, 1, 2, 3, 4, 4, 5]
    expected = {"near_dedup": [0, 0, 1, 2, 3, 4, 5], "decontamination": [0, 1, 2, 3, 4, 4]}.get(name, everything)
    if name == "quality":
        assert set(ids) <= set(everything)
    else:
        assert ids == expected
    assert stage(spark, docs.limit(0), MEDIUM).count() == 0
