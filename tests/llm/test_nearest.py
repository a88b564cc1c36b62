import numpy as np
import pytest

from quipu.llm import nearest
from quipu.session import read_input
from tests.conftest import ODD


def brute_force(rows, every, k):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in rows:
        if q % every == 0:
            best = sorted((-int(a @ b), i) for i, b in rows if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("block_rows,group_queries", [(8192, 2048), (16, 3)])
def test_matches_brute_force(spark, monkeypatch, block_rows, group_queries):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest, "GROUP_QUERIES", group_queries)
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=6).round(2).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one vector many times
    rows += [(2000, None), (2050, []), (2100, [None] * 6), (2150, [float("nan")] * 6), (2200, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    got = nearest.top_k(nearest.whole_vectors(df, "id", "v"), "id % 50 = 0", 5)
    as_float = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert sorted(map(tuple, got.collect())) == brute_force(as_float, 50, 5)


def test_few_and_no_vectors(spark):
    run = lambda rows: nearest.top_k(nearest.whole_vectors(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v"), "id % 50 = 0", 5)
    assert [tuple(r) for r in run([(0, [1.0]), (1, [2.0])]).collect()] == [(0, 1, 1, 131072)]
    assert [tuple(r) for r in run([(0, [1.0, 2.0]), (1, [3.0]), (2, [0.0, 1.0, 5.0])]).collect()] == [(0, 1, 1, 3 * 65536), (0, 2, 2, 2 * 65536)]
    assert run([(0, [1.0])]).count() == 0
    assert run([]).count() == 0


def test_job_on_odd_rows(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in read_input(spark, ODD, "embeddings").collect()]
    assert sorted(map(tuple, nearest.nearest_embeddings(spark, ODD).collect())) == brute_force(rows, 50, 5)
