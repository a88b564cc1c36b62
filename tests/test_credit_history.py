"""Monthly credit loads against equivalent SQL and plain Python; reloading dates in any order."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quipu.operators.ranking import roc_area
from quipu.plans import credit_history as history
from quipu.session import run_table
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (history.history_load, history.HISTORY_SQL),
    (history.load_monitor, history.LOAD_MONITOR_SQL),
    (history.band_migration, history.BAND_MIGRATION_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _lines(spark, loads):
    """Load lines of made-up customers: per month, (id, PD, band, default) or a whole line."""
    rows = []
    for month, customers in loads.items():
        rows.append((datetime(2026, month, 1), f"f{month}.csv", 1, "header"))
        for at, c in enumerate(customers, 2):
            line = c if isinstance(c, str) else f"{c[0]};;U;F;X;1;S;30;2;1;{c[3]};0;0;0;0;0;{c[1]};{c[2]}"
            rows.append((datetime(2026, month, 1), f"f{month}.csv", at, line))
    return spark.createDataFrame(rows, "load_date timestamp_ntz, file_name string, line_no int, line string")


def test_loading_again_and_in_any_order_gives_the_same_tables(spark):
    lines = _lines(spark, {1: [(1, 0.1, 1, 0), "x;1"], 2: [(1, 0.2, 2, 1), (1, 0.3, "", 1), (2, 0.5, 3, "")], 3: ["no id"]}).cache()

    def loaded(months):
        table, rejected = run_table("quipu_credit.h"), run_table("quipu_credit.r")
        for month in months:
            history.load_history(lines.where(F.month("load_date") == month), table, rejected)
        return [sorted(str(r.asDict()) for r in spark.read.table(t).collect()) for t in (table, rejected)]

    whole = loaded([1, 2, 3])
    assert [len(part) for part in whole] == [3, 2]
    assert loaded([3, 2, 1, 2, 1]) == whole


def test_reloaded_date_loses_what_the_new_load_lacks(spark):
    table, rejected = run_table("quipu_credit.h"), run_table("quipu_credit.r")
    history.load_history(_lines(spark, {1: [(1, 0.1, 1, 0), "bad"], 2: [(5, 0.1, 1, 0), "bad"]}), table, rejected)
    history.load_history(_lines(spark, {1: [(2, 0.4, 1, 0)]}), table, rejected)
    history.load_history(_lines(spark, {2: ["bad", "worse"]}), table, rejected)
    assert [(r.load_date.month, r.ID) for r in spark.read.table(table).collect()] == [(1, 2)]
    assert sorted((r.load_date.month, r.line) for r in spark.read.table(rejected).collect()) == [(2, "bad"), (2, "worse")]


def test_customers_who_leave_and_return(spark, tmp_path):
    loads = {1: [(1, 0, 1, 0), (2, 0, 1, 0)], 3: [(2, 0, 2, 0)], 4: [(1, 0, "", 0), (2, 0, 2, 0)]}
    _lines(spark, loads).write.parquet(f"{tmp_path}/credit_load_lines.parquet")
    found = {(r.load_date.month, r.estado, r.rpd_anterior, r.rpd_actual): (r.clientes, r.cuota) for r in history.band_migration(spark, str(tmp_path)).collect()}
    assert found == {(3, "sale", 1.0, None): (1, 0.5), (3, "sigue", 1.0, 2.0): (1, 0.5), (4, "nuevo", None, None): (1, None), (4, "sigue", 2.0, 2.0): (1, 1.0)}
    monitor = {r.load_date.month: r.nuevos for r in history.load_monitor(spark, str(tmp_path)).collect()}
    assert monitor == {1: 2, 3: 0, 4: 0}


def test_roc_area_is_exact_with_ties(spark):
    """Every pair compared one by one; one group holds most rows, one has no positive row."""
    draw = random.Random(5)
    rows = [(g, draw.randrange(12) / 4 if draw.random() < 0.95 else None, draw.random() < 0.3) for g in ["big"] * 500 + ["small"] * 9 + [None] * 40]
    rows += [("none", 0.5, False), ("none", 0.7, False)]
    found = {r.g: r.auc for r in roc_area(spark.createDataFrame(rows, "g string, s double, y boolean").repartition(5), "g", "s", F.col("y")).collect()}
    for group in ("big", "small", None, "none"):
        hits, misses = ([s for g, s, y in rows if g == group and s is not None and y == wanted] for wanted in (True, False))
        pairs = [(h > m) + (h == m) / 2 for h in hits for m in misses]
        assert found[group] == (pytest.approx(sum(pairs) / len(pairs), rel=1e-14) if pairs else None)
