"""Repaired sales lines, suspicious prices and the order backlog against equivalent SQL and small cases."""

from __future__ import annotations

import random
from datetime import datetime
from statistics import median

import pytest

from quipu.operators.ranking import exact_median, with_previous
from quipu.plans import backlog, sales_repair
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (sales_repair.lines_repaired, sales_repair.LINES_REPAIRED_SQL),
    (sales_repair.price_errors, sales_repair.PRICE_ERRORS_SQL),
    (backlog.daily_backlog, backlog.DAILY_BACKLOG_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_split_prices_repeats_and_unusable_lines(spark):
    # File lines made up for the test.
    text = ["CODIGO,PRODUCTO", "7,Pan,Ana,8,10,60", "7,Pan,Ana,8,10,60\r", "", "7,Pan,Ana,8,10,60", "x,Té,Eva,1, -3 , 5 ,9", '8,"a,b",Eva,2,4.5,x', "9,Sal,Eva,,3", "9,Sal,Eva,2"]
    lines = spark.createDataFrame([("f", n, t) for n, t in enumerate(text, 1)], "file_name string, line_no int, line string")
    rows = {r.line_no: r for r in sales_repair.judged_lines(lines).collect()}
    assert {n for n, r in rows.items() if r.usable} == {2, 6, 7}
    assert set(rows) == {2, 6, 7, 8, 9}
    assert [(rows[n].codigo, rows[n].producto, round(rows[n].precio, 4), rows[n].reparada) for n in (2, 6, 7)] == [
        (7, "Pan", 10.6, True), (None, "Té", -3.5, True), (8, "a,b", 4.5, False)
    ]


def test_previous_row_across_blocks_and_gaps(spark):
    places = {"a": [1, 2, 3, 4, 9, 40, 41], "b": [5], None: [3, 8]}
    rows = spark.createDataFrame([(g, n, f"{g}{n}") for g, at in places.items() for n in at], "g string, n int, v string")
    found = {(r.g, r.n): r.before for r in with_previous(rows, "g", "n", "v", "before", block=4).collect()}
    assert found == {(g, n): f"{g}{p}" if p else None for g, at in places.items() for p, n in zip([None, *at], at)}


def test_median_of_groups_of_any_size(spark):
    draw = random.Random(5)
    groups = {"one": [3.0], "two": [1.0, 4.0], "ties": [2.0, 2.0, 2.0, 9.0], "many": [draw.randrange(50) / 4 for _ in range(999)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [(None, 1.0), ("one", None)], "g string, v double")
    assert {r.g: r.m for r in exact_median(rows, "g", "v", "m").collect()} == {g: median(v) for g, v in groups.items()}


def test_orders_shipped_before_they_were_placed_never_wait(spark):
    # Orders made up for the test.
    day = {n: datetime(2026, 3, n) for n in range(1, 10)}
    orders = [(1, day[5], day[3], day[4]), (1, day[5], None, day[6]), (None, day[5], day[9], None)]
    rows = spark.createDataFrame(orders, "ship_via int, order_date timestamp_ntz, shipped_date timestamp_ntz, required_date timestamp_ntz")
    changes = backlog.backlog_changes(rows).groupBy("ship_via").sum("nuevos", "enviados", "abiertos", "atrasados").collect()
    assert {tuple(r) for r in changes} == {(1, 2, 1, 1, 1), (None, 1, 1, 0, 0)}
