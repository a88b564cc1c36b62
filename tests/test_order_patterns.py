"""Order patterns and SQL reports against equivalent SQL and plain Python on small rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from quipu.operators.hierarchy import lines_up
from quipu.operators.pairs import count_pairs
from quipu.operators.relational import sql_query
from quipu.plans import order_patterns, reports
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (order_patterns.team_sales, order_patterns.TEAM_SALES_SQL),
    (order_patterns.order_cohorts, order_patterns.ORDER_COHORTS_SQL),
    (order_patterns.bought_together, order_patterns.BOUGHT_TOGETHER_SQL),
    (reports.country_quarters, reports.COUNTRY_QUARTERS_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_cohorts_start_complete(spark):
    """Everybody orders in the first month, and each customer belongs to one cohort."""
    rows = order_patterns.order_cohorts(spark, MEDIUM).collect()
    assert all(r.retencion == 1 for r in rows if r.meses == 0)
    customers = spark.read.parquet(f"{MEDIUM}/src_orders.parquet").where("order_date is not null").select("customer_id").dropna().distinct()
    assert sum(r.clientes for r in rows if r.meses == 0) == customers.count()


def _lines(parents):
    """Everyone reached from each member by going up, itself included."""
    out = set()
    for member in parents:
        at = member
        while at in parents and (member, at) not in out:
            out.add((member, at))
            at = parents[at]
    return out


def test_lines_of_any_depth_and_loops(spark):
    chain = {i: i - 1 if i > 1 else None for i in range(1, 41)}
    loops = {100: 101, 101: 102, 102: 100, 103: 101, 104: 104, 105: 104}
    loose = {200: 999, 201: None}
    parents = chain | loops | loose
    members = spark.createDataFrame(list(parents.items()), "id long, boss long")
    found = [(r.member, r.above) for r in lines_up(members, "id", "boss").collect()]
    assert sorted(found) == sorted(_lines(parents))
    assert sum(above == 1 for _, above in found) == 40
    assert lines_up(members.limit(0), "id", "boss").collect() == []


def test_pairs_of_a_very_large_group(spark):
    draw = random.Random(3)
    groups = {0: set(range(90)), 1: {5}, 2: {1, 2, 3}, 3: set(draw.sample(range(90), 20)), 4: {7, 95}}
    rows = [(g, i) for g, items in groups.items() for i in items] * 2 + [(None, 1), (2, None)]
    found = count_pairs(spark.createDataFrame(rows, "g long, i long"), "g", "i", part_items=8)
    want = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    assert {(r.a, r.b): r.together for r in found.collect()} == want


def test_report_names_shadow_stored_tables_and_views(spark):
    spark.range(3).createOrReplaceTempView("clientes")
    spark.sql("CREATE DATABASE IF NOT EXISTS informes")
    spark.sql("CREATE TABLE IF NOT EXISTS informes.pedidos AS SELECT 'stored' AS id")
    given = spark.createDataFrame([(7,), (8,)], "id long")
    views = {t.name for t in spark.catalog.listTables()}
    text = "WITH mayores AS (SELECT id FROM clientes WHERE id > 7) SELECT m.id, p.id AS p FROM mayores m, Pedidos p ORDER BY p -- hasta aquí\n;"
    spark.sql("USE informes")
    try:
        assert [tuple(r) for r in sql_query(spark, text, clientes=given, pedidos=given).collect()] == [(8, 7), (8, 8)]
        assert spark.table("pedidos").first().id == "stored"
    finally:
        spark.sql("USE default")
    assert spark.table("clientes").count() == 3
    assert {t.name for t in spark.catalog.listTables()} == views
    assert sql_query(spark, "SELECT 1 AS uno;").first().uno == 1
    spark.catalog.dropTempView("clientes")
