"""Operators on skewed rows built here: one key holds a third of all rows,
NULL keys and exact copies included; results checked by brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from quipu.operators.latest import latest_per_key
from quipu.operators.relational import join_full_outer
from quipu.operators.sketches import approx_distinct, approx_quantiles

N = 3000


def _orders(spark):
    rows = []
    for i in range(N):
        if i % 3 == 0:
            customer = "HOT"
        elif i % 97 == 0:
            customer = None
        else:
            customer = f"C{i % 400}"
        rows.append((customer, i))
    return spark.createDataFrame(rows, "customer_id string, order_id long")


def _customers(spark):
    rows = [(f"C{i}", f"Cliente {i}") for i in range(0, 500, 2)] + [("HOT", "Grande"), ("SOLO", "Sin pedidos")]
    return spark.createDataFrame(rows, "customer_id string, company_name string")


def test_full_outer_join_with_a_hot_key(spark):
    customers, orders = _customers(spark), _orders(spark)
    got = Counter(tuple(r) for r in join_full_outer(customers, orders, "customer_id").collect())
    names = dict(customers.collect())
    expected = Counter()
    matched = set()
    for customer, order in orders.collect():
        if customer is not None and customer in names:
            expected[(customer, names[customer], order)] += 1
            matched.add(customer)
        else:
            expected[(customer, None, order)] += 1
    for customer, name in names.items():
        if customer not in matched:
            expected[(customer, name, None)] += 1
    assert got == expected


def test_latest_row_with_a_hot_group_of_copies(spark):
    rows = [(1, 10, 5.0)] * (N // 3) + [(1, 11, None), (1, 11, 2.0)] + [(k, k, float(k)) for k in range(2, 2 * N // 3)]
    df = spark.createDataFrame(rows, "k long, t long, v double").repartition(8)
    out = {r.k: (r.t, r.v) for r in latest_per_key(df, "k", ["t", "v"]).collect()}
    assert out[1] == (11, 2.0)
    assert len(out) == 1 + len(range(2, 2 * N // 3))


def test_sketches_with_a_hot_group(spark):
    orders = _orders(spark).withColumn("store", F.when(F.col("order_id") % 3 == 0, "HOT").otherwise("OTHER"))
    est = {r.store: r.n for r in approx_distinct(orders, ["store"], "customer_id", "n").collect()}
    exact = {
        r.store: r.n
        for r in orders.groupBy("store").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[store] - n) <= 0.02 * n for store, n in exact.items())
    q = approx_quantiles(orders, ["store"], "order_id", [0.5], ["p50"])
    for r in q.collect():
        ids = sorted(o.order_id for o in orders.where(F.col("store") == r.store).collect())
        rank = sum(1 for i in ids if i < r.p50)
        assert abs(rank - 0.5 * len(ids)) <= 0.01 * len(ids) + 1
