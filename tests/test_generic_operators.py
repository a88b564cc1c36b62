"""The general operators on the project's tables, each against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quipu.operators import relational as rel
from tests.conftest import MEDIUM, assert_same_rows


@pytest.fixture
def orders(spark):
    return spark.read.parquet(f"{MEDIUM}/src_orders.parquet")


@pytest.fixture
def customers(spark):
    return spark.read.parquet(f"{MEDIUM}/src_customers.parquet")


def test_select_and_drop(spark, orders):
    assert_same_rows(rel.select_columns(orders, "order_id", F.col("freight")), "SELECT order_id, freight FROM src_orders", MEDIUM)
    kept = rel.drop_columns(orders, "ship_city", "ship_country", "required_date")
    assert kept.columns == ["order_id", "customer_id", "employee_id", "order_date", "shipped_date", "ship_via", "freight"]


def test_cast_column_truncates_or_rejects(spark, orders):
    out = rel.cast_column(orders.select("order_id", "freight"), "freight", "int")
    assert_same_rows(out, "SELECT order_id, trunc(freight)::INT AS freight FROM src_orders", MEDIUM)
    text = spark.createDataFrame([("12",), ("doce",), (None,)], "v string")
    assert [r.v for r in rel.cast_column(text, "v", "int").collect()] == [12, None, None]
    with pytest.raises(Exception):
        rel.cast_column(text, "v", "int", strict=True).collect()


def test_sql_over_named_frames(spark, orders, customers):
    out = rel.sql_query(
        spark,
        "SELECT c.country, count(*) AS pedidos FROM pedidos o JOIN clientes c USING (customer_id) GROUP BY c.country",
        pedidos=orders,
        clientes=customers,
    )
    assert_same_rows(
        out,
        "SELECT c.country, count(*) AS pedidos FROM src_orders o JOIN src_customers c USING (customer_id) GROUP BY c.country",
        MEDIUM,
    )


def test_join_inner_on_a_shared_name(spark, orders, customers):
    out = rel.join_inner(customers.select("customer_id", "company_name"), orders.select("customer_id", "order_id"), "customer_id")
    assert out.columns[0] == "customer_id"
    assert_same_rows(
        out,
        "SELECT customer_id, company_name, order_id FROM src_customers JOIN src_orders USING (customer_id)",
        MEDIUM,
    )


def test_group_mean_and_count(spark, orders):
    assert_same_rows(
        rel.group_mean(orders, ["ship_via"], "freight", "media"),
        "SELECT ship_via, avg(freight) AS media FROM src_orders GROUP BY ship_via",
        MEDIUM,
    )
    assert_same_rows(
        rel.group_count(orders, ["ship_via"], "total"),
        "SELECT ship_via, count(*) AS total FROM src_orders GROUP BY ship_via",
        MEDIUM,
    )


def test_sort_rows_nulls_first_in_order(spark, orders):
    out = rel.sort_rows(orders.select("freight", "order_id"), "freight", "order_id")
    assert_same_rows(
        out, "SELECT freight, order_id FROM src_orders ORDER BY freight NULLS FIRST, order_id", MEDIUM, ordered=True
    )


def test_reduce_all_operations(spark, orders):
    for op, sql in [("sum", "sum"), ("min", "min"), ("max", "max"), ("avg", "avg")]:
        assert_same_rows(
            rel.reduce_all(orders, "freight", "r", op), f"SELECT {sql}(freight) AS r FROM src_orders", MEDIUM, rel=1e-9
        )
