"""General operators and column functions on small rows built here, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from quipu.functions import draws, pricing
from quipu.operators import relational as rel
from quipu.operators.ranking import numbered_sort, top_k
from quipu.sources.local import from_rows, from_rows_typed, from_values


@pytest.fixture
def visits(spark):
    """Made up for the test: two rooms visited twice, one of them unknown to ``rooms``, and a visit without a room."""
    rows = [(40, "mon"), (40, "tue"), (55, "mon"), (55, "wed"), (61, "fri"), (None, "sat")]
    return from_rows(spark, rows, ["room", "day"])


@pytest.fixture
def rooms(spark):
    """Made up for the test: a room listed under two names, one never visited, and one without a number."""
    return from_rows(spark, [(40, "blue"), (61, "lab"), (61, "old lab"), (70, "attic"), (None, "shed")], ["room", "label"])


def test_inferred_types(visits):
    assert [f.dataType.simpleString() for f in visits.schema] == ["bigint", "string"]


def test_inner_join_on_keeps_both_keys(visits, rooms):
    """Repeated keys multiply on either side; NULL keys never meet."""
    out = rel.join_inner_on(visits, rooms, "room", "room")
    assert out.columns == ["room", "day", "room_right", "label"]
    assert all(r.room == r.room_right for r in out.collect())
    assert sorted((r.day, r.label) for r in out.collect()) == [("fri", "lab"), ("fri", "old lab"), ("mon", "blue"), ("tue", "blue")]


def test_full_outer_keeps_unmatched_and_null_keys(visits, rooms):
    found = {tuple(r) for r in rel.join_full_outer(visits, rooms, "room").collect()}
    matched = {(40, "mon", "blue"), (40, "tue", "blue"), (61, "fri", "lab"), (61, "fri", "old lab")}
    only_visited = {(55, "mon", None), (55, "wed", None), (None, "sat", None)}
    only_listed = {(70, None, "attic"), (None, None, "shed")}
    assert found == matched | only_visited | only_listed
    counts = {r.day: r["count"] for r in rel.outer_join_count(visits, rooms, "room", "day").collect()}
    assert counts == {"mon": 2, "tue": 1, "wed": 1, "fri": 2, "sat": 1, None: 2}


def test_full_outer_with_an_empty_side(visits, rooms):
    assert rel.join_full_outer(visits, rooms.limit(0), "room").count() == 6
    assert rel.join_full_outer(visits.limit(0), rooms, "room").count() == 5


def test_rename_by_position_checks_count(visits):
    assert rel.rename_columns(visits, ["sala", "dia"]).columns == ["sala", "dia"]
    with pytest.raises(ValueError):
        rel.rename_columns(visits, ["sala"])


def test_filters_treat_null_as_failing(visits):
    assert rel.filter_rows(visits, F.col("room") != 40).count() == 3
    assert rel.filter_in(visits, "day", ["fri", "MON"]).count() == 1


def test_group_profile_smallest_first(visits):
    """The mean skips NULL, the count doesn't."""
    out = rel.group_profile(visits.where("day <> 'wed'").withColumn("early", F.col("day") == "mon"), ["early"], "room", "mean", "total")
    assert [(r.early, r["mean"], r.total) for r in out.collect()] == [(True, 47.5, 2), (False, 50.5, 3)]


def test_count_rows_on_empty(spark):
    assert rel.count_rows(spark.createDataFrame([], "x int")).first().total == 0


def test_typed_rows_reject_null_and_store_digits(spark):
    schema = StructType(
        [
            StructField("Nombre", StringType(), True),
            StructField("DNI", StringType(), False),
            StructField("Salario", FloatType(), True),
        ]
    )
    # Made-up people for the test.
    ok = from_rows_typed(spark, [("Ana", 12345678, None)], schema)
    assert ok.first().DNI == "12345678"
    with pytest.raises(Exception, match="not nullable"):
        from_rows_typed(spark, [("Sin", None, 1.0)], schema).collect()
    rdd = spark.sparkContext.parallelize([("Rdd", None, 2.0)])
    with pytest.raises(Exception, match="not nullable"):
        from_rows_typed(spark, rdd, schema).collect()


def test_tax_both_readings(spark):
    df = spark.createDataFrame([(100.0,), (None,), (0.0,)], "total double")
    out = df.transform(pricing.tax_amount, "total", "t").transform(pricing.tax_amount, "total", "d", 0.18, True)
    rows = {r.total: r for r in out.collect()}
    assert rows[100.0].t == pytest.approx(18.0) and rows[100.0].d == pytest.approx(555.5555555)
    assert rows[None].t is None and rows[0.0].t == 0.0


def test_reprice_and_gross_both_factors(spark):
    df = spark.createDataFrame([(1, 100.0)], "k int, precio float")
    repriced = pricing.scale_column(df, "precio")
    assert repriced.columns == ["k", "precio"] and repriced.first().precio == pytest.approx(120.0)
    g = repriced.transform(pricing.gross_price, "precio", "igv").transform(
        pricing.gross_price, "precio", "igv_codigo", pricing.LEGACY_IGV_FACTOR
    ).first()
    assert g.igv == pytest.approx(141.6) and g.igv_codigo == pytest.approx(216.0)


def test_currency_keeps_nulls_and_signs(spark):
    df = spark.createDataFrame([(37.1,), (-3.71,), (None,)], "p double")
    out = {r.p: r.usd for r in pricing.convert_currency(df, "p", "usd").collect()}
    assert out[37.1] == pytest.approx(10.0) and out[-3.71] == pytest.approx(-1.0) and out[None] is None


def test_draws_known_value_and_balance(spark):
    # md5("0:1") begins with 81c99680.
    df = spark.range(0, 4000).withColumnRenamed("id", "k")
    first = draws.uniform_column(df.where("k = 1"), "k", "u").first().u
    assert first == pytest.approx(0x81C99680 / 2**32)
    labels = draws.assign_category(df, "k", "c").groupBy("c").count().collect()
    assert {r.c for r in labels} == set(draws.LOAN_STATES)
    assert all(abs(r["count"] - 1000) < 150 for r in labels)


def test_numbered_sort_and_top_k(spark):
    df = spark.createDataFrame([(i, float(i % 7) if i % 5 else None) for i in range(200)], "id long, v double").repartition(7)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    numbered = [(r.posicion, r.id) for r in numbered_sort(df, order).collect()]
    expected = [r.id for r in df.orderBy(*order).collect()]
    assert sorted(numbered) == list(zip(range(1, 201), expected))
    top = top_k(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], 3).collect()
    assert [r.posicion for r in top] == [1, 2, 3] and [r.id for r in top] == [6, 13, 27]


def test_concat_by_key_numeric_order(spark):
    df = spark.createDataFrame([(1, 10), (1, 9), (1, 100), (2, 5)], "k long, v long")
    out = {r.k: r.s for r in rel.concat_by_key(df, "k", "v", "s").collect()}
    assert out == {1: "9,10,100", 2: "5"}


def test_values_table_one_column(spark):
    t = from_values(spark, ["CA", "TX"], "addr_state")
    assert t.columns == ["addr_state"] and t.count() == 2
