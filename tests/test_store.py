"""Store sales jobs against equivalent SQL, on regular and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quipu.plans import store
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (store.sales_usd, store.SALES_USD_SQL),
    (store.save_and_read_any_case, store.STORE_SALES_SQL),
    (store.latest_sales, store.LATEST_SALES_SQL),
    (store.monthly, store.MONTHLY_SQL),
    (store.by_store, store.BY_STORE_SQL),
    (store.by_gender, store.BY_GENDER_SQL),
    (store.top_products, store.TOP_PRODUCTS_SQL),
    (store.first_sale, store.FIRST_SALE_SQL),
    (store.highest_price, store.HIGHEST_PRICE_SQL),
    (store.upper_product_names, store.UPPER_PRODUCT_NAMES_SQL),
    (store.rows_round_trip, store.STORE_SALES_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_latest_merge_is_idempotent_and_order_free(spark):
    first = sorted(store.latest_sales(spark, ODD).collect())
    again = sorted(store.latest_sales(spark, ODD).collect())
    assert first == again
    keys = [r.venta_id for r in first]
    assert len(keys) == len(set(keys))


def test_any_five_is_a_sub_multiset(spark):
    rows = store.any_five(spark, ODD).collect()
    assert len(rows) == 5
    table = store.store_sales(spark, ODD)
    for r in set(rows):
        cond = F.lit(True)
        for c in table.columns:
            cond = cond & F.col(c).eqNullSafe(r[c])
        assert table.where(cond).count() >= rows.count(r)


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_approx_products_within_five_percent(spark, data_dir):
    exact = {
        r.tienda: r.n
        for r in store.store_sales(spark, data_dir)
        .groupBy("tienda")
        .agg(F.count_distinct("producto").alias("n"))
        .collect()
    }
    for r in store.approx_products_per_store(spark, data_dir).collect():
        assert abs(r.productos - exact[r.tienda]) <= 0.05 * exact[r.tienda]


def test_upsert_in_batches_equals_one_load(spark):
    from quipu.operators.latest import merge_latest_by_range

    sales = store.store_sales(spark, ODD)
    whole = sorted(store.latest_sales(spark, ODD).collect())
    cut = sales.agg(F.percentile_approx("cargado_en", 0.5)).first()[0]
    late = sales.where(F.col("cargado_en") >= cut)
    early = sales.where(F.col("cargado_en") < cut)
    table = "quipu_retail.ventas_vigentes_lotes"
    merge_latest_by_range(late, table, "venta_id", store.SALE_VERSION_ORDER, 1000, reset=True)
    store.upsert_sales(early, table, width=1000)
    assert sorted(spark.read.table(table).drop("rango_clave").collect()) == whole
    store.upsert_sales(sales.sample(0.3, seed=7), table, width=1000)
    assert sorted(spark.read.table(table).drop("rango_clave").collect()) == whole


def test_upsert_rewrites_only_touched_ranges(spark):
    from quipu.operators.latest import merge_latest_by_range

    table = "quipu_retail.ventas_por_rango"
    sales = store.store_sales(spark, ODD)
    merge_latest_by_range(sales, table, "venta_id", store.SALE_VERSION_ORDER, 1000, reset=True)

    def files_by_range():
        rows = spark.read.table(table).select("rango_clave", F.input_file_name().alias("f")).distinct().collect()
        out = {}
        for r in rows:
            out.setdefault(r.rango_clave, set()).add(r.f)
        return out

    before = files_by_range()
    assert len(before) > 3
    touched = sorted(before)[1]
    load = sales.where(F.floor(F.col("venta_id") / 1000) == touched).withColumn(
        "cargado_en", F.col("cargado_en") + F.expr("INTERVAL 1 DAY")
    )
    store.upsert_sales(load, table, width=1000)
    after = files_by_range()
    assert after[touched] != before[touched]
    assert all(after[r] == before[r] for r in before if r != touched)
    changed = spark.read.table(table).where(F.col("rango_clave") == touched)
    assert changed.count() == load.select("venta_id").distinct().count()


def test_range_upsert_refuses_an_unranged_table(spark):
    from quipu.operators.latest import merge_latest

    table = "quipu_retail.ventas_sin_rangos"
    merge_latest(store.store_sales(spark, ODD), table, "venta_id", store.SALE_VERSION_ORDER, reset=True)
    with pytest.raises(ValueError, match="rango_clave"):
        store.upsert_sales(store.store_sales(spark, ODD), table)


def test_interrupted_swap_is_finished_by_the_next_run(spark):
    from quipu.operators.latest import merge_latest

    table = "quipu_retail.ventas_swap"
    whole = sorted(store.latest_sales(spark, ODD).collect())
    merge_latest(store.store_sales(spark, ODD), table, "venta_id", store.SALE_VERSION_ORDER, reset=True)
    # Simulate a run stopped after writing the merged rows but before the swap.
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}__next")
    assert not spark.catalog.tableExists(table)
    merge_latest(store.store_sales(spark, ODD).limit(50), table, "venta_id", store.SALE_VERSION_ORDER)
    assert sorted(spark.read.table(table).collect()) == whole


def test_upsert_over_files_of_an_earlier_session(spark):
    from quipu.operators.latest import latest_per_key, merge_latest
    from quipu.sources.catalog import default_location

    table = "quipu_retail.ventas_huerfanas"
    spark.sql("CREATE DATABASE IF NOT EXISTS quipu_retail")
    sales = store.store_sales(spark, ODD)
    whole = sorted(store.latest_sales(spark, ODD).collect())
    cut = sales.agg(F.percentile_approx("cargado_en", 0.5)).first()[0]
    # Files of the table as an earlier session left them, unknown to this catalog.
    early = latest_per_key(sales.where(F.col("cargado_en") < cut), "venta_id", store.SALE_VERSION_ORDER)
    early.write.parquet(default_location(spark, table))
    merge_latest(sales.where(F.col("cargado_en") >= cut), table, "venta_id", store.SALE_VERSION_ORDER)
    assert sorted(spark.read.table(table).collect()) == whole


def test_range_upsert_adopts_files_of_an_earlier_session(spark):
    from quipu.operators.latest import RANGE_COLUMN, key_range, latest_per_key
    from quipu.sources.catalog import default_location

    table = "quipu_retail.ventas_rangos_huerfanas"
    spark.sql("CREATE DATABASE IF NOT EXISTS quipu_retail")
    sales = store.store_sales(spark, ODD)
    whole = sorted(store.latest_sales(spark, ODD).collect())
    cut = sales.agg(F.percentile_approx("cargado_en", 0.5)).first()[0]
    # Partitioned files as an earlier session left them, unknown to this catalog.
    early = latest_per_key(sales.where(F.col("cargado_en") < cut), "venta_id", store.SALE_VERSION_ORDER)
    early.withColumn(RANGE_COLUMN, key_range("venta_id", 1000)).write.partitionBy(RANGE_COLUMN).parquet(
        default_location(spark, table)
    )
    store.upsert_sales(sales.where(F.col("cargado_en") >= cut), table, width=1000)
    assert sorted(spark.read.table(table).drop(RANGE_COLUMN).collect()) == whole


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_load_days(spark, data_dir):
    assert_same_rows(store.load_days(spark, data_dir), store.LOAD_DAYS_SQL, data_dir)


def test_load_days_agree_with_replaying_the_loads(spark):
    from quipu.operators.latest import RANGE_COLUMN, merge_latest_by_range

    sales = store.store_sales(spark, ODD).withColumn("dia", F.to_date("cargado_en"))
    report = {r.dia: r for r in store.load_days(spark, ODD).collect()}
    days = sorted(report)[:4]
    table = "quipu_retail.ventas_por_dia"
    stored = set()
    for i, day in enumerate(days):
        load = sales.where(F.col("dia") == day).drop("dia")
        ids = {r.venta_id for r in load.select("venta_id").distinct().collect()}
        assert report[day].ventas_nuevas == len(ids - stored)
        assert report[day].ventas_reemplazadas == len(ids & stored)
        merge_latest_by_range(load, table, "venta_id", store.SALE_VERSION_ORDER, store.SALE_ID_RANGE, reset=(i == 0))
        stored |= ids
    assert spark.read.table(table).count() == len(stored)
    assert spark.read.table(table).select(RANGE_COLUMN).distinct().count() >= 1


def test_range_upsert_refuses_another_width(spark):
    from quipu.operators.latest import merge_latest_by_range

    table = "quipu_retail.ventas_ancho"
    sales = store.store_sales(spark, ODD)
    merge_latest_by_range(sales, table, "venta_id", store.SALE_VERSION_ORDER, 1000, reset=True)
    with pytest.raises(ValueError, match="ranges of 1000"):
        store.upsert_sales(sales.limit(10), table, width=2000)
    store.upsert_sales(sales.limit(10), table, width=1000)


def test_range_upsert_checks_a_table_of_unknown_width_by_its_rows(spark):
    from quipu.operators.latest import WIDTH_PROPERTY

    table = "quipu_retail.ventas_ancho_desconocido"
    sales = store.store_sales(spark, ODD)
    stored = store.upsert_sales(sales, table, width=1000).count()
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{WIDTH_PROPERTY}')")
    with pytest.raises(ValueError, match="another width"):
        store.upsert_sales(sales, table, width=2000)
    assert store.upsert_sales(sales, table, width=1000).count() == stored
