"""Physical plans: filters and projections reach the scans, top-k never sorts
everything, joins are shaped against skew, and Python runs only where a user
function is the point."""

from __future__ import annotations

import pytest

from quipu.operators.latest import latest_per_key
from quipu.plans import credit, loans, orders, sales, store
from tests.conftest import MEDIUM


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_in_list_is_pushed_to_parquet(spark):
    text = plan(loans.in_listed_states(spark, MEDIUM))
    assert "PushedFilters: [In(addr_state, [CA,NY,TX,WA])]" in text


def test_projection_prunes_the_scan(spark):
    text = plan(store.sales_usd(spark, MEDIUM))
    assert "ReadSchema: struct<venta_id:bigint,tienda:string,genero:string,precio_de_venta:double>" in text


def test_header_filter_reaches_the_scan(spark):
    text = plan(credit.credit_rows(spark, MEDIUM))
    assert "Not(EqualTo(line_no,1))" in text


def test_group_filter_runs_before_the_aggregate(spark):
    text = plan(credit.mean_age_female(spark, MEDIUM))
    aggregate_at = text.index("HashAggregate")
    assert text.index("= F)", aggregate_at) > aggregate_at


def test_top_k_keeps_k_rows_per_task(spark):
    text = plan(store.top_products(spark, MEDIUM))
    assert "TakeOrderedAndProject" in text


def test_full_outer_join_is_split_against_skew(spark):
    text = plan(orders.customers_orders_outer(spark, MEDIUM))
    assert "FullOuter" not in text
    assert "LeftAnti" in text and "LeftOuter" in text


def test_details_are_aggregated_before_joining_orders(spark):
    text = plan(orders.customer_totals(spark, MEDIUM))
    orders_join_at = text.index("LeftOuter")
    assert "partial_sum(((unit_price" in text[orders_join_at:]
    assert "partial_sum(((unit_price" not in text[:orders_join_at]


def test_latest_row_is_one_aggregate_with_partial_step(spark):
    text = plan(latest_per_key(store.store_sales(spark, MEDIUM), "venta_id", store.SALE_VERSION_ORDER))
    assert "partial_max" in text and "Window" not in text


@pytest.mark.parametrize(
    "job",
    [
        credit.credit_rows,
        credit.screen_no_risk,
        credit.repeated_ids,
        sales.sales_rows,
        sales.load_audit,
        store.latest_sales,
        store.by_store,
        orders.order_amount_draw,
        orders.customer_category,
        orders.customer_totals,
        loans.repayment_by_state,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, MEDIUM))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_user_function_runs_in_arrow_batches(spark):
    text = plan(store.upper_product_names(spark, MEDIUM))
    assert "ArrowEvalPython" in text


def test_range_upsert_reads_only_touched_ranges(spark):
    from quipu.operators.latest import RANGE_COLUMN, key_range, merge_latest_by_range

    sales = store.store_sales(spark, MEDIUM)
    table = "quipu_retail.rangos_plan"
    merge_latest_by_range(sales, table, "venta_id", store.SALE_VERSION_ORDER, 1000, reset=True)
    load = sales.where("venta_id < 1000000001000").withColumn(RANGE_COLUMN, key_range("venta_id", 1000))
    stored = spark.read.table(table).join(load.select(RANGE_COLUMN).distinct(), RANGE_COLUMN, "left_semi")
    assert "dynamicpruning" in plan(stored)
