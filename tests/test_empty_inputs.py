"""Jobs over empty input tables: counts are 0, extremes NULL, reports empty,
and nothing fails."""

from __future__ import annotations

from pathlib import Path

import pytest

from quipu.plans import credit, files, loan_streams, loans, orders, sales, store
from tests.conftest import ODD


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_tables")
    for f in Path(ODD).glob("*.parquet"):
        schema = spark.read.parquet(str(f)).schema
        spark.createDataFrame([], schema).write.parquet(str(Path(folder) / f.name))
    return str(folder)


def test_counts_are_zero(spark, empty_dir):
    assert credit.row_count(spark, empty_dir).first().total == 0
    assert credit.approx_distinct_ids(spark, empty_dir).first().clientes == 0
    assert loans.seed_count(spark, empty_dir).first().total == 0
    assert {r.addr_state: r.prestamos for r in loans.loans_per_listed_state(spark, empty_dir).collect()} == {
        "CA": 0, "TX": 0, "NY": 0, "WA": 0
    }


def test_extremes_are_null(spark, empty_dir):
    assert store.highest_price(spark, empty_dir).first().maximo is None
    assert loans.total_funded(spark, empty_dir).first().total is None


@pytest.mark.parametrize(
    "job",
    [
        credit.education_levels, credit.age_by_education, credit.screen_no_risk, credit.lowest_pd_over_35,
        credit.woe_by_education, credit.pd_calibration, credit.pd_quantiles, credit.repeated_ids,
        sales.load_sales_txt, sales.quarantine, sales.load_audit, sales.client_totals,
        store.latest_sales, store.monthly, store.top_products, store.first_sale, store.any_five,
        store.approx_products_per_store, store.upper_product_names, store.rows_round_trip,
        loans.amount_quantiles, loans.replayed_rows, loans.stream_lateness, loans.state_codes,
        orders.customer_totals, orders.customers_orders_outer, orders.outer_rows_by_country,
        orders.orders_by_freight, orders.products_per_order, orders.employees_typed,
        files.text_lines, loan_streams.conform_stream,
    ],
    ids=lambda f: f"{f.__module__.rsplit('.', 1)[-1]}.{f.__name__}",
)
def test_reports_are_empty(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_fan_in_on_empty_input_leaves_an_empty_table(spark, empty_dir):
    assert loan_streams.fan_in_job(spark, empty_dir).count() == 0
    assert loan_streams.counts_by_origin_job(spark, empty_dir).count() == 0
