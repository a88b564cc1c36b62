"""Order database jobs against equivalent SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from quipu.plans import orders
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (orders.order_revenue, orders.ORDER_REVENUE_SQL),
    (orders.customer_totals, orders.CUSTOMER_TOTALS_SQL),
    (orders.top_customers, orders.TOP_CUSTOMERS_SQL),
    (orders.employee_sales_by_year, orders.EMPLOYEE_SALES_BY_YEAR_SQL),
    (orders.territory_region, orders.TERRITORY_REGION_SQL),
    (orders.customers_orders_outer, orders.CUSTOMERS_ORDERS_OUTER_SQL),
    (orders.outer_rows_by_country, orders.OUTER_ROWS_BY_COUNTRY_SQL),
    (orders.shipping_by_shipper, orders.SHIPPING_BY_SHIPPER_SQL),
    (orders.late_shipments, orders.LATE_SHIPMENTS_SQL),
    (orders.shipper_names, orders.SHIPPER_NAMES_SQL),
    (orders.employees_typed, orders.EMPLOYEES_TYPED_SQL),
    (orders.region_renamed, orders.REGION_RENAMED_SQL),
    (orders.products_per_order, orders.PRODUCTS_PER_ORDER_SQL),
    (orders.order_amount_draw, orders.ORDER_AMOUNT_DRAW_SQL),
    (orders.customer_category, orders.CUSTOMER_CATEGORY_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_numbered_sort_in_order(spark, data_dir):
    assert_same_rows(orders.orders_by_freight(spark, data_dir), orders.ORDERS_BY_FREIGHT_SQL, data_dir, ordered=True)
