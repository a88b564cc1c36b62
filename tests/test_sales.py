"""Sales file jobs against equivalent SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from quipu.plans import sales
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (sales.sales_rows, sales.LOADED_SALES_ROWS_SQL),
    (sales.quarantine, sales.QUARANTINED_LINES_SQL),
    (sales.load_audit, sales.LOAD_AUDIT_SQL),
    (sales.line_tax, sales.LINE_TAX_SQL),
    (sales.line_reprice, sales.LINE_REPRICE_SQL),
    (sales.line_gross_price, sales.LINE_GROSS_PRICE_SQL),
    (sales.client_totals, sales.CLIENT_TOTALS_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_audit_laws(spark):
    for r in sales.load_audit(spark, ODD).collect():
        assert r.lineas == 1 + r.vacias + r.cargadas
        assert r.rechazadas <= r.cargadas


def test_load_replaces_table(spark):
    first = sales.load_sales_txt(spark, ODD).count()
    second = sales.load_sales_txt(spark, ODD).count()
    assert first == second == sales.sales_rows(spark, ODD).count()


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_quarantine_by_reason(spark, data_dir):
    assert_same_rows(sales.quarantine_by_reason(spark, data_dir), sales.QUARANTINE_BY_REASON_SQL, data_dir)
