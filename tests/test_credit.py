"""Credit jobs against equivalent SQL, on regular and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quipu.plans import credit
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (credit.credit_rows, credit.LOADED_CREDIT_ROWS_SQL),
    (credit.education_levels, credit.EDUCATION_LEVELS_SQL),
    (credit.age_by_education, credit.AGE_BY_EDUCATION_SQL),
    (credit.screen_no_risk, credit.SCREEN_NO_RISK_SQL),
    (credit.screen_card_users, credit.SCREEN_CARD_USERS_SQL),
    (credit.lowest_pd_over_35, credit.LOWEST_PD_OVER_35_SQL),
    (credit.lowest_pd_single_heavy_users, credit.LOWEST_PD_SINGLE_HEAVY_USERS_SQL),
    (credit.row_count, credit.ROW_COUNT_SQL),
    (credit.count_by_sex, credit.COUNT_BY_SEX_SQL),
    (credit.mean_age_by_sex, credit.MEAN_AGE_BY_SEX_SQL),
    (credit.mean_age_female, credit.MEAN_AGE_FEMALE_SQL),
    (credit.default_rate_by_segment, credit.DEFAULT_RATE_BY_SEGMENT_SQL),
    (credit.woe_by_education, credit.WOE_BY_EDUCATION_SQL),
    (credit.pd_calibration, credit.PD_CALIBRATION_SQL),
    (credit.repeated_ids, credit.REPEATED_IDS_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_pd_quantiles_rank_error(spark, data_dir):
    pds = [r.PD for r in credit.credit_rows(spark, data_dir).where(F.col("PD").isNotNull()).select("PD").collect()]
    n = len(pds)
    out = {r.q: r.pd for r in credit.pd_quantiles(spark, data_dir).collect()}
    assert sorted(out) == credit.PD_QUANTILES
    for q, v in out.items():
        assert v in pds
        below = sum(1 for p in pds if p < v)
        at_or_below = sum(1 for p in pds if p <= v)
        assert below <= q * n + 0.01 * n
        assert at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_approx_distinct_ids_within_two_percent(spark, data_dir):
    exact = credit.credit_rows(spark, data_dir).where(F.col("ID").isNotNull()).select("ID").distinct().count()
    est = credit.approx_distinct_ids(spark, data_dir).first().clientes
    assert abs(est - exact) <= round(0.02 * exact)
