"""Loan snapshot jobs against equivalent SQL, on regular and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quipu.plans import loans
from tests.conftest import MEDIUM, ODD, assert_same_rows

CASES = [
    (loans.seed_ctas, loans.LOAN_SEED_ROWS_SQL),
    (loans.query_path, loans.LOAN_SEED_ROWS_SQL),
    (loans.seed_count, loans.SEED_COUNT_SQL),
    (loans.repayment_by_state, loans.REPAYMENT_BY_STATE_SQL),
    (loans.in_listed_states, loans.IN_LISTED_STATES_SQL),
    (loans.loans_per_listed_state, loans.LOANS_PER_LISTED_STATE_SQL),
    (loans.total_funded, loans.TOTAL_FUNDED_SQL),
    (loans.replayed_rows, loans.REPLAYED_ROWS_SQL),
]


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_ctas_rerun_keeps_count(spark):
    assert loans.seed_ctas(spark, ODD).count() == loans.seed_ctas(spark, ODD).count()


def test_seed_ingest_stamps_one_instant(spark):
    rows = loans.seed_ingest(spark, ODD)
    again = loans.seed_ingest(spark, ODD)
    assert rows.count() == again.count() == loans.loan_seed(spark, ODD).count()
    stamps = again.agg(F.countDistinct("timestamp"), F.count("timestamp"), F.min("type"), F.max("type")).first()
    assert stamps[0] == 1 and stamps[1] == again.count() and stamps[2] == stamps[3] == "batch"


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_amount_quantiles_rank_error(spark, data_dir):
    seed = loans.loan_seed(spark, data_dir).collect()
    groups = {}
    for r in seed:
        groups.setdefault(r.addr_state, []).append(r.funded_amnt)
    for r in loans.amount_quantiles(spark, data_dir).collect():
        values = groups[r.addr_state]
        n = len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values
            assert sum(1 for x in values if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in values if x <= v) >= q * n - 0.01 * n


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("bucket", [7, None])
def test_stream_lateness_matches_a_single_scan(spark, data_dir, bucket):
    assert_same_rows(loans.stream_lateness(spark, data_dir, bucket), loans.STREAM_LATENESS_SQL, data_dir)


def test_lateness_bucket_grows_with_the_square_root():
    assert loans.lateness_bucket(10) == 1024
    assert loans.lateness_bucket(10**12) == 2**20


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_state_codes(spark, data_dir):
    assert_same_rows(loans.state_codes(spark, data_dir), loans.STATE_CODES_SQL, data_dir)
