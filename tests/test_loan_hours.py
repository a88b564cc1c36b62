"""Hourly loan totals of a stream: late and repeated records, any order of arrival, stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quipu.plans import loan_streams
from quipu.session import run_table
from quipu.streaming.live import CompleteResult, create_progress_table, publish_result
from tests.conftest import MEDIUM, ODD, assert_same_rows


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_dir):
    assert_same_rows(loan_streams.hourly_job(spark, data_dir), loan_streams.HOURLY_SQL, data_dir)


def test_order_batches_and_restarts_change_nothing(spark, tmp_path):
    records = spark.read.parquet(f"{ODD}/loan_stream.parquet")
    want = sorted(map(tuple, loan_streams.hourly_job(spark, ODD).collect()))
    table, folder = run_table(loan_streams.HOURLY_TABLE), str(tmp_path / "arrivals")
    parts = F.pmod(F.xxhash64("value", "type", "timestamp"), F.lit(3))
    for part in (2, 0, 1, 1):  # the last delivery is a repeated one
        records.where(parts == part).orderBy(F.rand(part)).repartition(2).write.mode("append").parquet(folder)
        arriving = loan_streams.stream_files(spark, folder, records.schema, files_per_batch=1)
        result = loan_streams.follow_hours(arriving, table)
    assert sorted(map(tuple, result.collect())) == want


def test_repeated_batch_replaces_its_result(spark):
    """A batch that was written but not yet noted as done runs again after a restart."""
    result, progress = run_table("quipu_loans.r"), run_table("quipu_loans.p")
    batches = [spark.createDataFrame([("a", n)], "type string, count bigint") for n in range(4)]
    publish_result(batches[0].limit(0), result)
    create_progress_table(spark, batches[0], progress)
    reader = spark.read.table(result)
    assert reader.count() == 0
    sink = CompleteResult(result, progress)
    for at in (0, 1, 1, 2, 3):
        sink(batches[at], at)
        assert [tuple(r) for r in spark.read.table(result).collect()] == [("a", at)]
    assert sorted((r.batch_id, r["count"]) for r in spark.read.table(progress).collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]
