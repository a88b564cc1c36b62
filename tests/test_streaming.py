"""Streaming loan jobs: exact final tables, restarts, crashes and schema checks."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quipu.plans import loan_streams, loans
from quipu.streaming import loan_table, writers
from quipu.streaming.loan_table import LOAN_COLUMNS, BatchPublisher, create_loan_table, loan_rows
from tests.conftest import MEDIUM, ODD, assert_same_rows, duck_rows


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_conform_keeps_every_row(spark, data_dir):
    assert_same_rows(loan_streams.conform_stream(spark, data_dir), loan_streams.CONFORMED_ROWS_SQL, data_dir)


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_fan_in_final_table(spark, data_dir):
    table = loan_streams.fan_in_job(spark, data_dir)
    assert_same_rows(table.where(F.col("type") != "batch"), loan_streams.STREAMED_ROWS_SQL, data_dir)
    seed_part = table.where(F.col("type") == "batch").drop("type", "timestamp")
    assert_same_rows(seed_part, "SELECT * FROM loan_seed", data_dir)


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_live_counts_and_totals(spark, data_dir):
    assert_same_rows(loan_streams.counts_by_origin_job(spark, data_dir), loan_streams.COUNTS_BY_ORIGIN_SQL, data_dir)
    assert_same_rows(loan_streams.state_totals_job(spark, data_dir), loan_streams.STATE_TOTALS_SQL, data_dir)


def test_progress_counts_never_go_down(spark):
    progress = loan_streams.counts_progress_job(spark, ODD).collect()
    _, final = duck_rows(loan_streams.COUNTS_BY_ORIGIN_SQL, ODD)
    by_batch = {}
    for r in progress:
        by_batch.setdefault(r.batch_id, {})[r.type] = r["count"]
    seen = {}
    for batch in sorted(by_batch):
        for t, c in by_batch[batch].items():
            assert c >= seen.get(t, 0)
            seen[t] = c
    assert seen == dict(final)


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_enrich_matches_formula(spark, data_dir):
    out = loan_streams.enrich_stream(spark, data_dir)
    assert_same_rows(out, loan_streams.ENRICHED_LOANS_SQL, data_dir)
    assert out.where((F.col("funded_amnt") < 2000) | (F.col("funded_amnt") > 4999)).count() == 0


def _staged_source(spark, data_dir):
    """Split loan_stream into two arrival files in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-arrivals-", dir="/tmp")
    stream = spark.read.parquet(f"{data_dir}/loan_stream.parquet")
    median = stream.agg(F.percentile_approx("value", 0.5)).first()[0]
    return folder, stream, median


def test_restart_and_crashes_publish_exactly_once(spark):
    folder, stream, median = _staged_source(spark, ODD)
    schema = stream.schema
    stream.where(F.col("value") <= median).coalesce(1).write.parquet(f"{folder}/part1")
    table = "quipu_loans.prestamos_reinicio"
    create_loan_table(spark, table)

    def start(publisher_cls=BatchPublisher):
        arriving = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        deduped = writers.drop_redeliveries(arriving.where(F.col("type") == "stream A"), ["type", "value"])
        rows = loan_table.conform(deduped)
        q = (
            rows.writeStream.foreachBatch(publisher_cls(spark, table, "a"))
            .option("checkpointLocation", loan_table.writer_checkpoint(spark, table, "a"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q

    class CrashBeforePublish(BatchPublisher):
        def __call__(self, batch, batch_id):
            batch.select(*LOAN_COLUMNS).write.parquet(f"{self.location}/_staging/crashed-{batch_id}")
            raise RuntimeError("crash before publishing")

    class CrashAfterPublish(BatchPublisher):
        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            raise RuntimeError("crash after publishing")

    with pytest.raises(Exception):
        start(CrashBeforePublish).processAllAvailable()
    start()
    stream.where(F.col("value") > median).coalesce(1).write.parquet(f"{folder}/part2")
    with pytest.raises(Exception):
        start(CrashAfterPublish).processAllAvailable()
    start()
    start()

    expected = (
        stream.where(F.col("type") == "stream A").dropDuplicates(["type", "value"]).select(*LOAN_COLUMNS)
    )
    got = loan_rows(spark, table)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() == got.dropDuplicates(["type", "loan_id"]).count()


def test_schema_mismatch_is_refused(spark):
    table = "quipu_loans.prestamos_esquema"
    create_loan_table(spark, table)
    arriving = loan_streams.arriving_loans(spark, ODD).withColumn("funded_amnt", F.col("funded_amnt").cast("long"))
    with pytest.raises(ValueError, match="funded_amnt"):
        writers.start_writer(arriving, table, "mal")
    missing = loan_streams.arriving_loans(spark, ODD).drop("addr_state")
    with pytest.raises(ValueError, match="addr_state"):
        writers.start_writer(missing, table, "mal")


def test_writer_without_checkpoint_but_published_batches_is_refused(spark):
    table = loan_streams.CONFORMED_TABLE
    create_loan_table(spark, table)
    writers.await_all([writers.start_writer(loan_streams.arriving_loans(spark, ODD), table, "llegadas")])
    from quipu.session import hadoop_fs

    fs, path = hadoop_fs(spark, loan_table.writer_checkpoint(spark, table, "llegadas"))
    fs.rename(path, hadoop_fs(spark, f"{loan_table.table_location(spark, table)}/_moved_checkpoint")[1])
    with pytest.raises(RuntimeError, match="no checkpoint"):
        writers.start_writer(loan_streams.arriving_loans(spark, ODD), table, "llegadas")


def test_seed_then_rerun_replaces(spark):
    loans.seed_ingest(spark, ODD)
    assert loans.seed_count(spark, ODD).first().total == loans.loan_seed(spark, ODD).count()


def test_rate_ticks_enrich_repeatably(spark):
    ticks = writers.stream_sequence(spark, rows=50, per="batch")
    table = "quipu_loans.prestamos_tick"
    create_loan_table(spark, table)
    loans_stream = writers.stream_enrich(ticks, "value", origin="stream A")
    q = writers.start_writer(loans_stream, table, "ticks", once=True)
    q.awaitTermination()
    rows = loan_rows(spark, table).collect()
    assert len(rows) > 0
    assert all(2000 <= r.funded_amnt <= 4999 for r in rows)
    assert all(r.funded_amnt - 200 < r.paid_amnt <= r.funded_amnt for r in rows)


@pytest.fixture(scope="module")
def folder_of_parts(spark, tmp_path_factory):
    """The odd tables with the loan stream as a folder of part files, and a third writer made up for the test."""
    folder = str(tmp_path_factory.mktemp("parts"))
    stream = spark.read.parquet(f"{ODD}/loan_stream.parquet")
    third = stream.where("type = 'stream A' AND value % 5 = 0").withColumn("type", F.lit("stream C"))
    stream.unionByName(third).repartition(5).write.parquet(f"{folder}/loan_stream.parquet")
    spark.read.parquet(f"{ODD}/loan_seed.parquet").write.parquet(f"{folder}/loan_seed.parquet")
    return folder


def test_stream_in_part_files_is_read_whole(spark, folder_of_parts):
    stream = spark.read.parquet(f"{folder_of_parts}/loan_stream.parquet")
    assert loan_streams.conform_stream(spark, folder_of_parts).count() == stream.count()
    expected = {r["type"]: r["count"] for r in stream.dropDuplicates(["type", "value"]).groupBy("type").count().collect()}
    expected["batch"] = loans.loan_seed(spark, folder_of_parts).count()
    assert {r["type"]: r["count"] for r in loan_streams.counts_by_origin_job(spark, folder_of_parts).collect()} == expected


def test_earlier_result_outlives_later_jobs(spark):
    first = loan_streams.fan_in_job(spark, ODD)
    before = first.count()
    loans.seed_ingest(spark, ODD)
    loan_streams.fan_in_job(spark, ODD)
    assert first.count() == before


def test_live_counts_survive_a_restart(spark):
    from quipu.streaming import live

    table = loan_streams.LOAN_TABLE
    loan_table.seed_loan_table(spark, loans.loan_seed(spark, ODD), table)
    result = "quipu_loans.conteo_reinicio"

    def count_once():
        aggregate = live.counts_by_origin(live.stream_loan_table(spark, table))
        writers.await_all([live.start_live(aggregate, table, "conteo_reinicio", result)])
        spark.catalog.refreshTable(result)
        return {r.type: r["count"] for r in spark.read.table(result).collect()}

    seed_rows = loans.loan_seed(spark, ODD).count()
    assert count_once() == {"batch": seed_rows}
    streams = loan_streams.writer_streams(spark, ODD)
    writers.await_all([writers.start_writer(streams["stream_a"], table, "stream_a")])
    after_a = count_once()
    writers.await_all([writers.start_writer(streams["stream_b"], table, "stream_b")])
    final = count_once()
    _, expected = duck_rows(loan_streams.COUNTS_BY_ORIGIN_SQL, ODD)
    assert final == dict(expected)
    assert after_a["batch"] == seed_rows and after_a["stream A"] == final["stream A"]


def test_two_writers_crash_concurrently_and_recover(spark):
    table = "quipu_loans.prestamos_dos_caidas"
    loan_table.create_loan_table(spark, table)
    schema = spark.read.parquet(f"{ODD}/loan_stream.parquet").schema

    class CrashBeforePublish(BatchPublisher):
        def __call__(self, batch, batch_id):
            batch.select(*LOAN_COLUMNS).write.parquet(f"{self.location}/_staging/caida-{self.writer}-{batch_id}")
            raise RuntimeError("crash before publishing")

    class CrashAfterPublish(BatchPublisher):
        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            raise RuntimeError("crash after publishing")

    def start(writer, origin, publisher_cls):
        arriving = loan_streams.stream_files(spark, f"{ODD}/loan_stream.parquet", schema)
        rows = loan_table.conform(
            writers.drop_redeliveries(arriving.where(F.col("type") == origin), ["type", "value"])
        )
        return (
            rows.writeStream.foreachBatch(publisher_cls(spark, table, writer))
            .option("checkpointLocation", loan_table.writer_checkpoint(spark, table, writer))
            .trigger(availableNow=True)
            .start()
        )

    crashed = [start("a", "stream A", CrashBeforePublish), start("b", "stream B", CrashAfterPublish)]
    for q in crashed:
        with pytest.raises(Exception):
            q.awaitTermination()
    writers.await_all([start("a", "stream A", BatchPublisher), start("b", "stream B", BatchPublisher)])
    assert_same_rows(loan_rows(spark, table), loan_streams.STREAMED_ROWS_SQL, ODD)


def test_table_is_not_replaced_under_running_streams(spark):
    table = "quipu_loans.prestamos_en_uso"
    create_loan_table(spark, table)
    ticks = writers.stream_sequence(spark, rows=5, per="batch")
    query = writers.start_writer(writers.stream_enrich(ticks, "value", origin="stream A"), table, "vivo", once=False, interval="1 second")
    try:
        with pytest.raises(RuntimeError, match="stop the streams"):
            create_loan_table(spark, table)
    finally:
        query.stop()
    assert create_loan_table(spark, table).count() == 0
