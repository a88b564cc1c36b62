"""Catalog tables: replacing, re-running, names in any case, stale locations."""

from __future__ import annotations

from quipu.sources.catalog import create_table_as, default_location, save_table, scan_path_sql, scan_table


def test_save_replaces_and_reads_any_case(spark):
    df = spark.range(10).withColumnRenamed("id", "Código")
    save_table(df, "quipu_test.Tabla_Mixta")
    save_table(df, "quipu_test.Tabla_Mixta")
    assert scan_table(spark, "QUIPU_TEST.tabla_mixta").count() == 10
    assert scan_table(spark, "quipu_test.tabla_mixta").select("código").count() == 10


def test_save_over_files_left_by_an_earlier_session(spark):
    name = "quipu_test.restos"
    spark.sql("CREATE DATABASE IF NOT EXISTS quipu_test")
    location = default_location(spark, name)
    spark.range(100).write.mode("overwrite").parquet(location)
    assert not spark.catalog.tableExists(name)
    out = save_table(spark.range(7), name)
    assert out.count() == 7


def test_ctas_over_files_left_by_an_earlier_session(spark, tmp_path):
    source = str(tmp_path / "src.parquet")
    spark.range(5).write.parquet(source)
    name = "quipu_test.restos_ctas"
    spark.sql("CREATE DATABASE IF NOT EXISTS quipu_test")
    spark.range(50).write.mode("overwrite").parquet(default_location(spark, name))
    query = f"SELECT * FROM parquet.`{source}`"
    assert create_table_as(spark, name, query).count() == 5
    assert create_table_as(spark, name, query).count() == 5


def test_query_files_by_path(spark, tmp_path):
    path = str(tmp_path / "odd name's.parquet")
    spark.range(3).write.parquet(path)
    assert scan_path_sql(spark, path).count() == 3


def test_ingest_parquet_stamps_and_replaces(spark, tmp_path):
    from pyspark.sql import functions as F

    from quipu.sources.catalog import ingest_parquet

    path = str(tmp_path / "in.parquet")
    spark.range(4).write.parquet(path)
    ingest_parquet(spark, path, "quipu_test.ingesta", "batch")
    out = ingest_parquet(spark, path, "quipu_test.ingesta", "batch")
    assert out.count() == 4
    row = out.agg(F.countDistinct("timestamp"), F.min("type")).first()
    assert row[0] == 1 and row[1] == "batch"


def test_command_line_runs_a_job_and_saves_it(spark):
    from quipu.__main__ import main
    from tests.conftest import SMALL

    assert main(["credit.row_count", SMALL, "--save", "quipu_test.conteo"]) == 0
    assert spark.read.table("quipu_test.conteo").first().total > 0


def test_repeated_saves_after_taking_over_old_files(spark):
    name = "quipu_test.restos_repetidos"
    spark.sql("CREATE DATABASE IF NOT EXISTS quipu_test")
    spark.range(100).write.mode("overwrite").parquet(default_location(spark, name))
    assert save_table(spark.range(7), name).count() == 7
    assert save_table(spark.range(3), name).count() == 3
    assert save_table(spark.range(5).selectExpr("id", "id % 2 AS p"), name, partition_by=["p"]).count() == 5


def test_command_line_lists_jobs(capsys):
    from quipu.__main__ import list_jobs, main

    jobs = dict(list_jobs())
    assert "credit.age_by_education" in jobs and "loan_streams.fan_in_job" in jobs
    assert main(["--list"]) == 0
    assert "store.latest_sales" in capsys.readouterr().out
