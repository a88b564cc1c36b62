"""Text and XML staging, the order-database source layer, JDBC helpers and secrets."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quipu.plans import files, source_db
from quipu.sources import snapshot
from quipu.sources.jdbc import JdbcConnection, SecretNotFound, SecretStore
from tests.conftest import MEDIUM, ODD, assert_same_rows


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_text_lines_round_trip(spark, data_dir):
    assert_same_rows(files.text_lines(spark, data_dir), files.TEXT_LINES_SQL, data_dir)


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_xml_records_round_trip(spark, data_dir):
    assert_same_rows(files.xml_records(spark, data_dir), files.XML_RECORDS_SQL, data_dir)


def test_xml_escapes_markup(spark, tmp_path):
    from quipu.sources.files import scan_xml, stage_xml

    # Made-up supplier rows for the test, with characters XML must escape.
    rows = [(1, "Smith & Sons <Ltd>", None), (2, "A \"quoted\" 'name'", "x")]
    df = spark.createDataFrame(rows, "supplier_id bigint, company_name string, city string")
    folder = stage_xml(df, str(tmp_path / "xml"), "supplier")
    back = scan_xml(spark, folder, "supplier", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_snapshot_copy_and_rerun(spark, data_dir):
    assert_same_rows(source_db.snapshot_copy_job(spark, data_dir), source_db.SNAPSHOT_COPY_SQL, data_dir)
    assert_same_rows(source_db.snapshot_copy_job(spark, data_dir), source_db.SNAPSHOT_COPY_SQL, data_dir)
    copied = spark.read.table(f"{source_db.TARGET_DATABASE}.src_territories")
    source = spark.read.parquet(f"{data_dir}/src_territories.parquet")
    assert copied.schema == source.schema
    assert sorted(copied.collect()) == sorted(source.collect())


def test_read_tables_summary_and_missing_name(spark):
    assert_same_rows(source_db.read_tables_job(spark, ODD), source_db.TABLES_SUMMARY_SQL, ODD)
    with pytest.raises(KeyError, match="shippers"):
        source_db.read_tables(spark, source_db.snapshot_source(ODD), ["src_orders", "shippers"])


def test_partitioned_read_keeps_rows_outside_bounds(spark):
    source = source_db.snapshot_source(ODD)
    ids = source.read(spark, "src_orders").agg(F.min("order_id"), F.max("order_id")).first()
    middle_lower = ids[0] + (ids[1] - ids[0]) // 3
    middle_upper = ids[0] + 2 * (ids[1] - ids[0]) // 3
    out = source_db.read_partitioned(spark, source, "src_orders", "order_id", middle_lower, middle_upper, 5)
    assert_same_rows(out, source_db.ORDERS_SQL, ODD)


def test_large_database_tables_are_read_in_ranges(spark, monkeypatch):
    """A database that answers from lists made up for the test; no connection is opened."""
    asked = []

    def whole(session, conn, table, store=None):
        asked.append(table)
        return session.createDataFrame([(5, 2_500_004, 2_500_000)], "lo long, hi long, n long")

    monkeypatch.setattr(snapshot, "scan_jdbc", whole)
    monkeypatch.setattr(snapshot, "scan_jdbc_partitioned", lambda *a: asked.append(a[2:7]))
    source = snapshot.JdbcTables(JdbcConnection("d", "jdbc:x://db.invalid/y", "u"), ("big", "small"), split_by={"big": "id"})
    source.read(spark, "small")
    source.read(spark, "big")
    assert asked[0] == "small" and "min(id)" in asked[1] and asked[2] == ("big", "id", 5, 2_500_005, 3)


def test_secret_lookup_from_env_and_files(tmp_path, monkeypatch):
    store = SecretStore(root=str(tmp_path))
    with pytest.raises(SecretNotFound) as missing:
        store.get("pedidos", "clave")
    assert "pedidos" in str(missing.value) and "clave" in str(missing.value)
    (tmp_path / "pedidos").mkdir()
    # A made-up password for the test.
    (tmp_path / "pedidos" / "clave").write_text("made-up-secret\n")
    assert store.get("pedidos", "clave") == "made-up-secret"
    monkeypatch.setenv(store.env_name("pedidos", "clave"), "made-up-from-env")
    assert store.get("pedidos", "clave") == "made-up-from-env"


def test_password_never_in_repr():
    # Made-up connection details for the test.
    conn = JdbcConnection("org.postgresql.Driver", "jdbc:postgresql://db.invalid/x", "u", password="made-up-pw")
    assert "made-up-pw" not in repr(conn)
    assert conn.options()["password"] == "made-up-pw"


def test_read_with_secret_fails_clearly_when_missing(spark, tmp_path):
    conn = JdbcConnection("d", "jdbc:x://db.invalid/y", "u", secret_scope="pedidos", secret_key="nada")
    with pytest.raises(SecretNotFound, match="nada"):
        source_db.read_with_secret(
            spark, lambda pw: source_db.snapshot_source(ODD), conn, "src_customers", SecretStore(root=str(tmp_path))
        )


def _write_made_up_files(folder):
    """Made-up sales files for the test: header, CRLF endings, quotes, junk."""
    files = {
        "a.txt": "CODIGO,PRODUCTO,CLIENTE,CANTIDAD,PRECIO\r\n"
        + "".join(f"{i},Pan {i},Ana,{i % 7},{i}.50\r\n" for i in range(1, 300))
        + '7,"Leche, caja",Luis,2,3.10\r\n\r\n8,Yogur,Rosa,dos,1O\n',
        "b.txt": "codigo,producto,cliente,cantidad,precio,\n1,Arroz,Juan,1,2.00\n,,,,\n",
    }
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8", newline="")
    return files


def test_scan_lines_numbers_lines_across_splits(spark, tmp_path):
    from quipu.sources.files import scan_lines

    files = _write_made_up_files(tmp_path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in scan_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {}
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")[:-1], start=1):
            expected[(name, i)] = line
    assert got == expected


def test_read_delimited_matches_parsing_lines(spark, tmp_path):
    from quipu.sources.delimited import SALES_SCHEMA, parse_lines
    from quipu.sources.files import read_delimited

    files = _write_made_up_files(tmp_path)
    rows = [
        (name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n")[:-1], start=1)
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    expected = Counter(tuple(r)[1:] for r in parse_lines(lines, SALES_SCHEMA, ",").collect())
    got = Counter(tuple(r)[1:] for r in read_delimited(spark, str(tmp_path), SALES_SCHEMA, ",").collect())
    assert got == expected
    parsed = {r.line_no: r for r in parse_lines(lines, SALES_SCHEMA, ",").where("file_name = 'a.txt'").collect()}
    assert parsed[301].producto == "Leche, caja" and parsed[301].precio == pytest.approx(3.1)
    assert parsed[303].cantidad is None and parsed[303].precio is None


def test_scan_csv_binds_by_position(spark, tmp_path):
    from quipu.sources.delimited import SALES_SCHEMA
    from quipu.sources.files import scan_csv

    (tmp_path / "c.txt").write_text("X,Y,Z,W,V\n5,Sal,Eva,2,1.25\n", encoding="utf-8")
    row = scan_csv(spark, str(tmp_path / "c.txt"), SALES_SCHEMA).first()
    assert (row.codigo, row.producto, row.cliente, row.cantidad) == (5, "Sal", "Eva", 2.0)


def test_secret_read_fails_before_touching_the_database(spark, tmp_path):
    from quipu.sources.jdbc import scan_jdbc_secret

    # Made-up connection details for the test; no database is contacted.
    conn = JdbcConnection("org.postgresql.Driver", "jdbc:postgresql://db.invalid/x", "lector")
    with pytest.raises(SecretNotFound, match="clave"):
        scan_jdbc_secret(spark, conn, "orders", "pedidos", "clave", SecretStore(root=str(tmp_path)))


def test_failed_jdbc_read_does_not_reveal_the_password(spark):
    from quipu.sources.jdbc import scan_jdbc

    # Made-up connection details for the test; the driver class does not
    # exist, so the read fails before any connection is attempted.
    conn = JdbcConnection("org.example.NoSuchDriver", "jdbc:nosuch://db.invalid/x", "lector", password="made-up-pw-123")
    with pytest.raises(Exception) as failure:
        scan_jdbc(spark, conn, "src_orders")
    assert "made-up-pw-123" not in str(failure.value)
    assert "NoSuchDriver" in str(failure.value)
