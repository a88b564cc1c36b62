"""The delimited-line rules on made-up odd lines, checked against the same rules
written in SQL and against hand-worked expectations."""

from __future__ import annotations

from pathlib import Path

import pytest

from quipu.sources.delimited import SALES_SCHEMA, classify_lines, parse_lines, quarantine_lines
from quipu.sources.delimited_sql import bad_number_sql, parsed_lines_ctes
from tests.conftest import duck_rows, values_match

# Made-up sales lines for the test, one oddity each.
ODD_LINES = [
    "CODIGO,PRODUCTO,CLIENTE,CANTIDAD,PRECIO",
    "1,Pan,Ana,2,3.50",
    "+2,Pan,Ana,+2,+3.5",
    "-3,Pan,Ana,-1,-0.5",
    "0004,Pan,Ana,1.,.5",
    " 5 ,Pan,Ana, 2 , 3.5 ",
    "2147483647,Pan,Ana,1,1",
    "2147483648,Pan,Ana,1,1",
    "-2147483648,Pan,Ana,1,1",
    "6,Pan,Ana,1e3,1,5",
    "7,Pan,Ana,dos,N/A",
    "8,Pan,Ana,1O,-",
    'x9,"Leche, caja",Luis,"2","3.10"',
    '10,"Dice ""hola""",Eva,1,1',
    "11,Pan,Ana,1,1\r",
    "12,Pan,Ana,1,1\r\r",
    "\r",
    "",
    "   ",
    ",,,,",
    "13,Pan",
    "14,Pan,Ana,1,1,extra",
    '15,"sin cierre,Ana,1,1',
    ";;;;",
    "16,Ñandú café,José,0,0",
    "17,Pan,Ana,1.2.3,1",
    "18,Pan,Ana,,",
]


@pytest.fixture(scope="module")
def lines_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_lines")
    rows = [("f.txt", i, line) for i, line in enumerate(ODD_LINES, start=1)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(
        str(Path(folder) / "sales_txt_lines.parquet")
    )
    return str(folder)


def _compare(df, sql, data_dir):
    names, expected = duck_rows(sql, data_dir)
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])
    expected = sorted(expected, key=lambda r: r[1])
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(values_match(a, b) for a, b in zip(g, e)), (g, e)


def test_parse_matches_sql(spark, lines_dir):
    lines = spark.read.parquet(f"{lines_dir}/sales_txt_lines.parquet")
    sql = "WITH " + parsed_lines_ctes("sales_txt_lines", ",", SALES_SCHEMA, "p") + " SELECT * FROM p"
    _compare(parse_lines(lines, SALES_SCHEMA, ","), sql, lines_dir)


def test_quarantine_matches_sql(spark, lines_dir):
    lines = spark.read.parquet(f"{lines_dir}/sales_txt_lines.parquet")
    sql = (
        "WITH "
        + parsed_lines_ctes("sales_txt_lines", ",", SALES_SCHEMA, "p")
        + " SELECT file_name, line_no, line, CASE WHEN n <> 5 THEN 'field_count' ELSE 'bad_number' END AS reason"
        + f" FROM lines_fields WHERE n <> 5 OR {bad_number_sql(SALES_SCHEMA)}"
    )
    _compare(quarantine_lines(lines, SALES_SCHEMA, ","), sql, lines_dir)


def test_hand_worked_values(spark, lines_dir):
    lines = spark.read.parquet(f"{lines_dir}/sales_txt_lines.parquet")
    rows = {r.line_no: r for r in parse_lines(lines, SALES_SCHEMA, ",").collect()}
    assert 1 not in rows and 17 not in rows and 18 not in rows
    assert (rows[3].codigo, rows[3].cantidad, rows[3].precio) == (2, 2.0, 3.5)
    assert (rows[5].codigo, rows[5].cantidad, rows[5].precio) == (4, 1.0, 0.5)
    assert (rows[6].codigo, rows[6].cantidad, rows[6].precio) == (5, 2.0, 3.5)
    assert rows[7].codigo == 2147483647 and rows[8].codigo is None and rows[9].codigo == -2147483648
    assert rows[10].cantidad is None and rows[10].precio == 1.0
    assert rows[13].codigo is None and rows[13].producto == "Leche, caja" and rows[13].cantidad == 2.0
    assert rows[14].producto == 'Dice "hola"'
    assert rows[15].precio == 1.0 and rows[16].precio is None
    assert rows[19].codigo is None and rows[19].producto is None
    assert all(getattr(rows[20], f) is None for f in ("codigo", "producto", "cliente", "cantidad", "precio"))
    assert rows[21].producto == "Pan" and rows[21].cliente is None
    assert rows[23].producto == '"sin cierre,Ana,1,1' and rows[23].cliente is None
    assert rows[24].codigo is None and rows[24].producto is None
    assert rows[25].producto == "Ñandú café" and rows[25].cliente == "José"
    reasons = {r.line_no: r.reason for r in quarantine_lines(lines, SALES_SCHEMA, ",").collect()}
    assert reasons[10] == "field_count" and reasons[11] == "bad_number" and reasons[13] == "bad_number"
    assert reasons[21] == "field_count" and reasons[22] == "field_count" and 28 not in reasons
    assert reasons[19] == "field_count" and 20 not in reasons and reasons[16] == "bad_number"
    kinds = {r.line_no: r.kind for r in classify_lines(lines, SALES_SCHEMA, ",").collect()}
    assert kinds[1] == "header" and kinds[17] == "empty" and kinds[18] == "empty" and kinds[19] == "data"


@pytest.mark.parametrize("sep", [",", ";"])
def test_csv_written_rows_round_trip(spark, sep):
    import csv
    import io
    import random

    from pyspark.sql.types import StringType, StructField, StructType

    rng = random.Random(20270109)
    alphabet = ['a', 'Z', 'ñ', 'é', ' ', ',', '"', ';', '0', '9', '-', '.']
    # Made-up text fields for the test, full of delimiters and quotes.
    rows = [
        [''.join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(5)]
        for _ in range(400)
    ]
    lines = []
    for i, row in enumerate(rows, start=2):
        out = io.StringIO()
        csv.writer(out, delimiter=sep, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
        lines.append(("f.csv", i, out.getvalue()))
    df = spark.createDataFrame([("f.csv", 1, "a,b,c,d,e")] + lines, "file_name string, line_no int, line string")
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(5)])
    parsed = {r.line_no: [r.c0, r.c1, r.c2, r.c3, r.c4] for r in parse_lines(df, schema, sep).collect()}
    for i, row in enumerate(rows, start=2):
        assert parsed[i] == row, (lines[i - 2][2], parsed[i], row)
