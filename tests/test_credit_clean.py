"""The clean customer table against equivalent SQL, and spellings that must not matter."""

from __future__ import annotations

import pytest

from quipu.plans import credit_clean
from quipu.session import run_table
from tests.conftest import MEDIUM, ODD, assert_same_rows


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_dir):
    assert_same_rows(credit_clean.customer_clean(spark, data_dir), credit_clean.CUSTOMER_CLEAN_SQL, data_dir)


def _lines(spark, *lines, file_name="a.csv"):
    rows = [(file_name, n, line) for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _row(found):
    return tuple(found)


def test_case_and_outer_spaces_never_change_a_row(spark):
    """Customer fields made up for the test, in two spellings."""
    plain = "7;;TÉCNICO;F;DEPENDIENTE;41.0;CASADO;33;2,9;5+;1;0;0;0;0;0;0,25;3"
    spaced = " 7 ; ; técnico ;f ; Dependiente;  41.0;casado ; 33; 2,9;5+ ;1 ;0;0;0;0;0; 0,25 ;3 \r"
    want = (7, "TÉCNICO", "F", "DEPENDIENTE", 41, "CASADO", 33, 2, 5, 1, 0.25)
    for line in (plain, spaced):
        assert [_row(r) for r in credit_clean.clean_customers(_lines(spark, line)).collect()] == [want]


def test_last_line_counts_whole_and_lines_without_id_are_kept_apart(spark):
    later = _lines(spark, "+1;;;;;x;;99999999999;-0.5;+;2;;;;;;1.", file_name="b.csv")
    lines = _lines(spark, "1;;A;F;B;1;C;2;3;4;0;0;0;0;0;0;0.5;1", "", "\r", ";;A", "1.0;;A", "3000000000;;A", "x").union(later)
    rejected = run_table(credit_clean.REJECTED_TABLE)
    clean = credit_clean.build_clean_table(lines, run_table(credit_clean.CLEAN_TABLE), rejected)
    assert [_row(r) for r in clean.collect()] == [(1, None, None, None, None, None, None, 0, None, None, None)]
    assert sorted(r.line for r in spark.read.table(rejected).collect()) == ["1.0;;A", "3000000000;;A", ";;A", "x"]
