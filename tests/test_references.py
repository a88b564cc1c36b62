"""References between tables: against equivalent SQL, and on small tables with missing rows."""

from __future__ import annotations

import pytest

from quipu.operators.references import Reference, check_references
from quipu.plans import source_db
from tests.conftest import MEDIUM, ODD, assert_same_rows


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_dir):
    assert_same_rows(source_db.snapshot_references(spark, data_dir), source_db.REFERENCES_SQL, data_dir)


def test_orphans_nulls_and_empty_tables(spark):
    tables = {
        "child": spark.createDataFrame([(1, "a"), (1, "A"), (9, "a "), (9, None), (None, "b")], "up long, code string"),
        "parent": spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], "id int, code string"),
        "empty": spark.createDataFrame([], "id int"),
    }
    references = [Reference("child", "up", "parent", "id"), Reference("child", "code", "parent", "code"), Reference("empty", "id", "parent", "id"), Reference("parent", "id", "empty", "id")]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in check_references(spark, tables, references).collect()}
    assert found == {("child", "up", "parent"): (5, 1, 2), ("child", "code", "parent"): (5, 1, 2), ("empty", "id", "parent"): (0, 0, 0), ("parent", "id", "empty"): (4, 1, 3)}
