"""Relational sources behind one interface: a JDBC database or a Parquet snapshot.

Jobs that copy or read an order database take a ``TableSource``; production
uses ``JdbcTables`` over a live connection, and ``ParquetTables`` reads the
same tables from a folder of Parquet snapshots (``<prefix><table>.parquet``).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quipu.sources.jdbc import (
    JdbcConnection,
    SecretStore,
    scan_jdbc,
    scan_jdbc_partitioned,
)


class TableSource(ABC):
    """What jobs need from a relational source."""

    @abstractmethod
    def names(self) -> list[str]:
        """The tables the source offers."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """One whole table."""

    @abstractmethod
    def read_ranges(
        self, spark: SparkSession, table: str, column: str, lower: int, upper: int, parts: int
    ) -> DataFrame:
        """One whole table, read in ``parts`` parallel ranges of ``column``."""


@dataclass(frozen=True)
class JdbcTables(TableSource):
    """Tables of a database. Those with a numeric column in ``split_by`` are read in ranges of about ``part_rows`` rows."""

    conn: JdbcConnection
    tables: tuple[str, ...]
    store: SecretStore | None = None
    split_by: Mapping[str, str] = field(default_factory=dict)
    part_rows: int = 1_000_000

    def names(self) -> list[str]:
        return list(self.tables)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        column = self.split_by.get(table)
        if column is None:
            return scan_jdbc(spark, self.conn, table, self.store)
        bounds = f"(SELECT min({column}) AS lo, max({column}) AS hi, count(*) AS n FROM {table}) bounds"
        lowest, highest, rows = scan_jdbc(spark, self.conn, bounds, self.store).first()
        parts = -(-int(rows) // self.part_rows)
        if lowest is None or parts <= 1:
            return scan_jdbc(spark, self.conn, table, self.store)
        return self.read_ranges(spark, table, column, int(lowest), int(highest) + 1, parts)

    def read_ranges(self, spark, table, column, lower, upper, parts):
        return scan_jdbc_partitioned(spark, self.conn, table, column, lower, upper, parts, self.store)


@dataclass(frozen=True)
class ParquetTables(TableSource):
    folder: str
    tables: tuple[str, ...]
    prefix: str = ""

    def names(self) -> list[str]:
        return list(self.tables)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.tables:
            raise KeyError(f"source has no table {table!r}")
        return spark.read.parquet(f"{self.folder.rstrip('/')}/{self.prefix}{table}.parquet")

    def read_ranges(self, spark, table, column, lower, upper, parts):
        """The table dealt into ``parts`` ranges of ``column``.

        Files are read once, in parallel, whatever their order; the bounds only
        steer range reads of a database.
        """
        return self.read(spark, table).repartitionByRange(parts, column)


def require_tables(source: TableSource, tables: Sequence[str]) -> None:
    missing = [t for t in tables if t not in source.names()]
    if missing:
        raise KeyError(f"source has no table(s): {', '.join(missing)}")
