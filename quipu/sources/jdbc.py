"""Relational databases over JDBC: connections, secrets, parallel and bulk reads.

The password never appears in code, ``repr`` or printed plans: it is either
given at run time or looked up in a secret store, and Spark redacts the
``password`` option in plans and logs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


class SecretNotFound(KeyError):
    pass


@dataclass(frozen=True)
class SecretStore:
    """Secrets by scope and key, from environment variables or mounted files.

    A secret ``(scope, key)`` is read from the environment variable
    ``<PREFIX>_<SCOPE>_<KEY>`` (upper case, other characters as ``_``), or
    from the file ``<root>/<scope>/<key>`` when ``root`` is given (a mounted
    secret volume).  A missing secret raises an error naming the scope and
    the key, never a value.
    """

    root: str | None = None
    prefix: str = "QUIPU_SECRET"

    def env_name(self, scope: str, key: str) -> str:
        def norm(s: str) -> str:
            return re.sub(r"[^A-Za-z0-9]", "_", s).upper()

        return f"{self.prefix}_{norm(scope)}_{norm(key)}"

    def get(self, scope: str, key: str) -> str:
        value = os.environ.get(self.env_name(scope, key))
        if value is not None:
            return value
        if self.root is not None:
            path = Path(self.root) / scope / key
            if path.is_file():
                return path.read_text(encoding="utf-8").rstrip("\n")
        raise SecretNotFound(f"secret not found: scope={scope!r} key={key!r}")


@dataclass(frozen=True)
class JdbcConnection:
    """Driver, URL and user of a database; the password is resolved at run time."""

    driver: str
    url: str
    user: str
    password: str | None = field(default=None, repr=False)
    secret_scope: str | None = None
    secret_key: str | None = None
    fetch_size: int = 10_000

    def resolve_password(self, store: SecretStore | None = None) -> str:
        if self.password is not None:
            return self.password
        if self.secret_scope and self.secret_key:
            return (store or SecretStore()).get(self.secret_scope, self.secret_key)
        raise ValueError("no password and no secret given for the connection")

    def options(self, store: SecretStore | None = None) -> dict[str, str]:
        return {
            "driver": self.driver,
            "url": self.url,
            "user": self.user,
            "password": self.resolve_password(store),
            "fetchsize": str(self.fetch_size),
        }


def scan_jdbc(
    spark: SparkSession, conn: JdbcConnection, table: str, store: SecretStore | None = None
) -> DataFrame:
    """One source table, read in a single partition."""
    return spark.read.format("jdbc").options(**conn.options(store)).option("dbtable", table).load()


def scan_jdbc_secret(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    scope: str,
    key: str,
    store: SecretStore | None = None,
) -> DataFrame:
    """One source table, with the password looked up now under ``scope``/``key``."""
    with_secret = replace(conn, password=None, secret_scope=scope, secret_key=key)
    return scan_jdbc(spark, with_secret, table, store)


def scan_jdbc_partitioned(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    column: str,
    lower: int,
    upper: int,
    parts: int,
    store: SecretStore | None = None,
) -> DataFrame:
    """One source table read in ``parts`` parallel ranges of a numeric column.

    Spark's own range partitioning is used: the first range is open below and
    takes NULLs, the last is open above, so the bounds only steer the split.
    """
    return (
        spark.read.format("jdbc")
        .options(**conn.options(store))
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(parts))
        .load()
    )


def scan_jdbc_tables(
    spark: SparkSession, conn: JdbcConnection, tables: Sequence[str], store: SecretStore | None = None
) -> dict[str, DataFrame]:
    """One lazy DataFrame per table name over the same connection options."""
    return {t: scan_jdbc(spark, conn, t, store) for t in tables}
