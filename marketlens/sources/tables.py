"""Readers for the store tables kept as one Parquet dataset per table.

Only the columns a caller selects are read: every reader returns a lazy
DataFrame, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables this library reads and writes, by name.
STORE_TABLES = (
    "bar_landing",
    "stored_bars",
    "listed_symbols",
    "sector_dim",
    "symbol_profiles",
    "index_closes",
    "access_grants",
    "run_events",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store table from ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the store tables under one folder.

    >>> t = Tables(spark, "/data/market")
    >>> t.stored_bars.where("is_active")
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in STORE_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
