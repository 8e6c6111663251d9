"""Runs of jobs that write several tables, seen whole or not at all.

A run writes each of its tables into a folder of its own and then commits, which
creates one empty file. Readers use the parts of committed runs only. So a job that
stops anywhere leaves parts that nobody reads, and its next run starts from what
was committed before; nothing needs to be undone or deleted.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


class Runs:
    """The committed runs under ``folder`` and, while one is open, its parts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.open = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # sorts by start

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> list[str]:
        """Names of the committed runs, oldest first."""
        path, fs = self._path("_committed")
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def part(self, table: str, run: str | None = None) -> str:
        """Where a run keeps its part of ``table``; the open run by default."""
        return f"{self.folder}/{table}/run={run or self.open}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the open run's part of ``table`` and read it back."""
        rows.write.parquet(self.part(table))
        return self.spark.read.parquet(self.part(table))

    def _parts(self, table: str, own: bool) -> list[str]:
        runs = [*self.committed(), *([self.open] if own else [])]
        found = []
        for run in runs:
            path, fs = self._path(f"{table}/run={run}/_SUCCESS")
            if fs.exists(path):
                found.append(str(path.getParent()))
        return found

    def whole(self, table: str, own: bool = False) -> DataFrame | None:
        """All committed parts of a table that runs add to, with ``own`` also the
        open run's; None where there are none."""
        parts = [self.spark.read.parquet(p) for p in self._parts(table, own)]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def newest(self, table: str) -> DataFrame | None:
        """The last committed part of a table that each run writes anew."""
        parts = self._parts(table, own=False)
        return self.spark.read.parquet(parts[-1]) if parts else None

    def commit(self) -> None:
        """Show the open run's parts to readers, all at once."""
        path, fs = self._path(f"_committed/{self.open}")
        fs.create(path, False).close()
