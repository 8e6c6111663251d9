"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions at or below this estimated size are broadcast to the join.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only when it is
    unset on a local master (tests, a laptop) is a private folder created
    for this session and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    context = id(spark.sparkContext)
    if context not in _LOCAL_ROOTS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        _LOCAL_ROOTS[context] = tempfile.mkdtemp(prefix="marketlens-ckpt-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[context])
    return _LOCAL_ROOTS[context]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` without running it, or None."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Hint a broadcast only when the plan's size estimate is under ``limit``.

    ``bounded_by`` names a DataFrame known to be at least as large as
    ``df`` (for example its input before a key lookup, whose estimate
    Catalyst inflates); its estimate is used instead. Beyond the limit, or
    without an estimate, the join stays a shuffle join and adaptive
    execution may still switch it at run time from measured sizes.
    """
    size = estimated_bytes(bounded_by if bounded_by is not None else df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages and
    retries after a lost executor re-read it instead of recomputing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


OWNER_MARKER = "_MARKETLENS_TABLE"


def _marker(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{OWNER_MARKER}")
    return marker, marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def mark_owned(spark: SparkSession, path: str) -> None:
    """Record that the folder at ``path`` is a table this library wrote."""
    marker, fs = _marker(spark, path)
    fs.create(marker, True).close()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Allow replacing ``path`` only when it does not exist yet or is a table
    this library wrote (it carries the marker); anything else is refused."""
    marker, fs = _marker(spark, path)
    folder = marker.getParent()
    if fs.exists(folder) and not fs.exists(marker):
        raise PermissionError(f"{path} exists and was not written by marketlens; not replacing it")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept on local disk while it is used twice, as by a range
    partition (one pass samples the bounds, one moves the rows); a lost
    block is recomputed from its lineage. Released on exit."""
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()
