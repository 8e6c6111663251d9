"""Structured Streaming jobs over landed deliveries and the run-event log.

Every job reads its source as a stream, keeps its position in a checkpoint
folder (so a restart resumes where the last committed micro-batch ended)
and writes each micro-batch into a folder named by its epoch, replacing that
folder if the epoch is replayed after a failure. Outputs therefore never
lose or repeat rows across restarts.

Keyed results are merged on read: each epoch holds, per key, the newest row
it saw (with Spark's state store carrying aggregates across epochs where the
key needs them), and the ``*_view`` functions reduce all epochs to one row
per key. A compaction is the same reduction written back as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import runlog, staging
from marketlens.runtime import mark_owned, require_replaceable


def _epoch_writer(path: str, transform):
    """foreachBatch function that writes ``transform(batch)`` into
    ``path/epoch=<id>``, replacing a replayed epoch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def _start(stream: DataFrame, fn, checkpoint: str, name: str, available_now: bool, output_mode="append"):
    writer = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .foreachBatch(fn)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# Landed bars


def stage_landed_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage landed rows as deliveries arrive in ``source`` (Parquet files
    with the landing table's schema).

    Per micro-batch: typed rows breaking a rule go to ``out/quarantine``;
    valid rows are reduced to the latest landing per (code, date) within the
    batch and written to ``out/staged_updates``. ``staged_view`` merges them.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def write(batch: DataFrame, epoch_id: int) -> None:
        typed = staging.typed_landing(batch).persist()
        try:
            typed.where(~F.col("valid")).select("landing_id", "reasons").write.mode(
                "overwrite"
            ).parquet(f"{out}/quarantine/epoch={epoch_id}")
            valid = typed.where(F.col("valid")).select(*staging.STAGED_COLUMNS)
            staging.latest_per_key(valid).select(*staging.STAGED_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{out}/staged_updates/epoch={epoch_id}")
        finally:
            typed.unpersist()

    return _start(stream, write, checkpoint, "stage_landed", available_now)


def staged_view(spark: SparkSession, out: str) -> DataFrame:
    """The staged bars so far: per (code, date) the greatest
    (landed_at, landing_id) over every epoch."""
    updates = spark.read.parquet(f"{out}/staged_updates").drop("epoch")
    return staging.latest_per_key(updates).select(*staging.STAGED_COLUMNS)


def compact_staged(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Write the staged view as a table at ``table`` (a new folder or one
    this library wrote), so readers stop merging every epoch; the epochs
    stay for replay."""
    require_replaceable(spark, table)
    staged_view(spark, out).write.mode("overwrite").parquet(table)
    mark_owned(spark, table)
    return spark.read.parquet(table)


def quarantine_view(spark: SparkSession, out: str) -> DataFrame:
    """Every quarantined landed row so far."""
    return spark.read.parquet(f"{out}/quarantine").select("landing_id", "reasons")


def latest_bars_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each symbol's newest valid bar as deliveries arrive.

    A streaming aggregation keeps, per code, the max of (price_date,
    landed_at, landing_id, ...) in the state store: the newest date wins,
    and for that date the latest landing, so a late row for an older date
    never replaces a newer one. Updated codes are written per epoch.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    valid = staging.valid_landing(reader.parquet(source))
    newest = valid.groupBy("symbol_code").agg(
        F.max(
            F.struct("price_date", "landed_at", "landing_id", "close_price", "volume")
        ).alias("_bar")
    )
    fn = _epoch_writer(
        f"{out}/latest_updates",
        lambda b: b.select(
            "symbol_code",
            "_bar.price_date",
            "_bar.close_price",
            "_bar.volume",
            "_bar.landed_at",
            "_bar.landing_id",
        ),
    )
    return _start(newest, fn, checkpoint, "latest_bars", available_now, output_mode="update")


def latest_bars_view(spark: SparkSession, out: str) -> DataFrame:
    """Each symbol's newest bar so far."""
    updates = spark.read.parquet(f"{out}/latest_updates")
    return (
        updates.groupBy("symbol_code")
        .agg(F.max(F.struct("price_date", "landed_at", "landing_id", "close_price", "volume")).alias("_b"))
        .select("symbol_code", "_b.price_date", "_b.close_price", "_b.volume", "_b.landed_at")
    )


# ---------------------------------------------------------------------------
# Run log


def run_log_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the run summary as run events arrive.

    The per-run reduction (earliest start, newest end row) is a streaming
    aggregation in update mode, so a run's row is rewritten when its end
    event arrives and a repeated end row leaves it unchanged.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = runlog.run_state(reader.parquet(source))
    fn = _epoch_writer(f"{out}/run_updates", lambda b: b)
    return _start(state, fn, checkpoint, "run_log", available_now, output_mode="update")


def run_log_view(spark: SparkSession, out: str) -> DataFrame:
    """The run summary so far, one row per run."""
    updates = spark.read.parquet(f"{out}/run_updates")
    newest = updates.groupBy(*runlog.RUN_KEY).agg(
        F.max(F.struct("epoch", "started_at", "_end")).alias("_u")
    )
    state = newest.select(*runlog.RUN_KEY, "_u.started_at", "_u._end")
    return runlog.summarize_runs(state)
