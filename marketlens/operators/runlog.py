"""The load-run log: append-only start and end events reduced to runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_KEY = ("batch_id", "pipeline_name", "target_table")

SUMMARY_COLUMNS = (
    "batch_id",
    "pipeline_name",
    "target_table",
    "status",
    "rows_extracted",
    "rows_inserted",
    "rows_updated",
    "rows_rejected",
    "error_message",
    "started_at",
    "completed_at",
    "duration_ms",
)

_END_FIELDS = (
    "status",
    "rows_extracted",
    "rows_inserted",
    "rows_updated",
    "rows_rejected",
    "error_message",
)


def is_end_event(status="status"):
    return F.upper(F.trim(F.col(status))) != "RUNNING"


def run_state(events: DataFrame) -> DataFrame:
    """Per run (batch_id, pipeline_name, target_table): the smallest
    started_at and ``_end``, the non-RUNNING row with the greatest
    (completed_at, log_id). A grouped aggregate with map-side combining that
    also runs as a streaming aggregation."""
    end = F.when(
        is_end_event(),
        F.struct(
            F.col("completed_at").alias("completed_at"),
            F.col("log_id").alias("log_id"),
            *[F.col(c).alias(c) for c in _END_FIELDS],
        ),
    )
    return events.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("started_at"), F.max(end).alias("_end")
    )


def summarize_runs(state: DataFrame) -> DataFrame:
    """Summary columns from the per-run state: status, counts, error text
    and duration (NULL while running)."""
    has_end = F.col("_end").isNotNull()
    completed = F.col("_end.completed_at")
    # Differences of wall-clock (time-zone free) timestamps, in microseconds.
    duration = F.expr("timestampdiff(MICROSECOND, started_at, _end.completed_at)")
    return state.select(
        *RUN_KEY,
        F.when(has_end, F.upper(F.trim("_end.status"))).otherwise(F.lit("RUNNING")).alias("status"),
        F.col("_end.rows_extracted").alias("rows_extracted"),
        F.col("_end.rows_inserted").alias("rows_inserted"),
        F.col("_end.rows_updated").alias("rows_updated"),
        F.coalesce(F.col("_end.rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.col("_end.error_message").alias("error_message"),
        "started_at",
        completed.alias("completed_at"),
        F.floor(duration / 1000).cast("bigint").alias("duration_ms"),
    )


def etl_run_summary(events: DataFrame) -> DataFrame:
    """One row per (batch_id, pipeline_name, target_table).

    The start is the smallest started_at; the end row is the non-RUNNING
    row with the greatest (completed_at, log_id), so repeated end rows
    collapse. A run without an end row is RUNNING with NULL counts and
    duration.
    """
    return summarize_runs(run_state(events))


def run_history(summary: DataFrame, pipeline: str) -> DataFrame:
    """A pipeline's runs, newest first."""
    return summary.where(F.col("pipeline_name") == F.lit(pipeline)).orderBy(
        F.col("started_at").desc(), "batch_id", "target_table"
    )


def next_watermark(
    events: DataFrame, bars: DataFrame, target_table: str = "market.daily_prices"
) -> DataFrame:
    """The newest created_at among active bars of the last successful price
    load: (batch_id, watermark), NULLs when there is none.

    The last successful load is one global max over a struct; the bars are
    filtered by a semi join to that single batch before their max.
    """
    ok = events.where(
        (F.col("target_table") == F.lit(target_table))
        & (F.upper(F.trim(F.col("status"))) == F.lit("SUCCESS"))
    )
    last = ok.agg(
        F.max(F.struct("completed_at", "log_id", "batch_id")).alias("_last")
    ).select(F.col("_last.batch_id").alias("batch_id"))
    per_batch = (
        bars.where(F.col("is_active"))
        .join(last.where(F.col("batch_id").isNotNull()), "batch_id", "left_semi")
        .groupBy("batch_id")
        .agg(F.max("created_at").alias("watermark"))
    )
    return last.join(per_batch, "batch_id", "left").select("batch_id", "watermark")
