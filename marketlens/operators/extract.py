"""Incremental extracts of the price store for downstream copies.

Candidates are ordered by (created_at, symbol_code, price_date). Rows per load
time tell where a page ends, so a page reads and sorts only what was loaded up to
there. It is cut from a parallel global ranking, not from a sorted limit: a limit
keeps ``batch_size`` rows per task and merges them all in one task, which grows
with the number of partitions. Draining every page at once uses the same ranking
instead of looping one query per page through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_row_number
from marketlens.runtime import broadcast_if_small

CURSOR_ORDER = ("created_at", "symbol_code", "price_date")

EXTRACT_COLUMNS = (
    "symbol_id",
    "symbol_code",
    "price_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "sector_id",
    "company_name",
    "industry",
    "created_at",
)


def _ts(value):
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def _d(value):
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def after_cursor(watermark) -> F.Column:
    """Rows strictly after a watermark: a bare timestamp compares created_at
    only; a (created_at, symbol_code, price_date) cursor compares the triple
    in order, so rows tying at a page edge are not lost."""
    created = F.col("created_at")
    if isinstance(watermark, (tuple, list)):
        w, code, day = _ts(watermark[0]), watermark[1], _d(watermark[2])
        return (
            (created > F.lit(w))
            | ((created == F.lit(w)) & (F.col("symbol_code") > F.lit(code)))
            | (
                (created == F.lit(w))
                & (F.col("symbol_code") == F.lit(code))
                & (F.col("price_date") > F.lit(day))
            )
        )
    return created > F.lit(_ts(watermark))


def extract_candidates(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Active bars with their symbol's sector id, company and industry (any
    symbol status)."""
    syms = broadcast_if_small(
        symbols.select("symbol_id", "sector_id", "company_name", "industry")
    )
    return (
        bars.where(F.col("is_active"))
        .select(
            "symbol_id",
            "symbol_code",
            "price_date",
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "volume",
            "created_at",
        )
        .join(syms, "symbol_id")
        .select(*EXTRACT_COLUMNS)
    )


def first_in_order(rows: DataFrame, batch_size: int, order=CURSOR_ORDER) -> DataFrame:
    """The first ``batch_size`` rows in ``order``, ranked in parallel."""
    ranked = global_row_number(rows, order, "_rank")
    return ranked.where(F.col("_rank") <= batch_size).orderBy("_rank").drop("_rank")


def page_end(candidates: DataFrame, batch_size: int) -> dt.datetime | None:
    """The load time within which the first ``batch_size`` candidates end; None
    if there are fewer. Only the rows of each load time are counted."""
    counts = candidates.groupBy("created_at").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.orderBy("created_at"))
    return counts.select("created_at", so_far.alias("rows")).where(F.col("rows") >= batch_size).agg(F.min("created_at")).first()[0]


def loaded_until(rows: DataFrame, end: dt.datetime | None) -> DataFrame:
    return rows if end is None else rows.where(F.col("created_at") <= F.lit(end).cast("timestamp_ntz"))


def extract_since_watermark(
    bars: DataFrame, symbols: DataFrame, watermark, batch_size: int = 50000
) -> DataFrame:
    """The oldest ``batch_size`` active bars loaded after the watermark."""
    candidates = extract_candidates(bars, symbols).where(after_cursor(watermark))
    return first_in_order(loaded_until(candidates, page_end(candidates, batch_size)), batch_size)


def extract_all_pages(
    bars: DataFrame, symbols: DataFrame, watermark, batch_size: int = 50000
) -> DataFrame:
    """Every candidate after the watermark with its page and position.

    Page p holds ordered candidates (p-1)*batch_size+1 to p*batch_size, the
    pages a cursor loop would read one after another, so every candidate
    appears exactly once.
    """
    ranked = global_row_number(
        extract_candidates(bars, symbols).where(after_cursor(watermark)),
        CURSOR_ORDER,
        "_rank",
    )
    zero_based = F.col("_rank") - 1
    return ranked.select(
        (F.floor(zero_based / batch_size) + 1).cast("int").alias("page"),
        (zero_based % batch_size + 1).cast("int").alias("position"),
        "symbol_id",
        "symbol_code",
        "price_date",
        "created_at",
    )


def final_cursor(pages: DataFrame) -> DataFrame:
    """The last extracted row as the next run's (created_at, symbol_code,
    price_date) cursor, with the number of pages read."""
    return pages.agg(
        F.max(F.struct(*CURSOR_ORDER)).alias("_last"), F.max("page").alias("pages")
    ).select("_last.created_at", "_last.symbol_code", "_last.price_date", "pages")


def feature_extract_since(features: DataFrame, watermark, batch_size: int = 50000) -> DataFrame:
    """The oldest ``batch_size`` feature rows whose bars were loaded after the
    watermark; ``features`` carries each bar's created_at."""
    rows = features.where(after_cursor(watermark)).select(
        "symbol_code",
        "price_date",
        "created_at",
        "rsi_14",
        "macd",
        "macd_signal",
        "bb_position",
        "target_next_day_up",
    )
    return first_in_order(rows, batch_size)
