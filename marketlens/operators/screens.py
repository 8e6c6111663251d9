"""Screens and dashboard figures over the latest signals.

Limits here are the feature (a top-k list, a board of the first tickers,
the newest bars of a page); each is a sorted top-k that Spark plans as a
bounded per-task heap, never a full collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.scalars import (
    band_zone,
    ma_cross,
    macd_bias,
    rsi_zone,
    signal_label,
)
from marketlens.operators.aggregates import breadth_pct
from marketlens.operators.indicators import active_bars
from marketlens.operators.views import (
    PRICE_COLUMNS,
    as_date,
    in_sector,
    price_history,
)


def _rsi_rank_order():
    return [F.coalesce(F.col("rsi_14"), F.lit(0.0)).desc(), F.col("symbol_code").asc()]


def top_bullish(latest: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` symbols labelled 1 with the highest RSI (NULL as 0), ties by
    ticker, ranked from 1."""
    top = latest.where(F.col("target_next_day_up") == 1).orderBy(*_rsi_rank_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_rsi_rank_order())).alias("rank"),
        "symbol_code",
        "company_name",
        "price_date",
        "rsi_14",
    )


def recent_bars(bars: DataFrame, start, end, n: int = 30) -> DataFrame:
    """Each symbol's newest ``n`` active bars in an inclusive range."""
    rows = active_bars(bars).where(F.col("price_date").between(as_date(start), as_date(end)))
    newest = Window.partitionBy("symbol_code").orderBy(F.col("price_date").desc())
    return (
        rows.withColumn("recency", F.row_number().over(newest))
        .where(F.col("recency") <= n)
        .select("symbol_code", "price_date", "recency", *PRICE_COLUMNS)
    )


def signal_board(listed: DataFrame, latest: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` listed tickers with their latest signal; tickers
    without features drop out after the limit."""
    first = listed.select("symbol_code").orderBy("symbol_code").limit(limit)
    return first.join(latest, "symbol_code").select(
        "symbol_code",
        "company_name",
        "price_date",
        "rsi_14",
        "macd",
        "bb_position",
        "target_next_day_up",
        signal_label("target_next_day_up").alias("signal"),
    )


def dashboard_overview(board: DataFrame, listed: DataFrame, top_k: int = 8) -> DataFrame:
    """Headline figures: breadth of the board, totals of all listed symbols
    and sectors, and the board's top bullish tickers.

    Board rows and listed rows are tagged, unioned and reduced by one global
    aggregate, which avoids joining two one-row results.
    """
    b = board.select(
        F.lit(True).alias("_board"),
        "symbol_code",
        "target_next_day_up",
        "rsi_14",
        F.lit(None).cast("string").alias("sector"),
    )
    s = listed.select(
        F.lit(False).alias("_board"),
        "symbol_code",
        F.lit(None).cast("int").alias("target_next_day_up"),
        F.lit(None).cast("double").alias("rsi_14"),
        "sector",
    )
    on_board = F.col("_board")
    bull = on_board & (F.col("target_next_day_up") == 1)
    pick = F.when(
        bull,
        F.struct(
            (-F.coalesce(F.col("rsi_14"), F.lit(0.0))).alias("k"),
            F.col("symbol_code").alias("code"),
        ),
    )
    g = b.unionByName(s).agg(
        F.count_if(bull).alias("bullish"),
        F.count_if(on_board & (F.col("target_next_day_up") == 0)).alias("bearish"),
        F.count_if(on_board).alias("_board_rows"),
        F.count_if(~on_board).alias("total_symbols"),
        F.count_distinct(F.when(~on_board, F.col("sector"))).alias("total_sectors"),
        F.array_sort(F.collect_list(pick)).alias("_picks"),
    )
    return g.select(
        "bullish",
        "bearish",
        breadth_pct("bullish", "_board_rows").alias("bullish_pct"),
        (F.lit(100) - breadth_pct("bullish", "_board_rows")).alias("bearish_pct"),
        "total_symbols",
        "total_sectors",
        F.transform(F.slice("_picks", 1, top_k), lambda p: p["code"]).alias("top_bullish"),
    )


def sector_view(latest: DataFrame, sector: str) -> DataFrame:
    """A sector page: each symbol's latest label, signal and RSI with the
    sector's bullish and bearish counts on every row."""
    rows = in_sector(latest, sector)
    whole = Window.partitionBy("sector_name")
    return rows.select(
        "symbol_code",
        "company_name",
        "price_date",
        "target_next_day_up",
        signal_label("target_next_day_up").alias("signal"),
        "rsi_14",
        F.count_if(F.col("target_next_day_up") == 1).over(whole).alias("sector_bullish"),
        F.count_if(F.col("target_next_day_up") == 0).over(whole).alias("sector_bearish"),
    ).orderBy("symbol_code")


def market_data_view(
    bars: DataFrame,
    symbols: DataFrame,
    sectors: DataFrame,
    symbol: str,
    start=None,
    end=None,
    today=None,
    n: int = 30,
) -> DataFrame:
    """A market-data page: the newest ``n`` bars of the range, oldest first,
    with the range's bar count and change figures on every row."""
    rows = price_history(bars, symbols, sectors, symbol.strip(), start, end, today)
    whole = Window.partitionBy("symbol_code")
    ordered = whole.orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    newest = whole.orderBy(F.col("price_date").desc())
    framed = rows.select(
        "symbol_code",
        "price_date",
        *PRICE_COLUMNS,
        F.count(F.lit(1)).over(whole).alias("range_bars"),
        F.first("close_price").over(ordered).alias("_first"),
        F.last("close_price").over(ordered).alias("_last"),
        F.row_number().over(newest).alias("_recency"),
    )
    change = F.when(F.col("range_bars") >= 2, F.col("_last") - F.col("_first"))
    return (
        framed.where(F.col("_recency") <= n)
        .select(
            "price_date",
            *PRICE_COLUMNS,
            "range_bars",
            change.cast("decimal(13,4)").alias("change"),
            F.try_divide(change * 100, F.col("_first")).cast("double").alias("change_pct"),
        )
        .orderBy("price_date")
    )


def signal_interpretation(latest: DataFrame) -> DataFrame:
    """Each symbol's latest signal read as label, RSI zone, MACD bias, band
    zone and moving-average state."""
    return latest.select(
        "symbol_code",
        "price_date",
        signal_label("target_next_day_up").alias("signal"),
        rsi_zone("rsi_14").alias("rsi_zone"),
        macd_bias("macd", "macd_signal").alias("macd_bias"),
        band_zone("bb_position").alias("band_zone"),
        ma_cross("ma_5", "ma_20").alias("ma_cross"),
    )
