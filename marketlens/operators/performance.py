"""How symbols did: against benchmark indexes, by the rule signal, by sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.cleaning import to_decimal
from marketlens.functions.scalars import rule_signal
from marketlens.operators.indicators import active_bars, feature_table, symbol_order
from marketlens.operators.loads import FEATURE_FACT_TYPES
from marketlens.runtime import broadcast_if_small


def benchmark_beta(bars: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Beta, correlation and excess return of every symbol against every index.

    Both series are read on the dates they have in common, and returns run from
    each such date to the next. Steps from a close of 0 are left out. Beta is
    null with fewer than two steps or constant index returns, correlation also
    with constant returns of the symbol. Of several closes of an index on one
    date the greatest counts.
    """
    index = (
        index_closes.where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
        .groupBy(F.col("symbol_code").alias("index_code"), "price_date").agg(F.max("close_price").alias("y"))
    )
    common = active_bars(bars).select("symbol_code", "price_date", F.col("close_price").cast("double").alias("x")).join(
        broadcast_if_small(index, bounded_by=index_closes), "price_date"
    )
    by_date = Window.partitionBy("symbol_code", "index_code").orderBy("price_date")
    before = {c: F.lag(c).over(by_date) for c in "xy"}
    usable = (F.col("x_before") != 0) & (F.col("y_before") != 0)
    steps = common.withColumns({f"{c}_before": b for c, b in before.items()}).withColumns(
        {f"{c}_return": F.when(usable, F.try_divide(c, f"{c}_before") - 1) for c in "xy"}
    )
    sums = steps.groupBy("symbol_code", "index_code").agg(
        F.count("*").alias("common_dates"), F.covar_samp("x_return", "y_return").alias("both"),
        *[F.stddev_samp(f"{c}_return").alias(f"{c}_spread") for c in "xy"],
        *[(F.min(f"{c}_return") < F.max(f"{c}_return")).alias(f"{c}_moves") for c in "xy"],
        *[f(c, "price_date").alias(f"{c}_{name}") for c in "xy" for name, f in (("first", F.min_by), ("last", F.max_by))],
    )
    growth = {c: F.try_divide(f"{c}_last", f"{c}_first") for c in "xy"}
    return sums.select(
        "symbol_code", "index_code", "common_dates",
        F.when(F.col("y_moves"), F.try_divide("both", F.col("y_spread") ** 2)).alias("beta"),
        F.when(F.col("x_moves") & F.col("y_moves"), F.try_divide("both", F.col("x_spread") * F.col("y_spread"))).alias("correlation"),
        (growth["x"] - growth["y"]).alias("excess_return"),
    )


def backtest_rule_signal(bars: DataFrame) -> DataFrame:
    """How often the rule signal was right per symbol, and what a holder earned
    on its BUY days against all days, without trading costs.

    A day's growth is the next close over its own; the signal sees neither the
    next close nor a later one. Days without a next bar, with a close of 0 or
    before the RSI has warmed up are left out.
    """
    following = F.lead("close_price").over(symbol_order()).alias("next_close")
    held = active_bars(bars).select("symbol_code", "price_date", "close_price", following)
    days = feature_table(held, carry=("next_close",))
    rounded = [to_decimal(c, *FEATURE_FACT_TYPES[c]) for c in ("macd", "macd_signal", "rsi_14")]
    days = days.select(
        "symbol_code", rule_signal(*rounded).alias("signal"),
        F.try_divide(F.col("next_close").cast("double"), "close_price").alias("growth"),
    ).where("signal is not null and growth is not null")
    buy, rose = F.col("signal") == "BUY", F.col("growth") > 1
    return days.groupBy("symbol_code").agg(
        F.count("*").alias("signal_days"), F.count_if(buy).alias("buy_days"), F.count_if(buy == rose).alias("hits"),
        F.coalesce(F.product(F.when(buy, F.col("growth"))), F.lit(1.0)).alias("strategy_growth"),
        F.product("growth").alias("hold_growth"),
    ).select(
        "symbol_code", "signal_days", "buy_days", "hits", (F.col("hits") / F.col("signal_days")).alias("hit_rate"),
        "strategy_growth", "hold_growth",
    )


def sector_indexes(bars: DataFrame, symbols: DataFrame, sectors: DataFrame) -> DataFrame:
    """A daily index of each sector from its members' unweighted mean return.

    It starts at 100. A symbol's first bar, and a bar beside a close of 0, has no
    return, so that symbols join, pause and leave without moving the index.
    Benchmarks are no members. Means are taken per sector and date first, so the
    running product sees one row for each trading day.
    """
    before = F.lag("close_price").over(symbol_order())
    moved = F.when((before != 0) & (F.col("close_price") != 0), F.col("close_price").cast("double") / before.cast("double") - 1)
    returns = active_bars(bars).select("symbol_code", "symbol_id", "price_date", "close_price").withColumn("return", moved)
    members = broadcast_if_small(symbols.where(~F.col("is_benchmark")).select("symbol_id", "sector_id"))
    daily = returns.join(members, "symbol_id").groupBy("sector_id", "price_date").agg(
        F.count("return").alias("members"), F.avg("return").alias("sector_return")
    )
    so_far = Window.partitionBy("sector_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(Window.partitionBy("sector_id").orderBy("price_date")) == 1
    step = F.when(first, 1.0).otherwise(1 + F.coalesce("sector_return", F.lit(0.0)))
    return daily.withColumn("step", step).join(F.broadcast(sectors.select("sector_id", "sector_name")), "sector_id").select(
        "sector_id", "sector_name", "price_date", "members", "sector_return",
        (100 * F.product("step").over(so_far)).alias("index_level"),
    )
