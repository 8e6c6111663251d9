"""Comparisons across the market: symbols that move together, and what the
indicators say about the next day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import active_bars, feature_table, symbol_order

BLOCK_SYMBOLS = 512
RELATIVE = ("ma_5", "ma_20", "ma_50", "macd", "macd_signal")  # divided by the close
ABSOLUTE = ("daily_return", "volatility_20d", "rsi_14", "bb_position")


def _correlations(x: np.ndarray, y: np.ndarray, least_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """Common dates and correlation of each row of ``x`` with each row of ``y``
    over the columns that both have (others are NaN). The correlation is NaN for
    pairs with fewer common dates and for rows that are constant on them."""
    in_x, in_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    # Each row about its own mean, so that the sums below lose no digits.
    a = np.nan_to_num(x - np.nanmean(x, axis=1, keepdims=True))
    b = np.nan_to_num(y - np.nanmean(y, axis=1, keepdims=True))
    n = in_x @ in_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b = a @ in_y.T, in_x @ b.T
        squares_a, squares_b = a**2 @ in_y.T, in_x @ (b**2).T
        spread_a, spread_b = squares_a - sum_a**2 / n, squares_b - sum_b**2 / n
        found = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    moving = [np.nanmax(m, axis=1) > np.nanmin(m, axis=1) for m in (x, y)]
    enough = (n >= max(least_dates, 2)) & np.logical_and.outer(*moving)
    # Hardly any spread about the common mean: maybe constant, so look at the values.
    flat = enough & ~((spread_a > 1e-6 * squares_a) & (spread_b > 1e-6 * squares_b))
    for i, j in np.argwhere(flat):
        both = ~np.isnan(x[i]) & ~np.isnan(y[j])
        u, v = x[i, both], y[j, both]
        moves = np.ptp(u) > 0 and np.ptp(v) > 0
        found[i, j] = np.corrcoef(u, v)[0, 1] if moves else np.nan
    return n, np.where(enough, np.clip(found, -1, 1), np.nan)


def correlated_symbols(returns: DataFrame, k: int = 10, least_dates: int = 252) -> DataFrame:
    """The ``k`` symbols whose daily returns move most closely with each symbol's.

    ``returns`` has one row per symbol_code and price_date with a daily_return.
    Pairs with fewer than ``least_dates`` common dates, or with constant returns
    on them, don't count. Symbols are dealt into blocks, and each task compares
    two blocks by matrix products and passes on the best ``k`` of each symbol only,
    so a task holds two blocks whatever the size of the market.
    """
    series = returns.where("daily_return is not null and not isnan(daily_return)").groupBy("symbol_code").agg(
        F.collect_list(F.unix_date("price_date")).alias("days"), F.collect_list("daily_return").alias("returns")
    )
    symbols = returns.agg(F.approx_count_distinct("symbol_code")).first()[0]
    blocks = symbols // BLOCK_SYMBOLS + 1
    own, other = F.pmod(F.xxhash64("symbol_code"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    dealt = series.withColumn("block", own).withColumn("other", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def best(codes, peers, common, correlation):
        order = np.argsort(-correlation, axis=1, kind="stable")[:, :k]  # NaN last; peers are in order of their codes
        row = np.repeat(np.arange(len(codes)), order.shape[1])
        column = order.ravel()
        found = pd.DataFrame({
            "symbol_code": codes[row], "peer_code": peers[column],
            "common_dates": common[row, column].astype("int64"), "correlation": correlation[row, column],
        })
        return found[found["correlation"].notna()]

    def compared(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol_code", ignore_index=True)
        dates = np.unique(np.concatenate(rows["days"].to_list()))
        values = np.full((len(rows), len(dates)), np.nan)
        for i, (days, own_returns) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
            values[i, np.searchsorted(dates, days)] = own_returns
        codes, low = rows["symbol_code"].to_numpy(), (rows["block"] == pair[0]).to_numpy()
        if pair[0] == pair[1]:
            common, correlation = _correlations(values, values, least_dates)
            correlation = np.triu(correlation, 1) + np.triu(correlation, 1).T
            np.fill_diagonal(correlation, np.nan)
            return best(codes, codes, common, correlation)
        common, correlation = _correlations(values[low], values[~low], least_dates)
        return pd.concat([
            best(codes[low], codes[~low], common, correlation), best(codes[~low], codes[low], common.T, correlation.T)
        ])

    found = dealt.select("low", "high", "block", "symbol_code", "days", "returns").groupBy("low", "high").applyInPandas(
        compared, "symbol_code string, peer_code string, common_dates long, correlation double"
    )
    rank = F.row_number().over(Window.partitionBy("symbol_code").orderBy(F.desc("correlation"), "peer_code"))
    return found.withColumn("peer_rank", rank).where(F.col("peer_rank") <= k).select(
        "symbol_code", "peer_rank", "peer_code", "common_dates", "correlation"
    )


def indicator_returns(bars: DataFrame, groups: int = 5) -> DataFrame:
    """What the market's fifths by each indicator earned on the next day.

    Every day the symbols are ranked by each indicator (price levels relative to
    the close, all rounded to 6 places) and cut into ``groups`` of equal size;
    equal values stay together. Dates with fewer symbols than groups are left out,
    as are bars with a close of 0 or no next bar. ``mean_return`` gives each date
    the same weight, ``up_share`` each bar.
    """
    following = F.lead("close_price").over(symbol_order()).alias("next_close")
    held = active_bars(bars).select("symbol_code", "price_date", "close_price", following)
    close = F.col("close_price")
    days = feature_table(held, carry=("next_close",)).where((close != 0) & F.col("next_close").isNotNull())
    values = {c: F.col(c) for c in ABSOLUTE} | {f"{c}/close": F.col(c) / close for c in RELATIVE}
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.round(value, 6).alias("value")) for name, value in values.items()
    ]))
    rows = days.select("price_date", (F.col("next_close").cast("double") / close - 1).alias("next_return"), each.alias("each"))
    rows = rows.select("price_date", "next_return", "each.*").where("value is not null")
    # One date and indicator: a row per listed symbol.
    date = Window.partitionBy("indicator", "price_date")
    ranked = rows.withColumns({"n": F.count("*").over(date), "below": F.rank().over(date.orderBy("value")) - 1})
    fifth = (1 + F.floor(groups * F.col("below") / F.col("n"))).cast("int")
    daily = ranked.where(F.col("n") >= groups).groupBy("indicator", fifth.alias("fifth"), "price_date").agg(
        F.count("*").alias("bars"), F.avg("next_return").alias("earned"), F.count_if(F.col("next_return") > 0).alias("ups")
    )
    return daily.groupBy("indicator", "fifth").agg(
        F.sum("bars").alias("symbol_days"), F.count("*").alias("dates"), F.avg("earned").alias("mean_return"),
        (F.sum("ups") / F.sum("bars")).alias("up_share"),
    )
