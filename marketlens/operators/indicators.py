"""Technical indicators over the daily panel, all symbols at once.

The panel is one row per (symbol_code, price_date). Windows count rows, not
calendar days, and gaps are not filled: the previous row is the previous bar
of the same symbol. A rolling value is NULL until its frame holds ``n``
non-null inputs.

Every window shares one specification (partition by symbol, order by date),
so Spark shuffles the bars once and sorts them once for all of them. The
exponential moving averages behind MACD are a recurrence that no finite
frame expresses; they run in an Arrow-batched pandas function over bounded
groups: each symbol's history is cut into blocks of ``block_rows`` rows, and
every block is preceded by ``warmup_rows`` rows of the previous block. The
recurrence restarted at the warm-up start forgets its seed by a factor of
``(1 - a) ** warmup_rows`` (below 1e-34 for the 26-row span with the
defaults), so block results equal the unbroken recurrence to double
precision while no Python task ever holds more than
``block_rows + warmup_rows`` rows of one symbol.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



def symbol_order():
    """Each symbol's bars by date: the one window specification of the panel."""
    return Window.partitionBy("symbol_code").orderBy("price_date")


# Indicator columns of the feature table, in output order.
FEATURE_COLUMNS = (
    "daily_return",
    "ma_5",
    "ma_20",
    "ma_50",
    "volatility_20d",
    "rsi_14",
    "macd",
    "macd_signal",
    "bb_upper",
    "bb_lower",
    "bb_position",
    "target_next_day_up",
)

TRADING_DAYS_PER_YEAR = 252
RSI_EPSILON = 1e-9
BAND_EPSILON = 1e-9


def rows_frame(n: int):
    """The last ``n`` rows of a symbol, the current row included."""
    return symbol_order().rowsBetween(-(n - 1), 0)


def active_bars(stored_bars: DataFrame) -> DataFrame:
    """Hide soft-deleted rows; applied before any ranking, lag or aggregate."""
    return stored_bars.where(F.col("is_active"))


def rolling_return_expr(n: int, close: str = "close_price") -> Column:
    """(close - close n rows back) / that close; NULL when missing or zero."""
    c = F.col(close)
    back = F.lag(c, n).over(symbol_order())
    return F.try_divide(c - back, back)


def ytd_base_expr(close: str = "close_price") -> Column:
    """The symbol's first close of the same calendar year."""
    w = Window.partitionBy("symbol_code", F.year("price_date")).orderBy("price_date")
    return F.first(F.col(close)).over(w.rowsBetween(Window.unboundedPreceding, 0))


# ---------------------------------------------------------------------------
# Exponential moving averages


def _ema_kernel(fast: int, slow: int, signal: int, out_columns: list[str]):
    """Build the per-group function; defined in a closure so that it travels
    to Python workers by value."""

    def kernel(pdf):
        pdf = pdf.sort_values("_row")
        close = pdf["_close"].astype("float64")
        ema_fast = close.ewm(span=fast, adjust=False).mean()
        ema_slow = close.ewm(span=slow, adjust=False).mean()
        macd = ema_fast - ema_slow
        pdf["ema_fast"] = ema_fast
        pdf["ema_slow"] = ema_slow
        pdf["macd"] = macd
        pdf["macd_signal"] = macd.ewm(span=signal, adjust=False).mean()
        return pdf.loc[~pdf["_warmup"].astype(bool), out_columns]

    return kernel


def with_ema_lines(
    bars: DataFrame,
    close: str = "close_price",
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    block_rows: int = 4096,
    warmup_rows: int | None = None,
) -> DataFrame:
    """Add ema_fast, ema_slow, macd and macd_signal to every bar.

    ``e_1 = x_1``, ``e_t = a * x_t + (1 - a) * e_(t-1)``, ``a = 2 / (span + 1)``;
    no warm-up NULLs and no bias correction. macd_signal is the EMA of the
    unrounded macd, so both are 0 on a symbol's first row.

    Long histories are worked through in blocks. Each block first runs over
    ``warmup_rows`` rows before it, 20 times the longest span by default, after
    which the start weighs less than a double can hold; fewer are refused.
    """
    least = 20 * (max(fast, slow, signal) + 1)
    warmup_rows = least if warmup_rows is None else warmup_rows
    if warmup_rows < least:
        raise ValueError(f"spans up to {max(fast, slow, signal)} need {least} warm-up rows")
    block_rows = max(block_rows, warmup_rows)
    row = F.row_number().over(symbol_order()) - 1
    staged = bars.withColumn("_row", row).withColumn("_close", F.col(close).cast("double"))
    block = F.floor(F.col("_row") / block_rows).cast("long")
    in_tail = (F.col("_row") % block_rows) >= (block_rows - warmup_rows)
    own = F.struct(block.alias("_block"), F.lit(False).alias("_warmup"))
    ahead = F.struct((block + 1).alias("_block"), F.lit(True).alias("_warmup"))
    copies = F.when(in_tail, F.array(own, ahead)).otherwise(F.array(own))
    staged = staged.withColumn("_copy", F.explode(copies)).select(
        "*", "_copy._block", "_copy._warmup"
    ).drop("_copy")

    keep = [c for c in bars.columns]
    out_fields = [bars.schema[c] for c in keep] + [
        T.StructField(name, T.DoubleType(), True)
        for name in ("ema_fast", "ema_slow", "macd", "macd_signal")
    ]
    out_columns = keep + ["ema_fast", "ema_slow", "macd", "macd_signal"]
    return staged.groupBy("symbol_code", "_block").applyInPandas(
        _ema_kernel(fast, slow, signal, out_columns), T.StructType(out_fields)
    )


def exponential_average(bars: DataFrame, column: str, span: int, into: str = "ema") -> DataFrame:
    """``bars`` with the exponential average of any numeric ``column`` in ``into``."""
    lines = with_ema_lines(bars, column, fast=span, slow=span, signal=1)
    return lines.withColumnRenamed("ema_fast", into).drop("ema_slow", "macd", "macd_signal")


# ---------------------------------------------------------------------------
# The feature table


def with_window_features(bars: DataFrame, close: str = "close_price") -> DataFrame:
    """Add every window indicator except the EMAs.

    Staged so that each window aggregate is evaluated once: neighbours first
    (previous and next close), then the frame aggregates, then plain
    arithmetic. All stages share one partitioning and one sort.
    """
    c = F.col(close)
    cd = c.cast("double")
    step1 = bars.withColumns(
        {
            "_prev": F.lag(c).over(symbol_order()),
            "_next": F.lead(c).over(symbol_order()),
        }
    )
    prev_d = F.col("_prev").cast("double")
    d = cd - prev_d
    step2 = step1.withColumns(
        {
            "daily_return": F.try_divide(cd, prev_d) - F.lit(1.0),
            "_gain": F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0)),
            "_loss": F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0)),
        }
    )
    w5, w14, w20, w50 = rows_frame(5), rows_frame(14), rows_frame(20), rows_frame(50)
    step3 = step2.withColumns(
        {
            "_n5": F.count(c).over(w5),
            "_m5": F.avg(c).over(w5),
            "_n20": F.count(c).over(w20),
            "_m20": F.avg(c).over(w20),
            "_s20": F.stddev_samp(cd).over(w20),
            "_n50": F.count(c).over(w50),
            "_m50": F.avg(c).over(w50),
            "_nr20": F.count("daily_return").over(w20),
            "_sr20": F.stddev_samp("daily_return").over(w20),
            "_nd14": F.count("_gain").over(w14),
            "_g14": F.avg("_gain").over(w14),
            "_l14": F.avg("_loss").over(w14),
        }
    )
    m20 = F.col("_m20").cast("double")
    upper = F.when(F.col("_n20") == 20, m20 + F.lit(2.0) * F.col("_s20"))
    lower = F.when(F.col("_n20") == 20, m20 - F.lit(2.0) * F.col("_s20"))
    loss = F.when(F.col("_l14") == 0, F.lit(RSI_EPSILON)).otherwise(F.col("_l14"))
    step4 = step3.withColumns(
        {
            "ma_5": F.when(F.col("_n5") == 5, F.col("_m5").cast("double")),
            "ma_20": F.when(F.col("_n20") == 20, m20),
            "ma_50": F.when(F.col("_n50") == 50, F.col("_m50").cast("double")),
            "volatility_20d": F.when(
                F.col("_nr20") == 20,
                F.col("_sr20") * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)),
            ),
            "rsi_14": F.when(
                F.col("_nd14") == 14,
                F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_g14") / loss),
            ),
            "bb_upper": upper,
            "bb_lower": lower,
            "target_next_day_up": F.when(F.col("_next") > c, F.lit(1)).otherwise(F.lit(0)),
        }
    )
    step5 = step4.withColumn(
        "bb_position",
        (cd - F.col("bb_lower"))
        / (F.col("bb_upper") - F.col("bb_lower") + F.lit(BAND_EPSILON)),
    )
    helpers = [x for x in step5.columns if x.startswith("_") and x not in bars.columns]
    return step5.drop(*helpers)


def feature_table(
    bars: DataFrame,
    carry: tuple[str, ...] = (),
    close: str = "close_price",
    block_rows: int = 4096,
    warmup_rows: int | None = None,
) -> DataFrame:
    """Every indicator and the next-day label for each bar.

    ``bars`` holds one row per (symbol_code, price_date) with a numeric
    ``close``; ``carry`` names extra columns passed through unchanged.
    Returns symbol_code, price_date, close_price (double), the carried
    columns and the twelve feature columns.

    Plan: one hash exchange on symbol_code feeds the window pass, and the
    grouped EMA step reuses that partitioning, so the job shuffles once.
    """
    base = bars.select(
        "symbol_code",
        "price_date",
        F.col(close).alias("_close_in"),
        *carry,
    )
    windowed = with_window_features(base, "_close_in").withColumn(
        "close_price", F.col("_close_in").cast("double")
    ).drop("_close_in")
    with_ema = with_ema_lines(
        windowed, "close_price", block_rows=block_rows, warmup_rows=warmup_rows
    )
    return with_ema.select(
        "symbol_code", "price_date", "close_price", *carry, *FEATURE_COLUMNS
    )


def active_feature_table(stored_bars: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The feature table over the active stored bars."""
    bars = active_bars(stored_bars).select(
        "symbol_code", "price_date", "close_price", *carry
    )
    return feature_table(bars, carry=carry)


# ---------------------------------------------------------------------------
# Single bars, each with a history of its own

RECENT_CLOSES = 51  # the longest window and the close before it


def macd_weights(n: int, fast: int = 12, slow: int = 26, signal: int = 9) -> np.ndarray:
    """What each of the last ``n`` closes, oldest first, adds to macd and macd_signal.

    The averages are sums of weighted closes. A history of fewer bars is filled
    up in front with its first close, which leaves them unchanged.
    """
    lag = np.arange(n)

    def average(span: int) -> np.ndarray:
        a = 2 / (span + 1)
        return a * (1 - a) ** lag

    macd = average(fast) - average(slow)
    return np.stack([macd, np.convolve(macd, average(signal))[:n]], axis=1)[::-1]


def last_bar_indicators(units: np.ndarray, bars: np.ndarray) -> dict[str, np.ndarray]:
    """The window indicators of ``feature_table`` for the last bar of each history.

    A row of ``units`` holds a history's last ``RECENT_CLOSES`` closes in ten
    thousandths, oldest first, and ``bars`` how many bars the history has. NaN
    stands for NULL.
    """
    closes = units / 1e4
    change = np.diff(closes, axis=1)
    before = np.where(closes[:, :-1] == 0, np.nan, closes[:, :-1])
    returns = closes[:, 1:] / before - 1.0
    # Relative to the last close, unchanged prices deviate by exactly 0.
    deviation = (units[:, -20:] - units[:, -1:]).std(axis=1, ddof=1) / 1e4
    gain = np.maximum(change[:, -14:], 0).mean(axis=1)
    loss = np.maximum(-change[:, -14:], 0).mean(axis=1)
    mean = {n: np.where(bars >= n, units[:, -n:].sum(axis=1) / (n * 1e4), np.nan) for n in (5, 20, 50)}
    upper, lower = mean[20] + 2.0 * deviation, mean[20] - 2.0 * deviation
    return {
        "daily_return": np.where(bars >= 2, returns[:, -1], np.nan),
        "ma_5": mean[5],
        "ma_20": mean[20],
        "ma_50": mean[50],
        "volatility_20d": np.where(
            bars >= 21, returns[:, -20:].std(axis=1, ddof=1) * math.sqrt(TRADING_DAYS_PER_YEAR), np.nan
        ),
        "rsi_14": np.where(
            bars >= 15, 100.0 - 100.0 / (1.0 + gain / np.where(loss == 0, RSI_EPSILON, loss)), np.nan
        ),
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_position": (closes[:, -1] - lower) / (upper - lower + BAND_EPSILON),
    }
