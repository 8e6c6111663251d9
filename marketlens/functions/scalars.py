"""Derived columns used by the views, loaders and screens.

Each function returns a native ``Column`` expression applied to whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.cleaning import col_of, try_cast

# Fixed sector codes: sector name -> four-letter code (names match exactly).
SECTOR_CODES = {
    "Technology": "TECH",
    "Financial Services": "FIN",
    "Communication Services": "COMM",
    "Consumer Cyclical": "CONS",
    "Healthcare": "HLTH",
    "Industrials": "INDS",
    "Energy": "ENRG",
    "Utilities": "UTIL",
    "Real Estate": "REIT",
    "Basic Materials": "MATL",
    "Consumer Defensive": "CDEF",
}


def _sector_map() -> Column:
    pairs = []
    for name, code in SECTOR_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.create_map(*pairs)


def mapped_sector_code(name) -> Column:
    """The fixed code of a sector name, NULL when the name is not mapped."""
    return F.try_element_at(_sector_map(), col_of(name))


def sector_code(name) -> Column:
    """Fixed code of a sector name, else its first four characters upper-cased."""
    name = col_of(name)
    return F.coalesce(mapped_sector_code(name), F.upper(F.substring(name, 1, 4)))


def date_key(d) -> Column:
    """A date as the integer YYYYMMDD."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def intraday_range_pct(high, low, basis) -> Column:
    """(high - low) / basis * 100, exact on decimals, rounded half up to 4
    places; NULL when the basis is 0 or the value does not fit decimal(8,4)."""
    high, low, basis = col_of(high), col_of(low), col_of(basis)
    ratio = F.try_divide((high - low) * F.lit(100), basis)
    return try_cast(F.round(ratio, 4), "decimal(8,4)")


def signal_label(target) -> Column:
    """BUY for a label of 1, otherwise SELL."""
    return F.when(col_of(target) == 1, F.lit("BUY")).otherwise(F.lit("SELL"))


def rsi_zone(rsi) -> Column:
    rsi = col_of(rsi)
    return (
        F.when(rsi.isNull(), F.lit("no data"))
        .when(rsi > 70, F.lit("overbought"))
        .when(rsi < 30, F.lit("oversold"))
        .otherwise(F.lit("neutral"))
    )


def macd_bias(macd, signal) -> Column:
    macd, signal = col_of(macd), col_of(signal)
    return (
        F.when(macd.isNull(), F.lit("no data"))
        .when(macd > F.coalesce(signal, F.lit(0.0)), F.lit("bullish"))
        .otherwise(F.lit("bearish"))
    )


def band_zone(position) -> Column:
    p = col_of(position)
    return (
        F.when(p.isNull(), F.lit("no data"))
        .when(p > 0.8, F.lit("near upper"))
        .when(p < 0.2, F.lit("near lower"))
        .otherwise(F.lit("mid-band"))
    )


def ma_cross(ma_short, ma_long) -> Column:
    """Golden while the short average is above the long one, else death; a
    state, not a crossing event."""
    s, lg = col_of(ma_short), col_of(ma_long)
    return F.when(s.isNull() | lg.isNull(), F.lit(None).cast("string")).when(
        s > lg, F.lit("golden")
    ).otherwise(F.lit("death"))


def rule_signal(macd, macd_signal, rsi) -> Column:
    """BUY when MACD is above its signal line and RSI is not overbought, else
    SELL; NULL while RSI warms up. Uses only the row's own values."""
    macd, sig, rsi = col_of(macd), col_of(macd_signal), col_of(rsi)
    return F.when(rsi.isNull(), F.lit(None).cast("string")).when(
        (macd > sig) & (rsi <= 70), F.lit("BUY")
    ).otherwise(F.lit("SELL"))
