"""Column expressions: cleaning of delivered values and derived scalars."""

from marketlens.functions.cleaning import (
    nan_to_null,
    normalize_code,
    parse_price_date,
    to_decimal,
    try_cast,
)
from marketlens.functions.scalars import (
    SECTOR_CODES,
    band_zone,
    date_key,
    intraday_range_pct,
    ma_cross,
    macd_bias,
    mapped_sector_code,
    rsi_zone,
    rule_signal,
    sector_code,
    signal_label,
)

__all__ = [
    "SECTOR_CODES",
    "band_zone",
    "date_key",
    "intraday_range_pct",
    "ma_cross",
    "macd_bias",
    "mapped_sector_code",
    "nan_to_null",
    "normalize_code",
    "parse_price_date",
    "rsi_zone",
    "rule_signal",
    "sector_code",
    "signal_label",
    "to_decimal",
    "try_cast",
]
