"""Reshaping of vendor frames: wide quotes, benchmark closes, company
profiles and replayable payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.runtime import broadcast_if_small

# Fields of one ticker's quote in a wide vendor frame.
QUOTE_FIELDS = ("Open", "High", "Low", "Close", "Volume")


def flatten_wide_quotes(wide: DataFrame, date_col: str = "Date") -> DataFrame:
    """Wide quotes (a date column and one struct column per ticker) to long
    bars with snake-case names.

    One row per (date, ticker) whose struct is present with a close; the
    time of day is dropped. Tickers are whatever columns the frame has, so an
    absent ticker is simply not there.
    """
    tickers = [c for c in wide.columns if c != date_col]
    return _long_bars(wide, date_col, tickers)


def flatten_quote_sheets(sheets: DataFrame, headers: DataFrame, date_col: str = "Date") -> DataFrame:
    """The same for markets with more tickers than a frame can have columns.

    The quotes then come in sheets that share their column names: ``sheets`` has
    a row per ``sheet`` and date, and ``headers`` (sheet, column, symbol_code)
    names the ticker of each sheet's columns. Columns without one are skipped.
    """
    columns = [c for c in sheets.columns if c not in ("sheet", date_col)]
    bars = _long_bars(sheets, date_col, columns, "column", ("sheet",))
    return bars.join(broadcast_if_small(headers), ["sheet", "column"]).select("symbol_code", *bars.columns[2:])


def _long_bars(wide: DataFrame, date_col: str, tickers: list[str], name: str = "symbol_code", ids: tuple[str, ...] = ()) -> DataFrame:
    if not tickers:
        schema = "symbol_code string, price_date date, open double, high double, low double, close double, volume double"
        return wide.sparkSession.createDataFrame([], schema)
    # Tickers may hold dots or spaces, so columns are quoted, not parsed.
    quoted = [F.col(f"`{c}`") for c in tickers]
    long = wide.unpivot([*ids, F.col(f"`{date_col}`")], quoted, name, "_bar")
    return long.where(F.col("_bar").isNotNull() & F.col("_bar.Close").isNotNull()).select(
        *ids,
        name,
        F.to_date(F.col(f"`{date_col}`")).alias("price_date"),
        *[F.col(f"_bar.{f}").cast("double").alias(f.lower()) for f in QUOTE_FIELDS],
    )


def clean_index_closes(index_closes: DataFrame) -> DataFrame:
    """(date, close, symbol) rows without a missing value; repeats kept."""
    return index_closes.where(
        F.col("price_date").isNotNull()
        & F.col("symbol_code").isNotNull()
        & F.col("close_price").isNotNull()
        & ~F.isnan("close_price")
    ).select("price_date", "close_price", "symbol_code")


# Vendor profile keys: longName, sector, industry, marketCap, currency,
# exchange and country fill the metadata columns of the same meaning.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("longName", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("marketCap", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


def normalize_profiles(raw: DataFrame, json_col: str = "profile") -> DataFrame:
    """Vendor profile JSON objects (with their symbol and as_of_date) to the
    nine metadata columns. An absent key gives an empty string, except
    currency ('USD') and market cap (NULL)."""
    p = F.from_json(F.col(json_col), PROFILE_SCHEMA)
    parsed = raw.select("symbol", "as_of_date", p.alias("_p"))

    def text(key):
        return F.coalesce(F.col(f"_p.{key}"), F.lit(""))

    return parsed.select(
        "symbol",
        text("longName").alias("company_name"),
        text("sector").alias("sector"),
        text("industry").alias("industry"),
        F.col("_p.marketCap").alias("market_cap"),
        F.coalesce(F.col("_p.currency"), F.lit("USD")).alias("currency"),
        text("exchange").alias("exchange"),
        text("country").alias("country"),
        "as_of_date",
    )


PAYLOAD_FIELDS = (
    "symbol_code",
    "price_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
)


def with_replay_payload(landing: DataFrame) -> DataFrame:
    """Landed rows with ``payload``, a JSON copy of their source values: the
    vendor's payload when one exists, else an object of the row's values as
    written (NaN and NULL as JSON null, every key present); ``from_raw``
    tells which."""
    values = []
    for f in PAYLOAD_FIELDS:
        c = F.col(f)
        if f not in ("symbol_code", "price_date"):
            c = F.when(~F.isnan(c), c)
        values.append(c.alias(f))
    built = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    from_raw = F.col("raw_payload").isNotNull()
    return landing.withColumns(
        {
            "payload": F.when(from_raw, F.col("raw_payload")).otherwise(built),
            "from_raw": from_raw,
        }
    )


def replay_payload(landing: DataFrame) -> DataFrame:
    """landing_id, payload and from_raw of every landed row."""
    return with_replay_payload(landing).select("landing_id", "payload", "from_raw")
