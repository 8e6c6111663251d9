"""Headed CSV interchange files: delivered prices, company metadata and the
extract job's outputs.

Files are read with a declared schema, never inferred. Writers produce a
folder of headed part files (one per task), so a large export is written in
parallel; readers take the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.cleaning import parse_price_date, try_cast
from marketlens.runtime import mark_owned, require_replaceable

PRICE_CSV_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")
METADATA_CSV_COLUMNS = (
    "symbol",
    "company_name",
    "sector",
    "industry",
    "market_cap",
    "currency",
    "exchange",
    "country",
    "as_of_date",
)

_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _all_text(spark: SparkSession, path: str, columns) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**_TEXT_OPTIONS).schema(schema).csv(path)


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivered price file: symbol text kept exactly, date parsed from
    YYYY-MM-DD (optionally followed by ' 00:00:00', anything else NULL with
    the row kept), numbers as doubles, empty fields NULL."""
    raw = _all_text(spark, path, PRICE_CSV_COLUMNS)
    return raw.select(
        F.col("symbol"),
        parse_price_date("date").alias("date"),
        *[try_cast(c, "double").alias(c) for c in ("open", "high", "low", "close", "volume")],
    )


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """The company metadata file with its declared types; quoted commas,
    line breaks and Unicode are kept, empty fields are NULL."""
    raw = _all_text(spark, path, METADATA_CSV_COLUMNS)
    return raw.select(
        "symbol",
        "company_name",
        "sector",
        "industry",
        try_cast("market_cap", "bigint").alias("market_cap"),
        "currency",
        "exchange",
        "country",
        F.try_to_date("as_of_date", "yyyy-MM-dd").alias("as_of_date"),
    )


FEATURE_CSV_COLUMNS = PRICE_CSV_COLUMNS + (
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
BENCHMARK_CSV_COLUMNS = ("date", "close", "symbol")


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """The feature file: the price columns, eleven indicators as doubles and
    the label as int; empty fields (warm-up values) are NULL."""
    prices = read_prices_csv_columns(_all_text(spark, path, FEATURE_CSV_COLUMNS))
    return prices.select(
        *PRICE_CSV_COLUMNS,
        *[try_cast(c, "double").alias(c) for c in FEATURE_CSV_COLUMNS[7:-1]],
        try_cast("target_next_day_up", "int").alias("target_next_day_up"),
    )


def read_benchmarks_csv(spark: SparkSession, path: str) -> DataFrame:
    """The benchmark file: date, close (double) and symbol."""
    raw = _all_text(spark, path, BENCHMARK_CSV_COLUMNS)
    return raw.select(
        parse_price_date("date").alias("date"), try_cast("close", "double").alias("close"), "symbol"
    )


def read_prices_csv_columns(raw: DataFrame) -> DataFrame:
    """Type the price columns of a text frame, keeping the other columns."""
    return raw.withColumns(
        {
            "date": parse_price_date("date"),
            **{c: try_cast(c, "double") for c in ("open", "high", "low", "close", "volume")},
        }
    )


def read_market_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one of the four interchange files by kind: ``prices``,
    ``features``, ``benchmarks`` or ``metadata``."""
    readers = {
        "prices": read_prices_csv,
        "features": read_features_csv,
        "benchmarks": read_benchmarks_csv,
        "metadata": read_metadata_csv,
    }
    if kind not in readers:
        raise ValueError(f"unknown file kind {kind!r}; expected one of {sorted(readers)}")
    return readers[kind](spark, path)


# Fields may hold line breaks, so a reader takes a file whole; this bounds what one task reads.
ROWS_PER_FILE = 250_000


def write_market_csv(df: DataFrame, path: str, replace: bool = False) -> int:
    """Write ``df`` as headed CSV parts without an index column and return the
    number of data rows written, counted over the written files.

    Dates are written YYYY-MM-DD; decimals keep their scale. ``replace``
    overwrites an earlier export at ``path`` (only one this library wrote).
    """
    spark = df.sparkSession
    if replace:
        require_replaceable(spark, path)
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
    mark_owned(spark, path)
    written = spark.read.options(**_TEXT_OPTIONS).schema(df.schema).csv(path)
    return written.count()
