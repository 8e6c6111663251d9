"""SQL stores over JDBC: partitioned reads and bulk appends.

Reads split a numeric or date column into ranges so each executor reads its
own slice; writes append in batches from every partition in parallel. Column
names are lower-cased on read, as the stores disagree on case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    split_on: str | None = None,
    lower_bound=None,
    upper_bound=None,
    partitions: int = 8,
) -> DataFrame:
    """A table or view of a SQL store with lower-cased column names.

    With ``split_on`` and its bounds the read is partitioned into
    ``partitions`` ranges of that column.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_on is not None:
        reader = (
            reader.option("partitionColumn", split_on)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", partitions)
        )
    return lower_case_columns(reader.load())


def write_sql_table(
    df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000
) -> None:
    """Bulk-append ``df`` to an existing table; a failed load raises."""
    writer = (
        df.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
