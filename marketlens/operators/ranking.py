"""A global 1-based row number in a given order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned and sorted on the order keys,
each row gets its position inside its partition, and a prefix sum over the
per-partition counts (one row per partition, a bounded table) turns those
positions into global ranks. The input is kept on disk while the range
bounds are sampled and the rows moved, and the tagged rows are checkpointed
so the partition layout the counts describe is the one the ranks are read
from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.runtime import computed_once, cut_lineage

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_row_number(df: DataFrame, order_cols, name: str = "row_number") -> DataFrame:
    """``df`` with a column ``name``: the 1-based position of each row in the
    order of ``order_cols`` (ascending). Ties keep an arbitrary order."""
    order_cols = list(order_cols)
    with computed_once(df) as rows:
        tagged = cut_lineage(
            rows.repartitionByRange(*order_cols)
            .sortWithinPartitions(*order_cols)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_mono", F.monotonically_increasing_id())
        )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_mono", "_offset")
    )
