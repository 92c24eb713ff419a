"""Row numbers over a whole table without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.session import saved


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 in the given order.

    Spark sorts by range, so each output partition holds one stretch of the order. Rows
    are numbered inside their partition, and partitions start where the ones before end;
    only one row per partition passes through the window that sums those starts.
    """
    placed = saved(df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()), "ordered")
    part, row = F.shiftright("__place", 33), F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("__part")).count().select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    return placed.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn(name, F.col("__start") + row).drop(
        "__part", "__place", "__start"
    )
