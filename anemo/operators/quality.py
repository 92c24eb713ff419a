"""Data-quality audits: null counts and primary-key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.spec import TURBINES, SeriesSpec


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: for every column, the number of its null cells (NaN is a value)."""
    columns = columns or df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])


def null_total(df: DataFrame, columns: list[str] | None = None, name: str = "null_cells") -> DataFrame:
    """One row: the number of null cells over the given (default: all) columns."""
    columns = columns or df.columns
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in columns])
    return df.agg(F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias(name))


def key_violations(
    rows: DataFrame,
    stored: DataFrame,
    spec: SeriesSpec = TURBINES,
    compare: list[str] | None = None,
) -> DataFrame:
    """Keys that the store's primary key (keys, ts) would reject.

    One row per key group of ``rows`` (nulls equal to nulls) that has more than one row,
    a null part, or is already stored. ``rows``: its row count; ``distinct_rows``: the
    number of different rows over ``compare`` (default: keys, ts and measures), with
    NaN equal to NaN and null equal to null; ``in_store``: whether the store has it.

    Duplicates are counted with two grouped aggregates (map-side combined), never a
    distinct aggregate, so a hot key costs one partial row per task.
    """
    key = [*spec.keys, spec.ts]
    compare = compare or [spec.ts, *spec.keys, *spec.measures]
    per_version = rows.groupBy(*dict.fromkeys([*key, *compare])).agg(F.count(F.lit(1)).alias("n"))
    groups = per_version.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    stored_keys = stored.select(*key).filter(_all_set(key)).distinct().withColumn("__stored", F.lit(True))
    joined = groups.join(stored_keys, key, "left")
    in_store = F.coalesce(F.col("__stored"), F.lit(False))
    incomplete = ~_all_set(key)
    return joined.filter((F.col("rows") > 1) | incomplete | in_store).select(
        *key, "rows", "distinct_rows", in_store.alias("in_store")
    )


def _all_set(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
