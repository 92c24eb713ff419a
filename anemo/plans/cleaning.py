"""The cleaning of a batch of readings: grid, mask pooled outliers, fill.

All steps are lazy DataFrame transformations. The grid's single exchange, by
(series, time chunk), is shared by the windows of the fill; the fences are one small
aggregate broadcast back as a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.operators.grid import gridded_chunks, on_grid_readings
from anemo.operators.impute import interpolate
from anemo.operators.outliers import iqr_bounds, mask_outliers, quartiles_approx, quartiles_exact
from anemo.spec import TURBINES, SeriesSpec

MASK_MODES = ("exact", "approx", "none")


def fences(rows: DataFrame, spec: SeriesSpec = TURBINES, mode: str = "exact", relative_error: float = 0.05) -> DataFrame:
    """Tukey fences per measure from exact or approximate pooled quartiles."""
    if mode == "exact":
        return iqr_bounds(quartiles_exact(rows, spec))
    if mode == "approx":
        return iqr_bounds(quartiles_approx(rows, spec, relative_error=relative_error))
    raise ValueError(f"fence mode must be 'exact' or 'approx', not {mode!r}")


def masked_grid(
    rows: DataFrame, spec: SeriesSpec = TURBINES, mask: str = "exact", relative_error: float = 0.05, spans: DataFrame | None = None
) -> DataFrame:
    """Gridded rows (with the chunk column) with outliers masked; fences come from the
    gridded rows' own values (those of the on-grid readings, so the grid is not built
    twice). ``mask="none"`` skips masking. ``spans`` as in :func:`~anemo.operators.grid.gridded_chunks`."""
    if mask not in MASK_MODES:
        raise ValueError(f"mask must be one of {MASK_MODES}, not {mask!r}")
    g = gridded_chunks(rows, spec, spans=spans)
    if mask == "none":
        return g
    return mask_outliers(g, fences(on_grid_readings(rows, spec, spans), spec, mask, relative_error), spec=spec)


def clean_series(
    rows: DataFrame, spec: SeriesSpec = TURBINES, mask: str = "exact", relative_error: float = 0.05, keep_chunk: bool = False
) -> DataFrame:
    """Grid every series, mask pooled outliers (``mask``: exact, approx or none) and fill
    every measure by positional linear interpolation.

    ``rows`` are series rows: complete keys, NaN already read as null
    (:func:`anemo.operators.readings.series_rows`). Columns: ts, keys, measures, and the time
    chunk with ``keep_chunk`` (see :func:`~anemo.operators.impute.interpolate`).
    """
    return interpolate(masked_grid(rows, spec, mask, relative_error), spec, keep_chunk=keep_chunk)


def null_audit(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Null cells over ts, keys and measures at each cleaning stage.

    Stages: input (the series rows), gridded, masked (fences over the gridded rows)
    and filled. Each row carries how many nulls it had before and after masking through the
    fill, so one aggregate over the filled rows counts three stages.
    """
    cols = [spec.ts, *spec.keys, *spec.measures]
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in cols])
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    gridded = gridded_chunks(rows, spec).withColumn("__gridded", nulls)
    masked = mask_outliers(gridded, fences(on_grid_readings(rows, spec), spec), spec=spec).withColumn("__masked", nulls)
    stages = ["gridded", "masked", "filled"]
    counts = interpolate(masked, spec).agg(total("__gridded", "gridded"), total("__masked", "masked"), total(nulls, "filled"))
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("nulls")) for s in stages]))
    return rows.agg(total(nulls, "nulls")).select(F.lit("input").alias("stage"), "nulls").unionByName(counts.select(each.alias("s")).select("s.*"))
