"""Positional gap filling of series: anchors, null runs and linear interpolation.

A null at position p whose nearest non-null rows are at positions a < p < b becomes
``v_a + (v_b - v_a) (p - a) / (b - a)``: by position in series order, not by time.
Edges take the nearest value, and a series without any value stays null.

Layout for scale. Windows are partitioned by (series, time chunk), never by series
alone, so one long or hot series is sorted by many tasks:

1. within a chunk, ``row_number`` and ``lag`` / ``lead ... IGNORE NULLS`` give local
   positions and the nearest non-null neighbours (linear time, unlike frames that run
   from the current row to the end);
2. a per-chunk summary (row count, first and last non-null value and position, null
   state at both ends) is one row per chunk; a window over the chunks of a series turns
   it into row offsets and anchors carried in from earlier and later chunks;
3. the summary is joined back on (series, chunk), so each row sees its global position
   and both anchors. Results are the same for every chunk length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.operators.grid import CHUNK, dealt_by_chunk, series_order
from anemo.spec import TURBINES, SeriesSpec

POS = "__pos"


def _ensure_chunk(g: DataFrame, spec: SeriesSpec) -> DataFrame:
    if CHUNK in g.columns:
        return g
    return dealt_by_chunk(g, spec)


def _ignore_nulls(fn: str, expr: str) -> Column:
    return F.expr(f"{fn}({expr}) IGNORE NULLS")


def anchored(g: DataFrame, spec: SeriesSpec = TURBINES, measures: list[str] | None = None, runs: bool = False) -> DataFrame:
    """Rows of a gridded frame with, per measure m, its global position and anchors.

    Adds ``__p`` (1-based position in series order) and for every m: ``__av_m``/
    ``__ap_m`` (value and position of the nearest non-null row strictly before) and
    ``__bv_m``/``__bp_m`` (strictly after). With ``runs``, also ``__n`` (series length)
    and ``__run`` (null/non-null changes up to the row for the target, counting an
    opening null as one change).
    """
    measures = list(measures or spec.measures)
    g = _ensure_chunk(g, spec)
    part = [*spec.keys, CHUNK]
    w = Window.partitionBy(*part).orderBy(*series_order(spec))
    base_cols = g.columns

    local = g.withColumn(POS, F.row_number().over(w))
    exprs = []
    for i, m in enumerate(measures):
        known_pos = f"CASE WHEN `{m}` IS NOT NULL THEN {POS} END"
        exprs += [
            _ignore_nulls("lag", f"`{m}`").over(w).alias(f"__lav{i}"),
            _ignore_nulls("lag", known_pos).over(w).alias(f"__lap{i}"),
            _ignore_nulls("lead", f"`{m}`").over(w).alias(f"__lbv{i}"),
            _ignore_nulls("lead", known_pos).over(w).alias(f"__lbp{i}"),
        ]
    if runs:
        t = F.col(spec.target).isNull()
        change = F.when(F.col(POS) == 1, F.lit(0)).otherwise((t != F.lag(t).over(w)).cast("int"))
        exprs.append(F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__lchg"))
    local = local.select(*base_cols, POS, *exprs)

    # One summary row per chunk.
    aggs = [F.count(F.lit(1)).alias("__cnt")]
    for i, m in enumerate(measures):
        known = F.when(F.col(m).isNotNull(), F.col(POS))
        aggs += [
            F.min_by(F.col(m), known).alias(f"__fv{i}"),
            F.min(known).alias(f"__fp{i}"),
            F.max_by(F.col(m), known).alias(f"__lv{i}"),
            F.max(known).alias(f"__lp{i}"),
        ]
    if runs:
        t = F.col(spec.target).isNull()
        aggs += [
            F.min_by(t, F.col(POS)).alias("__first_null"),
            F.max_by(t, F.col(POS)).alias("__last_null"),
            F.max("__lchg").alias("__inner_chg"),
        ]
    summary = local.groupBy(*part).agg(*aggs)

    wc = Window.partitionBy(*spec.keys).orderBy(CHUNK)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("__cnt").over(before), F.lit(0)).cast("bigint")
    extra = []
    if runs:
        prev_last_null = F.coalesce(F.lag("__last_null").over(wc), F.lit(False))
        extra.append((F.col("__first_null") != prev_last_null).cast("int").alias("__bchg"))
    summary = summary.select("*", offset.alias("__off"), *extra)
    carried = [*part, "__off"]
    for i, _ in enumerate(measures):
        carried += [
            _ignore_nulls("lag", f"__lv{i}").over(wc).alias(f"__cav{i}"),
            _ignore_nulls("lag", f"__off + __lp{i}").over(wc).alias(f"__cap{i}"),
            _ignore_nulls("lead", f"__fv{i}").over(wc).alias(f"__cbv{i}"),
            _ignore_nulls("lead", f"__off + __fp{i}").over(wc).alias(f"__cbp{i}"),
        ]
    if runs:
        carried += [
            F.col("__bchg"),
            F.coalesce(F.sum(F.col("__bchg") + F.col("__inner_chg")).over(before), F.lit(0)).alias("__chg_before"),
            F.sum("__cnt").over(Window.partitionBy(*spec.keys)).alias("__n"),
        ]
    summary = summary.select(*carried)

    joined = local.join(summary, part, "inner")
    out = [*base_cols, (F.col("__off") + F.col(POS)).alias("__p")]
    for i, m in enumerate(measures):
        has_a = F.col(f"__lap{i}").isNotNull()
        has_b = F.col(f"__lbp{i}").isNotNull()
        out += [
            F.when(has_a, F.col(f"__lav{i}")).otherwise(F.col(f"__cav{i}")).alias(f"__av_{m}"),
            F.when(has_a, F.col("__off") + F.col(f"__lap{i}")).otherwise(F.col(f"__cap{i}")).alias(f"__ap_{m}"),
            F.when(has_b, F.col(f"__lbv{i}")).otherwise(F.col(f"__cbv{i}")).alias(f"__bv_{m}"),
            F.when(has_b, F.col("__off") + F.col(f"__lbp{i}")).otherwise(F.col(f"__cbp{i}")).alias(f"__bp_{m}"),
        ]
    if runs:
        out += [F.col("__n"), (F.col("__chg_before") + F.col("__bchg") + F.col("__lchg")).alias("__run")]
    return joined.select(*out)


def linear_fill(m: str) -> Column:
    """The filled value of measure m from the columns of :func:`anchored`."""
    v, p = F.col(m), F.col("__p")
    av, ap, bv, bp = (F.col(f"__{x}_{m}") for x in ("av", "ap", "bv", "bp"))
    between = av + (bv - av) * (p - ap).cast("double") / (bp - ap).cast("double")
    return (
        F.when(v.isNotNull(), v.cast("double"))
        .when(ap.isNotNull() & bp.isNotNull(), between)
        .when(ap.isNotNull(), av.cast("double"))
        .otherwise(bv.cast("double"))
    )


def interpolate(
    g: DataFrame, spec: SeriesSpec = TURBINES, measures: list[str] | None = None, keep_chunk: bool = False
) -> DataFrame:
    """Fill the given measures (default: all) of a gridded frame, each by its own nulls.

    Other columns pass unchanged; filled measures are doubles. ``keep_chunk`` keeps the time
    chunk, by which the result is partitioned, for windows that follow.
    """
    measures = list(measures or spec.measures)
    a = anchored(g, spec, measures)
    cols = [linear_fill(c).alias(c) if c in measures else F.col(c) for c in g.columns if c != CHUNK]
    return a.select(*cols, *([CHUNK] if keep_chunk else []))


def forward_fill(g: DataFrame, spec: SeriesSpec = TURBINES, name: str = "prev_value") -> DataFrame:
    """Keys, ts, target and the last non-null target at or before each row."""
    t = spec.target
    a = anchored(g, spec, [t])
    return a.select(*spec.keys, spec.ts, t, F.coalesce(F.col(t), F.col(f"__av_{t}")).alias(name))


def backward_fill(g: DataFrame, spec: SeriesSpec = TURBINES, name: str = "next_value") -> DataFrame:
    """Keys, ts, target and the first non-null target at or after each row."""
    t = spec.target
    a = anchored(g, spec, [t])
    return a.select(*spec.keys, spec.ts, t, F.coalesce(F.col(t), F.col(f"__bv_{t}")).alias(name))


def null_runs(g: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Annotate each row with its run of consecutive null target values.

    run_id: null/non-null changes up to the row (+1 when the series opens with a null).
    On a null row: run_pos (1-based), run_length, prev_value/next_value (nearest
    non-null before/after the run, each replaced by the other when missing) and
    step = (next - prev) / (run_length + 1). On a non-null row: run_pos = run_length = 0,
    prev = next = value, step null.
    """
    t = spec.target
    a = anchored(g, spec, [t], runs=True)
    v = F.col(t)
    is_null = v.isNull()
    ap = F.coalesce(F.col(f"__ap_{t}"), F.lit(0))
    bp = F.coalesce(F.col(f"__bp_{t}"), F.col("__n") + 1)
    av, bv = F.col(f"__av_{t}"), F.col(f"__bv_{t}")
    prev_v = F.when(is_null, F.coalesce(av, bv)).otherwise(v)
    next_v = F.when(is_null, F.coalesce(bv, av)).otherwise(v)
    run_len = F.when(is_null, bp - ap - 1).otherwise(0)
    return a.select(
        *spec.keys,
        spec.ts,
        v.cast("double").alias(t),
        F.col("__run").cast("bigint").alias("run_id"),
        F.when(is_null, F.col("__p") - ap).otherwise(0).cast("bigint").alias("run_pos"),
        run_len.cast("bigint").alias("run_length"),
        prev_v.cast("double").alias("prev_value"),
        next_v.cast("double").alias("next_value"),
        F.when(is_null, (next_v - prev_v) / (run_len + 1)).cast("double").alias("step"),
    )
