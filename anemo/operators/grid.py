"""Regular time grids and gap filling.

Each series gets an expected grid: its first timestamp plus every whole step up to its
last timestamp. The grid keeps the first timestamp's minutes, seconds and fraction, so
it need not fall on the clock hour, and readings that are not a whole number of steps
after the first one are off the grid and dropped.

Layout for scale: grid rows are generated in bounded chunks (never one array per
series), readings are tagged with their series start through a join with the small
span table, off-grid readings are dropped *before* any shuffle, and readings and grid
placeholders are shuffled once by (series, time chunk). That one exchange also serves
the windowed filling that follows, so a hot series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.columns import micros, utc_date
from anemo.spec import TURBINES, SeriesSpec

CHUNK = "__chunk"
PLACEHOLDER = "__placeholder"
FIRST = "first_timestamp"
LAST = "last_timestamp"


def series_span(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """First and last timestamp of every series (rows need complete keys)."""
    return rows.groupBy(*spec.keys).agg(F.min(spec.ts).alias(FIRST), F.max(spec.ts).alias(LAST))


def chunk_of(ts_col: str, spec: SeriesSpec = TURBINES):
    """Time chunk of a timestamp: whole chunk lengths since the epoch."""
    return F.floor(micros(ts_col) / F.lit(spec.chunk_micros)).cast("bigint")


def dealt_by_chunk(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Rows that have a time, with their time chunk, dealt out by series and chunk.

    Rows without a chunk belong to no series. Leaving them out here makes the shuffle the
    same for rows and for summaries of their chunks, so Spark does it once for both."""
    return rows.withColumn(CHUNK, chunk_of(spec.ts, spec)).filter(F.col(CHUNK).isNotNull()).repartition(*spec.keys, CHUNK)


def grid_from_spans(spans: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Expected timestamps of each series: first + i steps, i = 0 .. floor(span / step).

    Generated in two levels (chunks of steps, then steps within a chunk) so that no
    single array grows with the length of a series.
    """
    steps_per_block = max(1, spec.chunk_hours // spec.step_hours)
    n = F.floor((micros(LAST) - micros(FIRST)) / F.lit(spec.step_micros)).cast("bigint")
    blocks = spans.select(
        *spec.keys,
        F.col(FIRST),
        n.alias("__n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(n / F.lit(steps_per_block)).cast("bigint"))).alias("__b"),
    )
    # Spans are so few bytes that one task may hold them all; their steps are not.
    tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(tasks, *spec.keys, "__b")
    start = F.col("__b") * F.lit(steps_per_block)
    end = F.least(start + F.lit(steps_per_block - 1), F.col("__n"))
    steps = blocks.select(*spec.keys, F.col(FIRST), F.explode(F.sequence(start, end)).alias("__i"))
    ts = F.timestamp_micros(micros(FIRST) + F.col("__i") * F.lit(spec.step_micros))
    return steps.select(*spec.keys, ts.alias(spec.ts))


def hourly_grid(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Grid rows (keys, ts) of every series in ``rows`` (rows need complete keys)."""
    return grid_from_spans(series_span(rows, spec), spec)


def _with_start(rows: DataFrame, spans: DataFrame, spec: SeriesSpec) -> DataFrame:
    return rows.join(spans.select(*spec.keys, FIRST), list(spec.keys), "inner")


def on_grid(spec: SeriesSpec = TURBINES):
    """True when the row's timestamp is a whole number of steps after its series start."""
    return ((micros(spec.ts) - micros(FIRST)) % F.lit(spec.step_micros)) == 0


def on_grid_readings(rows: DataFrame, spec: SeriesSpec = TURBINES, spans: DataFrame | None = None) -> DataFrame:
    """The rows that lie on their series' grid (all columns, repeats kept).

    Their values are exactly the non-null values of the gridded frame, without
    generating the grid. ``spans`` is what :func:`series_span` gives, if known."""
    return _with_start(rows, spans or series_span(rows, spec), spec).filter(on_grid(spec)).select(*rows.columns)


def dropped_off_grid(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Per series with any, the number of rows the grid drops (repeats counted)."""
    spans = series_span(rows, spec)
    tagged = _with_start(rows.select(*spec.keys, spec.ts), spans, spec)
    return (
        tagged.filter(~on_grid(spec))
        .groupBy(*spec.keys)
        .agg(F.count(F.lit(1)).alias("dropped"))
    )


def gridded_chunks(
    rows: DataFrame, spec: SeriesSpec = TURBINES, columns: list[str] | None = None, spans: DataFrame | None = None
) -> DataFrame:
    """Readings placed on their series' grid, with the time chunk column kept.

    Output: ``columns`` (default keys, ts, measures) plus ``__chunk``; hash-partitioned
    by (keys, chunk) and sorted within partitions in series order, ready for
    :mod:`anemo.operators.impute`. One row per on-grid reading (repeats kept) and one
    all-null row per grid timestamp without a reading. ``spans`` is what
    :func:`series_span` gives, if known: a written table of them is small enough to be
    sent to the readings, which are then not shuffled by series first.
    """
    columns = columns or [spec.ts, *spec.keys, *spec.measures]
    spans = spans or series_span(rows, spec)
    readings = (
        _with_start(rows, spans, spec)
        .filter(on_grid(spec))
        .select(*columns, F.lit(0).alias(PLACEHOLDER))
    )
    grid = grid_from_spans(spans, spec)
    blanks = grid.select(
        *[F.col(c) if c in (spec.ts, *spec.keys) else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns],
        F.lit(1).alias(PLACEHOLDER),
    )
    both = dealt_by_chunk(readings.unionByName(blanks), spec)
    w = Window.partitionBy(*spec.keys, CHUNK).orderBy(*series_order(spec), F.col(PLACEHOLDER))
    prev_ts = F.lag(spec.ts).over(w)
    keep = (F.col(PLACEHOLDER) == 0) | prev_ts.isNull() | (prev_ts != F.col(spec.ts))
    return both.withColumn("__keep", keep).filter("__keep").select(*columns, CHUNK)


def series_order(spec: SeriesSpec = TURBINES) -> list:
    """Total order of rows within a series: time, then tie-breaking measures."""
    return [F.col(spec.ts).asc()] + [F.col(m).asc_nulls_last() for m in spec.order_measures]


def fill_time_gaps(rows: DataFrame, spec: SeriesSpec = TURBINES, columns: list[str] | None = None) -> DataFrame:
    """Every series on its grid: missing steps become rows of null measures and
    off-grid readings are dropped. Row count = grid rows + extra copies at repeated
    grid timestamps."""
    return gridded_chunks(rows, spec, columns).drop(CHUNK)


def hourly_completeness(gridded: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Per series and day: grid steps, steps with an observed target, steps imputed.

    Repeated readings at one step count once (two grouped aggregates, no distinct).
    """
    per_step = gridded.groupBy(*spec.keys, spec.ts).agg(
        F.max(F.col(spec.target).isNotNull().cast("int")).alias("__obs")
    )
    out = per_step.groupBy(*spec.keys, utc_date(spec.ts).alias("date")).agg(
        F.count(F.lit(1)).alias("grid_hours"), F.sum("__obs").cast("bigint").alias("observed_hours")
    )
    return out.withColumn("missing_hours", F.col("grid_hours") - F.col("observed_hours"))
