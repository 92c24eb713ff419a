"""Column layout of a keyed sensor time series.

Every operator in the package takes a :class:`SeriesSpec` so that nothing is tied to
one table: the defaults describe hourly wind-turbine telemetry, but any table with
key columns, an event-time column and numeric measures can be processed.
"""

from __future__ import annotations

from dataclasses import dataclass

# Column names of the turbine readings table, in file order.
TIMESTAMP = "timestamp"
TURBINE_ID = "turbine_id"
MEASURES = ("wind_speed", "wind_direction", "power_output")
SOURCE_FILE = "source_file"
READING_COLUMNS = (TIMESTAMP, TURBINE_ID, *MEASURES)

# Columns of the readings store and the daily summary store.
STORED_READING_COLUMNS = (TURBINE_ID, TIMESTAMP, *MEASURES, "is_anomaly")
SUMMARY_STATS = ("min", "max", "avg", "stddev")


@dataclass(frozen=True)
class SeriesSpec:
    """Names the columns of a keyed time series.

    keys      -- columns that identify one series (one turbine)
    ts        -- event-time column
    measures  -- numeric columns that are cleaned and filled
    target    -- the measure that daily statistics and anomaly flags are about
    step_hours -- spacing of the expected grid
    order_measures -- measures that break ties between rows with equal ``ts``,
                      ascending with nulls last, so that series order is total
    chunk_hours -- length of the time chunks a series is split into for windowed
                   work; it bounds the rows one task sorts and never changes results
    """

    keys: tuple[str, ...] = (TURBINE_ID,)
    ts: str = TIMESTAMP
    measures: tuple[str, ...] = MEASURES
    target: str = "power_output"
    step_hours: int = 1
    order_measures: tuple[str, ...] = ("power_output", "wind_speed", "wind_direction")
    chunk_hours: int = 24 * 28

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a series needs at least one key column")
        if self.step_hours <= 0 or self.chunk_hours <= 0:
            raise ValueError("step_hours and chunk_hours must be positive")
        missing = [m for m in self.order_measures if m not in self.measures]
        if missing:
            raise ValueError(f"order_measures not among measures: {missing}")

    @property
    def step_micros(self) -> int:
        return self.step_hours * 3_600_000_000

    @property
    def chunk_micros(self) -> int:
        return self.chunk_hours * 3_600_000_000

    def with_(self, **changes) -> "SeriesSpec":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return SeriesSpec(**values)


TURBINES = SeriesSpec()
