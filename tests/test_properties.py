"""Properties of the positional fill on generated series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from anemo.operators import impute
from anemo.spec import TURBINES

from tests.helpers import series_frame, ts

values = st.lists(st.one_of(st.none(), st.integers(-1000, 1000).map(lambda v: v / 4)), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.integers(1, 6))
def test_fill_keeps_values_stays_between_anchors_and_ignores_chunking(spark, series, chunk):
    rows = [(1, ts(1, 0) + dt.timedelta(hours=i), v) for i, v in enumerate(series)]
    g = series_frame(spark, rows)
    whole = impute.interpolate(g, measures=["power_output"]).orderBy("timestamp").collect()
    chunked = impute.interpolate(g, TURBINES.with_(chunk_hours=chunk), measures=["power_output"]).orderBy("timestamp").collect()
    got = [r["power_output"] for r in whole]
    assert got == [r["power_output"] for r in chunked]
    known = [v for v in series if v is not None]
    for v, out in zip(series, got):
        if v is not None:
            assert out == v
        elif known:
            assert min(known) - 1e-9 <= out <= max(known) + 1e-9
        else:
            assert out is None
