"""Database store helpers and column selection."""

from __future__ import annotations

import pytest

from anemo.operators.readings import select_columns

from tests.helpers import raw_frame, ts


def test_select_columns_keeps_order(spark):
    raw = raw_frame(spark, [(ts(1, 0), 1, 1.0, 2.0, 3.0)])
    assert select_columns(raw).columns == ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output"]
    assert select_columns(raw, ["power_output", "turbine_id"]).columns == ["power_output", "turbine_id"]
