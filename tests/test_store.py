"""The date-split readings store: rewrites replace, flag backfill is idempotent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from anemo.plans.store_maintenance import backfill_flags, read_by_date, write_by_date
from anemo.sources.tables import STORED_READINGS_SCHEMA


def _stored(spark):
    rows = []
    for day in (1, 2):
        for h in range(12):
            value = Decimal("10.00") if h else Decimal("90.00")
            flag = None if day == 1 else False
            rows.append((7, dt.datetime(2025, 1, day, h), Decimal("5.00"), None, value, flag))
    return spark.createDataFrame(rows, STORED_READINGS_SCHEMA)


def test_rewriting_a_date_replaces_it(spark, tmp_path):
    path = str(tmp_path / "store")
    write_by_date(_stored(spark), path)
    write_by_date(_stored(spark), path)
    back = read_by_date(spark, path)
    assert back.count() == 24
    assert sorted(r[0] for r in back.select("date").distinct().collect()) == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    assert dict(back.dtypes)["power_output"] == "decimal(10,2)"


def test_backfill_fills_only_null_flags_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "store")
    write_by_date(_stored(spark), path)
    updates = backfill_flags(spark, path).collect()
    assert len(updates) == 12
    assert sum(r["is_anomaly"] for r in updates) == 1
    after = read_by_date(spark, path)
    assert after.filter("is_anomaly IS NULL").count() == 0
    assert after.count() == 24
    assert after.filter("date = DATE'2025-01-02' AND is_anomaly").count() == 0
    assert backfill_flags(spark, path).count() == 0
    assert read_by_date(spark, path).count() == 24
