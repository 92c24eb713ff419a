"""Operators against plain-Python versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

from anemo.operators import impute, outliers, stats
from anemo.spec import TURBINES

from tests.helpers import close, series_frame, ts


def _series(seed: int, keys=3, length=60):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        start = ts(1, 0) + dt.timedelta(hours=rnd.randint(0, 30))
        for i in range(rnd.randint(1, length)):
            v = None if rnd.random() < 0.4 else round(rnd.uniform(-50, 50), 2)
            rows.append((k, start + dt.timedelta(hours=i), v))
    return rows


def _brute_fill(rows):
    out = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0], x[1] is None, x[1]))
        known = [(i, v) for i, (_, v) in enumerate(items) if v is not None]
        for p, (t, v) in enumerate(items):
            if v is None:
                before = [x for x in known if x[0] < p]
                after = [x for x in known if x[0] > p]
                if before and after:
                    (a, va), (b, vb) = before[-1], after[0]
                    v = va + (vb - va) * (p - a) / (b - a)
                elif before:
                    v = before[-1][1]
                elif after:
                    v = after[0][1]
            out[(k, t.replace(tzinfo=None))] = v
    return out


def test_fill_matches_brute_force_for_any_chunk_length(spark):
    for seed in range(3):
        rows = _series(seed)
        expected = _brute_fill(rows)
        g = series_frame(spark, rows)
        for hours in (1, 5, 24 * 28):
            spec = TURBINES.with_(chunk_hours=hours)
            got = impute.interpolate(g, spec, measures=["power_output"]).collect()
            assert len(got) == len(expected)
            for r in got:
                assert close(r["power_output"], expected[(r["turbine_id"], r["timestamp"])])


def test_fill_is_idempotent_and_between_anchors(spark):
    rows = _series(7)
    g = series_frame(spark, rows)
    once = impute.interpolate(g, measures=["power_output"])
    twice = impute.interpolate(once, measures=["power_output"])
    a = sorted((r["turbine_id"], r["timestamp"], r["power_output"]) for r in once.collect())
    b = sorted((r["turbine_id"], r["timestamp"], r["power_output"]) for r in twice.collect())
    assert a == b
    observed = {}
    for k, _, v in rows:
        if v is not None:
            observed.setdefault(k, []).append(v)
    for k, _, v in a:
        if v is not None:
            assert min(observed[k]) - 1e-9 <= v <= max(observed[k]) + 1e-9


def _brute_quartile(values, p):
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values):
        if i + 1 >= p * n:
            return v
    return None


def test_exact_quartiles_match_brute_force(spark):
    rnd = random.Random(3)
    cases = [
        [round(rnd.uniform(0, 5000), 2) for _ in range(500)] + [99999.99, -1.0, 655.35],
        [1.0] * 50 + [2.0] * 3,
        [rnd.gauss(0, 1) * 10 ** rnd.randint(-3, 6) for _ in range(300)],
        [7.0],
        [float("inf"), -float("inf"), 1.0, 2.0, 3.0],
    ]
    for values in cases:
        rows = series_frame(spark, [(i, ts(1, 0), v) for i, v in enumerate(values)])
        r = outliers.quartiles_exact(rows, measures=["power_output"]).first()
        assert r["q1"] == _brute_quartile(values, 0.25)
        assert r["q3"] == _brute_quartile(values, 0.75)


def test_exact_quartiles_of_an_empty_measure_are_null(spark):
    rows = series_frame(spark, [(1, ts(1, 0), None)])
    r = outliers.quartiles_exact(rows, measures=["power_output"]).first()
    assert r["q1"] is None and r["q3"] is None


def test_approximate_quartiles_respect_rank_error(spark):
    rnd = random.Random(11)
    values = [round(rnd.uniform(0, 1000), 2) for _ in range(4000)]
    rows = series_frame(spark, [(i % 7, ts(1, 0), v) for i, v in enumerate(values)]).repartition(5)
    r = outliers.quartiles_approx(rows, measures=["power_output"], relative_error=0.05).first()
    ordered = sorted(values)
    n = len(values)
    for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
        lo = sum(1 for v in ordered if v < q)
        hi = sum(1 for v in ordered if v <= q)
        assert lo - 0.05 * n <= p * n <= hi + 0.05 * n
        assert not math.isnan(q)


def test_grouped_exact_quartiles_match_brute_force(spark):
    rnd = random.Random(5)
    groups = {"a": [round(rnd.uniform(0, 100), 2) for _ in range(200)], "b": [1.0, 2.0, 2.0, 9.0], "c": [None, None]}
    rows = series_frame(spark, [(i, ts(1, 0), v) for i, v in enumerate(v for g in groups.values() for v in g)])
    labels = [g for g, vs in groups.items() for _ in vs]
    from pyspark.sql import functions as F

    labelled = rows.withColumn("grp", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("turbine_id").cast("int") + 1))
    got = {r["grp"]: (r["q1"], r["q3"]) for r in outliers.quartiles_exact_by(labelled, "grp", measures=["power_output"]).collect()}
    assert set(got) == {"a", "b"}
    for g in ("a", "b"):
        assert got[g] == (_brute_quartile(groups[g], 0.25), _brute_quartile(groups[g], 0.75))


def test_exact_quartiles_with_extreme_values(spark):
    rnd = random.Random(11)
    values = [round(rnd.uniform(0, 1e5), 3) for _ in range(30_000)] + [1e60, 1e300, -1e300, 1e-300, float("inf")]
    frame = spark.createDataFrame([(v,) for v in values], "power_output double")
    got = outliers.quartiles_exact(frame, measures=["power_output"]).first()
    ordered = sorted(values)
    assert (got["q1"], got["q3"]) == tuple(ordered[math.ceil(q * len(values)) - 1] for q in (0.25, 0.75))


def test_value_exactly_on_a_stored_threshold_is_not_flagged(spark):
    rows = series_frame(spark, [(1, ts(1, h), v) for h, v in enumerate([243.46, 243.47, 156.54, 156.53, 1e200])])
    stored = spark.sql(
        "select k.*, date'2025-01-01' as date, 200.00bd as avg_{0}, 21.73bd as stddev_{0} from (select 1 as {1}) k".format(TURBINES.target, TURBINES.keys[0])
    )
    flags = {r[TURBINES.target]: r["is_anomaly"] for r in stats.flag_anomalies(rows, stored).collect()}
    assert flags == {243.46: False, 243.47: True, 156.54: False, 156.53: True, 1e200: True}
