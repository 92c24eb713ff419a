"""Exact quantiles in many groups and anomaly episodes, against plain versions."""

import collections
import datetime as dt
import math
import random

from pyspark.sql import functions as F

from anemo.operators import outliers
from anemo.operators.episodes import episodes
from anemo.operators.quantiles import quantiles_by
from anemo.spec import TURBINES
from tests.helpers import ts


def plain_quantile(values, q):
    return sorted(values)[max(math.ceil(q * len(values)) - 1, 0)]


def test_quantiles_of_uneven_groups(spark):
    draw = random.Random(3)
    rows = [(None if g == 4 else g, "ab"[g % 2], draw.choice([1.5, 2.5, draw.random()])) for g in [0] * 900 + [1] * 5 + [2, 3, 4, 4] + [5] * 40]
    rows += [(0, "a", None), (9, "b", None)]
    groups = collections.defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[a, b].append(v)
    df = spark.createDataFrame(rows, "a int, b string, v double").repartition(5)
    got = quantiles_by(df, ["a", "b"], "v", {"low": 0.25, "mid": 0.5, "top": 1.0}).collect()
    want = {k: (len(v), *[plain_quantile(v, q) for q in (0.25, 0.5, 1.0)]) for k, v in groups.items()}
    assert {(r["a"], r["b"]): (r["n"], r["low"], r["mid"], r["top"]) for r in got} == want
    assert len(got) == len(want) and quantiles_by(df.limit(0), ["a"], "v", {"mid": 0.5}).isEmpty()


def test_a_hundred_thousand_groups(spark):
    rows = spark.range(300_000).select((F.col("id") % 100_000).alias("g"), (F.col("id") / 7).alias("v"))
    got = quantiles_by(rows, ["g"], "v", {"mid": 0.5})
    assert got.filter((F.col("n") == 3) & (F.col("mid") == (F.col("g") + 100_000) / 7)).count() == 100_000


def test_few_and_many_values_give_the_same_quartiles(spark, monkeypatch):
    rows = spark.range(2_000).select(*[(F.col("id") * k % 997).cast("double").alias(m) for k, m in enumerate(TURBINES.measures)])
    few = outliers.quartiles_exact(rows).collect()
    monkeypatch.setattr(outliers, "FEW_VALUES", 10)
    assert outliers.quartiles_exact(rows).collect() == few


def test_episodes_cross_days_and_chunks(spark):
    start, hour = ts(30, 0), dt.timedelta(hours=1)
    flagged = {1: {*range(5, 40), *range(50, 53), 60}, 2: {0}, 3: set(range(0, 200)), 4: {*range(0, 90, 2)}}
    rows = [(k, start + h * hour, float(h) if h % 3 else None) for k, hours in flagged.items() for h in hours]
    # Half past: a chain of its own between the readings on the hour.
    rows += [(3, start + (h + 0.5) * hour, 1.0) for h in (4, 5)]
    want = set()
    for k, hours in flagged.items():
        for h in hours:
            if h - 1 not in hours:
                end = next(e for e in range(h, 999) if e + 1 not in hours)
                values = [float(x) for x in range(h, end + 1) if x % 3]
                want.add((k, start + h * hour, start + end * hour, end - h + 1, min(values, default=None), max(values, default=None)))
    want.add((3, start + 4.5 * hour, start + 5.5 * hour, 2, 1.0, 1.0))
    df = spark.createDataFrame(rows, "turbine_id long, timestamp timestamp, power_output double")
    for chunk in (3, 24, 24 * 28):
        got = episodes(df, TURBINES.with_(chunk_hours=chunk)).collect()
        assert len(got) == len(want)
        assert {(r[0], r[1].astimezone(dt.timezone.utc), r[2].astimezone(dt.timezone.utc), *r[3:]) for r in got} == want
