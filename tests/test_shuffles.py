"""How often large steps shuffle their rows, and what they leave on disk."""

from __future__ import annotations

import pytest

from anemo import jobs
from anemo.llm import near_duplicates
from anemo.operators.grid import gridded_chunks
from anemo.operators.impute import interpolate
from anemo.sources.tables import STORED_READINGS_SCHEMA

from tests.helpers import raw_frame, ts


@pytest.fixture
def fixed_plans(spark):
    """Plans that show which shuffles are done once for several uses."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def deals_by_chunk(df, capsys) -> int:
    """Shuffles of whole rows by series and time chunk in the plan of a frame."""
    capsys.readouterr()
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    return sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in lines)


def test_the_fill_shuffles_its_grid_once(spark, fixed_plans, capsys):
    rows = raw_frame(spark, [(ts(1, h), 1, 5.0, 90.0, float(h)) for h in (0, 1, 5)]).drop("source_file")
    assert deals_by_chunk(interpolate(gridded_chunks(rows)), capsys) == 1


def test_cross_batch_fill_builds_its_grid_once(spark, fixed_plans, capsys, tmp_path):
    raw_frame(spark, [(ts(2, h), 1, 5.0, 90.0, float(h)) for h in (0, 1, 5)]).write.parquet(f"{tmp_path}/raw_readings.parquet")
    spark.createDataFrame([(1, ts(1, 23), None, None, None, False)], STORED_READINGS_SCHEMA).write.parquet(f"{tmp_path}/stored_readings.parquet")
    # Once for the grid; then, with the stored readings that anchor it, for rows and summaries.
    assert deals_by_chunk(jobs.cross_batch_fill(spark, str(tmp_path)), capsys) == 3


def test_near_duplicates_free_the_texts_that_they_shuffle(spark, monkeypatch):
    freed, saved = {}, near_duplicates.saved

    def noted(df, name, free_shuffles=False):
        freed[name] = freed.get(name, True) and free_shuffles
        return saved(df, name, free_shuffles)

    monkeypatch.setattr(near_duplicates, "saved", noted)
    near_duplicates.near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f g")], "doc_id long, text string")).collect()
    assert all(freed[step] for step in ("buckets", "candidates", "links", "differences"))
