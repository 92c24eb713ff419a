"""CSV tables with each reader switch, and replaceable stores."""

import math

import pytest

from anemo.session import work_dir
from anemo.sources import csv_tables
from anemo.sources.tables import RAW_READINGS_SCHEMA
from pyspark.sql import types as T

SCHEMA = T.StructType(RAW_READINGS_SCHEMA.fields[:5])
LINES = ["2025-01-01 00:00:00.123456,7,1.5,,NaN", ",,,,", "2025-01-01 01:00:00,8,2,,3", "2025-01-01 01:00:00,8,2,,3"]


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up files: two without and two with a header line."""
    root = work_dir(spark, "csv-tables")
    for name, head in (("plain", []), ("named", ["time,id,speed,direction,power"])):
        for part, lines in enumerate((LINES[:2], LINES[2:])):
            spark.createDataFrame([(x,) for x in head + lines], "value string").coalesce(1).write.text(f"{root}/{name}/{part}")
    return root


@pytest.mark.parametrize("name, header", [("plain", False), ("named", True)])
@pytest.mark.parametrize("infer", [True, False])
def test_switches_work_alone(spark, folder, name, header, infer):
    table = csv_tables.read_csv_table(spark, f"{folder}/{name}", header, infer)
    assert table.columns[0] == ("time" if header else "_c0")
    kinds = [r["type"] for r in csv_tables.column_types(table).collect()]
    assert kinds == (["timestamp", "int", "double", "string", "double"] if infer else ["string"] * 5)
    rows = sorted(csv_tables.conformed(table, SCHEMA).collect(), key=lambda r: (r[1] or 0))
    assert len(rows) == 4 and tuple(rows[0]) == (None,) * 5 and rows[2] == rows[3]
    assert rows[1]["timestamp"].microsecond == 123456 and math.isnan(rows[1]["power_output"]) and rows[1]["wind_direction"] is None


def test_columns_must_fit(spark, folder):
    with pytest.raises(ValueError):
        csv_tables.conformed(csv_tables.read_csv_table(spark, f"{folder}/plain", False), RAW_READINGS_SCHEMA)
