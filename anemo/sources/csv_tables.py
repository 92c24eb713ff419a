"""CSV directories whose files all have the same columns in the same order.

Files may come with or without a header line, and column types may be inferred from all
lines or left as text; each switch works without the other. For deliveries whose files
differ from each other see :mod:`anemo.sources.csv_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLUMN_TYPES = "position int, column string, type string"


def read_csv_table(spark: SparkSession, root: str, header: bool = True, infer: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """All lines of all files under ``root`` as one table.

    With ``header``, the first line of every file names the columns; otherwise every line is a
    row and columns are called _c0, _c1 and so on. With ``infer``, a first pass over all lines
    finds each column's type; otherwise all are strings. An empty field is null, and ``NaN``
    stays apart from it. A line of nothing but separators is a row of nulls.
    Lines with too few or too many fields make the job fail; with ``mode="PERMISSIVE"`` they
    are filled up or cut instead."""
    options = {"header": header, "inferSchema": infer, "recursiveFileLookup": True, "mode": mode}
    return spark.read.options(**options).csv(root)


def column_types(table: DataFrame) -> DataFrame:
    """Position, name and type of each column of a table."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields, 1)]
    return table.sparkSession.createDataFrame(rows, COLUMN_TYPES)


def conformed(table: DataFrame, schema: T.StructType) -> DataFrame:
    """The table's columns, by position, under the names and types of ``schema``.

    Inferred types depend on the values that happen to occur: whole numbers may stand for
    doubles, and a column without any value reads as text. A value that does not fit its
    type makes the job fail under ANSI rules, Spark's default."""
    if len(table.columns) != len(schema.fields):
        raise ValueError(f"the files have {len(table.columns)} columns, not {len(schema.fields)}")
    names = [f"__{i}" for i in range(len(schema.fields))]
    return table.toDF(*names).select(*[F.col(n).cast(f.dataType).alias(f.name) for n, f in zip(names, schema.fields)])
