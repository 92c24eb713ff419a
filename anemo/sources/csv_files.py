"""The CSV delivery channel: a directory of reading files with headers.

Files differ in column order, header case, extra columns, byte-order marks and line
endings, so the standard CSV reader (one header for all files) cannot map them. The
directory is read as text instead and every step stays a DataFrame expression:

* line numbers: each file split is a contiguous run of ids from
  ``monotonically_increasing_id``; a small table of splits (one row per split) gives
  each split's offset within its file, so no window ever holds a whole file;
* headers: line 1 of each file, normalised (case, spaces, quotes, byte-order mark)
  and turned into column positions; joined to the data lines by file;
* fields: split on commas outside double quotes, trimmed, enclosing quotes removed;
* validation: the first failing reason per line (field count, timestamp, turbine id);
  a bad measure only becomes null.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.sources.csv_tables import column_types, read_csv_table

READING_FIELDS = ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")
MEASURE_FIELDS = ("wind_speed", "wind_direction", "power_output")

# Commas that separate fields: those followed by an even number of double quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Accepted timestamps: 'YYYY-MM-DD HH:MM:SS', optional fraction, 'T' for the space,
# optional trailing 'Z'; always UTC.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
TURBINE_ID_PATTERN = r"^\d+$"
# Decimal or exponent numbers; anything else (NaN, null, NA, -, ERR, ...) is null.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

QUARANTINE_REASONS = ("field_count", "bad_timestamp", "bad_turbine_id")
BYTE_ORDER_MARK = "\ufeff"

CSV_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("turbine_id", T.LongType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.DoubleType()),
        T.StructField("power_output", T.DoubleType()),
    ]
)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: (source_file, line_no, line).

    source_file is the path relative to ``root``; line_no is 1-based; a trailing
    carriage return is not part of the line. The numbered lines are checkpointed, so
    ids are assigned once.
    """
    root_path = re.sub(r"^file:", "", root).rstrip("/")
    text = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__id"),
        )
        .checkpoint()
    )
    splits = text.groupBy("__path", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    w = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    numbered = text.join(splits, ["__path", "__block"])
    relative = F.regexp_replace(F.col("__path"), r"^.*?\Q" + root_path + r"\E/", "")
    return numbered.select(
        relative.alias("source_file"),
        (F.col("__offset") + F.col("__id") - F.col("__first") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )


def _clean(field):
    """Trim, drop enclosing double quotes, trim again."""
    return F.trim(F.regexp_replace(F.trim(field), r'^"(.*)"$', "$1"))


def _fields(line):
    return F.split(line, FIELD_SEPARATOR, -1)


def headers(lines: DataFrame) -> DataFrame:
    """Per file: the header's field count and the 1-based position of each reading
    column (0 when absent), matched ignoring case, spaces, quotes and a byte-order mark."""
    h = lines.filter(F.col("line_no") == 1).select(
        "source_file", _fields(F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")).alias("__h")
    )
    norm = F.transform(F.col("__h"), lambda f: F.lower(_clean(F.regexp_replace(f, "^" + BYTE_ORDER_MARK, ""))))
    return h.select(
        "source_file",
        F.size("__h").alias("__width"),
        *[F.array_position(norm, name).cast("int").alias(f"__pos_{name}") for name in READING_FIELDS],
    )


def _field(name: str):
    pos = F.col(f"__pos_{name}")
    return F.when(pos > 0, _clean(F.get(F.col("__f"), pos - 1)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their typed fields and the first failing reason (null if valid).

    Blank lines, lines starting with '#' and header lines are left out.
    Columns: source_file, line_no, line, reason and the five reading columns.
    """
    data = lines.filter(
        (F.col("line_no") > 1) & (F.trim(F.col("line")) != "") & ~F.col("line").startswith("#")
    ).withColumn("__f", _fields(F.col("line")))
    data = data.join(headers(lines), "source_file", "left")

    ts_text = _field("timestamp")
    ts_ok = ts_text.rlike(TIMESTAMP_PATTERN)
    iso = F.concat(F.regexp_replace(F.regexp_replace(ts_text, "T", " "), "Z$", ""), F.lit("+00:00"))
    ts = F.when(ts_ok, F.expr("try_cast(__iso AS timestamp)"))
    id_text = _field("turbine_id")
    tid = F.when(id_text.rlike(TURBINE_ID_PATTERN), F.expr("try_cast(__id_text AS bigint)"))

    def measure(name):
        text = _field(name)
        return F.when(text.rlike(NUMBER_PATTERN), text.cast("double")).alias(name)

    parsed = data.withColumn("__iso", iso).withColumn("__id_text", id_text)
    parsed = parsed.select(
        "source_file",
        "line_no",
        "line",
        (F.size("__f") != F.col("__width")).alias("__bad_count"),
        ts.alias("timestamp"),
        tid.alias("turbine_id"),
        *[measure(m) for m in MEASURE_FIELDS],
    )
    reason = (
        F.when(F.col("__bad_count") | F.col("__bad_count").isNull(), F.lit("field_count"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(F.col("turbine_id").isNull(), F.lit("bad_turbine_id"))
    )
    return parsed.withColumn("reason", reason).drop("__bad_count")


def readings(parsed: DataFrame) -> DataFrame:
    """The valid lines as typed readings: source_file, line_no and the reading columns."""
    return parsed.filter(F.col("reason").isNull()).select(*CSV_READINGS_SCHEMA.fieldNames())


def quarantine(parsed: DataFrame) -> DataFrame:
    """The failing lines: file_name, line_no, reason and the original line."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        F.col("source_file").alias("file_name"), "line_no", "reason", "line"
    )


def read_csv_directory(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed readings of a CSV directory; failing lines go to ``quarantine_path``."""
    parsed = parse_lines(read_lines(spark, root)).checkpoint()
    if quarantine_path:
        quarantine(parsed).write.mode("append").parquet(quarantine_path)
    return readings(parsed)


def inferred_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each column's type as Spark's CSV schema inference sees the directory
    (header from the first file, one inference pass over all lines)."""
    return column_types(read_csv_table(spark, root, mode="PERMISSIVE"))
