"""Shards of near equal bytes from a k-d tree over document metadata.

The metadata space has three dimensions that follow from the text alone: its length
(logarithmic), its script (characters per byte) and a hash. Equal texts therefore share
one point and always one shard. The tree splits a cell along its widest dimension at the
weighted median, found by histograms that Spark aggregates; only the histograms (a fixed
number of bins for each cell) reach the driver.

Texts that weigh a noticeable part of a shard, with all their copies, are placed first,
the heaviest first; the tree then fills what room each shard has left.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.llm.text import whole
from anemo.session import saved

#: Length, script and hash.
DIMENSIONS = 3
#: Bytes that a document takes besides its text.
ROW_OVERHEAD = 16
#: Bins of a cell's histogram, and histogram rounds: each divides the bin width by BINS.
BINS, ROUNDS = 1024, 2
#: A text, all copies together, is placed on its own from this part of a shard's bytes on;
#: so there are at most ``n_shards / HEAVY`` such texts.
HEAVY = 0.02


def _points(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = whole(text_col)
    size = F.octet_length(text).cast("long")
    unit = F.pmod(F.xxhash64(text), F.lit(1 << 40)) / float(1 << 40)
    return docs.select(
        F.col(id_col).alias("__id"),
        (size + ROW_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("__text"),
        F.array(
            F.log2(size + 1 + unit),
            F.coalesce(F.char_length(text) / F.nullif(size, F.lit(0)), F.lit(1.0)) + unit * 1e-3,
            unit,
        ).alias("__at"),
    )


def _fill_level(loads: list[float], total: float) -> float:
    """Common level that ``total`` more bytes reach when poured over shards that already
    hold ``loads``."""
    loads = sorted(loads)
    for n in range(len(loads), 0, -1):
        level = (total + sum(loads[:n])) / n
        if level >= loads[n - 1]:
            return level
    return 0.0


def _place_heavy(weights: list[int], light: int, n_shards: int) -> tuple[list[int], list[float]]:
    """Shard of each heavy text (the weights come heaviest first), and the room that each
    shard has left for the light rest."""
    loads, places = [0.0] * n_shards, []
    for w in weights:
        at = min(range(n_shards), key=loads.__getitem__)
        places.append(at)
        loads[at] += w
    level = _fill_level(loads, light)
    return places, [max(0.0, level - x) for x in loads]


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from a literal, which needs no Python on the executors."""
    names = [field.split()[0] for field in schema.split(", ")]
    data = json.dumps([dict(zip(names, row)) for row in rows])
    fields = ", ".join(f"{n}: {field.split()[1]}" for n, field in zip(names, schema.split(", ")))
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(data), f"array<struct<{fields}>>")))


def _with(points: DataFrame, cells: list[dict], *fields: str) -> DataFrame:
    """Rows of the given cells, with the named numbers of their cell; at most one cell for
    each shard, so the join's small side is bounded."""
    rows = [(c["id"], *[float(c[f]) for f in fields]) for c in cells]
    table = _table(points.sparkSession, rows, "__cell int, " + ", ".join(f"__{f} double" for f in fields))
    return points.join(F.broadcast(table), "__cell", "left")


def _along(field: str = "__dim") -> Column:
    """A row's coordinate along its cell's dimension."""
    return F.get("__at", F.col(field).cast("int"))


def _set_cuts(points: DataFrame, cells: list[dict]) -> None:
    """Set each cell's ``cut``: the coordinate with the wanted share of bytes below."""
    for cell in cells:
        cell |= {"lo": cell["min"], "hi": cell["max"], "below": 0.0, "cut": cell["max"]}
    for _ in range(ROUNDS):
        for cell in cells:
            cell["width"] = max((cell["hi"] - cell["lo"]) / BINS, 1e-300)
        inside = _with(points, cells, "dim", "lo", "hi", "width").filter(_along().between(F.col("__lo"), F.col("__hi")))
        bin_no = F.least(F.floor((_along() - F.col("__lo")) / F.col("__width")), F.lit(BINS - 1)).cast("int")
        bins: dict[int, dict[int, int]] = {}
        for r in inside.groupBy("__cell", bin_no.alias("bin")).agg(F.sum("size").alias("w")).collect():
            bins.setdefault(r["__cell"], {})[r["bin"]] = r["w"]
        for cell in cells:
            below = cell["below"]
            for b, w in sorted(bins.get(cell["id"], {}).items()):
                if below + w >= cell["want"]:
                    above_is_nearer = below + w - cell["want"] < cell["want"] - below
                    start = cell["lo"] + b * cell["width"]
                    cell |= {"cut": start + above_is_nearer * cell["width"], "below": below, "lo": start, "hi": start + cell["width"]}
                    break
                below += w


def _grow(points: DataFrame, room: list[float]) -> DataFrame:
    """Add ``shard``: the leaf of a k-d tree whose leaves take bytes in proportion to
    ``room``. Shards without room get no leaf."""
    cells = [{"id": 0, "leaves": [k for k, r in enumerate(room) if r > 0] or [0]}]
    points, spread, next_id = points.withColumn("__cell", F.lit(0)), None, 1
    extent = [f(F.get("__at", F.lit(d))).alias(f"{name}{d}") for d in range(DIMENSIONS) for name, f in (("min", F.min), ("max", F.max))]
    while any(len(c["leaves"]) > 1 for c in cells):
        found = {r["__cell"]: r for r in points.groupBy("__cell").agg(F.sum("size").alias("w"), *extent).collect()}
        for cell in cells:
            if cell["id"] not in found:  # no rows: any leaf will do
                cell["leaves"] = cell["leaves"][:1]
        split = [c for c in cells if len(c["leaves"]) > 1]
        for cell in split:
            r = found[cell["id"]]
            width = [r[f"max{d}"] - r[f"min{d}"] for d in range(DIMENSIONS)]
            spread = spread or [w or 1.0 for w in width]
            dim = max(range(DIMENSIONS), key=lambda d: width[d] / spread[d])
            half = (len(cell["leaves"]) + 1) // 2
            share = sum(room[k] for k in cell["leaves"][:half]) / sum(room[k] for k in cell["leaves"])
            cell |= {"dim": dim, "min": r[f"min{dim}"], "max": r[f"max{dim}"], "want": r["w"] * share, "next": next_id, "half": half}
            next_id += 2
        if split:
            _set_cuts(points, split)
            child = F.col("__next") + F.when(_along() < F.col("__cut"), 0).otherwise(1)
            points = _with(points, split, "dim", "cut", "next").withColumn("__cell", F.coalesce(child, "__cell").cast("int"))
            points = points.drop("__dim", "__cut", "__next")
            cells = [c for c in cells if len(c["leaves"]) == 1]
            for c in split:
                cells += [{"id": c["next"], "leaves": c["leaves"][: c["half"]]}, {"id": c["next"] + 1, "leaves": c["leaves"][c["half"] :]}]
    for cell in cells:
        cell["leaf"] = cell["leaves"][0]
    return _with(points, cells, "leaf").withColumn("shard", F.col("__leaf").cast("int")).drop("__leaf", "__cell")


def assign_shards(
    docs: DataFrame, n_shards: int = 40, rows_per_task: int = 100_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The shard and the place in it of every document.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus a fixed overhead; null
    counts as empty), ``text_crc32``, ``shard`` from 0 to ``n_shards - 1`` and ``slot``,
    which runs from 0 without gaps in each shard. Shards hold near equal bytes. Equal
    texts share a shard, so one text whose copies outweigh a shard makes that shard
    larger. Repeated rows keep their own slots; a shard may stay empty when there are
    fewer different texts than shards.
    """
    points = saved(_points(docs, id_col, text_col), "shard-points")
    totals = points.agg(F.sum("size"), F.count(F.lit(1))).first()
    total, rows = totals[0] or 0, totals[1]
    by_text = points.groupBy("__text", "text_crc32").agg(F.sum("size").alias("w"))
    heavy = by_text.filter(F.col("w") >= HEAVY * total / n_shards).collect()
    heavy.sort(key=lambda r: (-r["w"], r["__text"], r["text_crc32"]))
    places, room = _place_heavy([r["w"] for r in heavy], total - sum(r["w"] for r in heavy), n_shards)
    placed = _table(
        docs.sparkSession, [(r["__text"], r["text_crc32"], k) for r, k in zip(heavy, places)], "__text bigint, text_crc32 bigint, __placed int"
    )
    points = points.join(F.broadcast(placed), ["__text", "text_crc32"], "left")
    light = _grow(points.filter("__placed is null"), room)
    parted = light.unionByName(points.filter("__placed is not null").withColumn("shard", F.col("__placed"))).select(
        "__id", "size", "text_crc32", "__text", "shard"
    )
    return _with_slots(parted, -(-rows // (n_shards * rows_per_task)) or 1).withColumnRenamed("__id", id_col)


def _with_slots(parted: DataFrame, groups: int) -> DataFrame:
    """Number each shard's rows without holding a shard in one task: rows are numbered in
    ``groups`` parts of the shard, and each part starts where the parts before it end."""
    parted = parted.withColumn("__part", F.pmod(F.xxhash64("__id", "__text"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy("shard", "__part").count().select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy("shard", "__part").orderBy("__id", "__text")
    numbered = parted.withColumn("__row", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "__part"]).select(
        "__id", "size", "text_crc32", "shard", (F.col("__start") + F.col("__row")).cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs``, whose ids must be unique, as a folder table split by shard."""
    places = assign_shards(docs, n_shards, id_col=id_col, text_col=text_col).select(id_col, "shard")
    docs.drop("shard").join(places, id_col).write.partitionBy("shard").parquet(path)
