"""Removal of long passages that occur more than once in a corpus.

A window of ``length`` bytes is repeated when the same bytes start anywhere else. Windows
are not compared one by one. Every window holds an anchor, the smallest of the hashes of
its half-length pieces; equal windows have equal anchors, and a text has few of them. An
anchor with its surroundings stands for all windows around it:

* surroundings that occur again as a whole make all those windows repeated;
* an anchor that occurs nowhere else makes none of them repeated;
* the rest, mostly where a repeated passage begins or ends, is split into ranges of
  windows, which are settled in the same way, then into shorter ones, and at last into
  single windows.

Each step counts hashes, combined before the shuffle, so a passage that a large part of
all documents share costs no more than others and never meets in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.text import whole
from anemo.session import saved

#: Bytes that are searched for anchors together.
TOGETHER_BYTES = 2 << 20
#: Windows in a range of each later step; each number divides the one before.
RANGES = (25, 5, 1)
_BASE = 0x9E3779B97F4A7C15
_M1 = np.uint64(0xFF51AFD7ED558CCD)


class _Hashes:
    """Hashes of all substrings of a byte string, from sums of scaled byte values."""

    def __init__(self, longest: int):
        self.values = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
        self._grow(longest)

    def _grow(self, n: int) -> None:
        self.up = np.cumprod(np.full(n, _BASE, np.uint64), dtype=np.uint64)
        self.down = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)

    def read(self, data: np.ndarray) -> None:
        if len(data) >= len(self.up):
            self._grow(2 * len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.up[: len(data)], dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * _M1
        return x ^ (x >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _anchors(length: int):
    piece = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes(TOGETHER_BYTES)

        def find(group: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            data = np.frombuffer(b"".join(group), np.uint8)
            bounds = np.cumsum([0] + [len(g) for g in group])
            chosen = np.empty(0, np.int64)
            hashes.read(data)
            if len(data) >= length:
                at = np.arange(len(data) - piece + 1)
                keys = hashes.of(at, at + piece)
                bits = np.uint64(max(24, int(len(data)).bit_length()))
                packed = (keys >> bits << bits) | at.astype(np.uint64)
                least = _least(packed, length - piece + 1)
                inside = np.zeros(len(data) + 1, np.int32)
                for low, high in zip(bounds[:-1], bounds[1:]):
                    if high - low >= length:
                        inside[low] += 1
                        inside[high - length + 1] -= 1
                valid = np.cumsum(inside[: len(least)]) > 0
                own = least[valid] & np.uint64((1 << int(bits)) - 1)
                chosen = np.unique(own[np.concatenate(([True], own[1:] != own[:-1]))]).astype(np.int64) if len(own) else chosen
            owner = np.searchsorted(bounds, chosen, "right") - 1
            low = np.maximum(bounds[owner], chosen - (length - piece))
            high = np.minimum(bounds[owner + 1], chosen + length)
            key = hashes.of(chosen, chosen + piece)
            around = hashes.of(low, high) + ((high - low) * 4096 + chosen - low).astype(np.uint64) * np.uint64(_BASE)
            edge = np.searchsorted(owner, np.arange(len(group) + 1))
            for i in range(len(group)):
                part = slice(edge[i], edge[i + 1])
                yield (chosen[part] - bounds[i]).astype(np.int32), key[part].view(np.int64), around[part].view(np.int64)

        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            found, first = [], 0
            while first < len(texts):
                last, total = first, 0
                while last < len(texts) and (last == first or total + len(texts[last]) <= TOGETHER_BYTES):
                    total += len(texts[last])
                    last += 1
                found += find(texts[first:last])
                first = last
            offsets = pa.array(np.cumsum([0] + [len(f[0]) for f in found]).astype(np.int32))
            columns = [pa.ListArray.from_arrays(offsets, np.concatenate([f[k] for f in found])) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copy"), *columns], ["id", "copy", "at", "key", "around"])

    return run


def _settle(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ranges by whether their whole string occurs again: those that are covered by
    that, and those that stay open because others share only their core. ``times`` is how
    many places a range stands for; one above 1 is covered already. Of equal open ranges
    one goes on for all."""
    classes = items.groupBy("core", "whole").agg(F.sum("times").alias("of_whole"), *[F.min(c).alias(c) for c in ("context_no", "low", "high")])
    cores = classes.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    again = classes.filter("of_whole > 1").select("core", "whole")
    covered = items.filter("times = 1").join(again, ["core", "whole"], "left_semi").select("context_no", "low", "high")
    return covered, classes.join(cores, "core", "left_semi").select("context_no", "low", "high", F.col("of_whole").alias("times"))


def _ranges(width: int, length: int) -> Column:
    """The windows of ``context`` from ``low`` to ``high``, counted from the anchor, in
    ranges of ``width``, so that equal windows fall into equal ranges. ``core`` hashes what
    all windows of a range share, ``whole`` what they cover; a range at the end of a text
    may have fewer."""
    left, starts = F.col("left"), F.octet_length("context") - length + 1

    def one(grid: Column) -> Column:
        low, high = F.greatest(grid + left, F.lit(0)), F.least(grid + left + width, starts) - 1
        part = lambda begin, end: F.xxhash64(F.substring("context", begin + 1, end - begin))
        core = F.xxhash64(part(grid + left + width - 1, grid + left + length), grid)
        whole_range = F.xxhash64(part(low, high + length), low - left, high - left)
        return F.struct((low - left).cast("int").alias("low"), (high - left).cast("int").alias("high"), core.alias("core"), whole_range.alias("whole"))

    first = (F.floor(F.col("low") / width) * width).cast("int")
    return F.filter(F.transform(F.sequence(first, F.col("high"), F.lit(width)), one), lambda r: r["low"] <= r["high"])


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """(id, copy, spans) of every row of (id, copy, text) with repeated windows; a span is
    a stretch of bytes from ``begin`` to ``end`` that repeated windows cover."""
    found = rows.mapInArrow(_anchors(length), "id bigint, copy bigint, at array<int>, key array<bigint>, around array<bigint>")
    anchors = saved(found.withColumn("row", F.monotonically_increasing_id()), "anchors", True)
    names = anchors.select("row", "id", "copy")
    each = anchors.select("row", F.explode(F.arrays_zip("at", "key", "around")).alias("a")).select("row", "a.at", "a.key", "a.around")
    classes = each.groupBy("key", "around").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "at")).alias("first"))
    kinds = classes.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.sum("times").alias("all"))
    known = saved(classes.join(kinds.filter("all > 1"), "key"), "anchor-classes", True)

    reach = length - length // 2
    again = each.join(known.filter("times > 1").select("key", "around"), ["key", "around"])
    spans = again.select("row", F.greatest(F.col("at") - reach, F.lit(0)).alias("begin"), (F.col("at") + length).alias("end"))

    # The surroundings of one anchor of each kind, where several kinds share an anchor.
    wanted = known.filter("kinds > 1").select("first.row", "first.at", "times")
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("at", "times")).alias("anchors")).join(names, "row")
    data = F.encode("text", "UTF-8")
    open_rows = rows.join(wanted, ["id", "copy"]).select("row", data.alias("data"), F.explode("anchors").alias("a"))
    left = F.least(F.col("a.at"), F.lit(reach))
    around = F.substring("data", F.col("a.at") - left + 1, left + length)
    contexts = open_rows.select("row", "a.at", "a.times", left.alias("left"), around.alias("context")).filter(F.octet_length("context") >= length)
    contexts = saved(contexts.withColumn("context_no", F.monotonically_increasing_id()), "contexts", True)

    # Only hashes of the ranges are kept and shuffled, not the bytes that they overlap in.
    last = F.least(F.lit(0), F.octet_length("context") - length - F.col("left"))
    undecided = contexts.withColumn("low", -F.col("left")).withColumn("high", last)
    for step, width in enumerate(RANGES):
        if step:
            undecided = undecided.join(contexts.select("context_no", "left", "context"), "context_no")
        ranges = undecided.select("context_no", "times", F.explode(_ranges(width, length)).alias("r")).select("context_no", "times", "r.*")
        covered, undecided = _settle(saved(ranges, f"ranges-of-{width}", True))
        places = covered.join(contexts.select("context_no", "row", "at"), "context_no")
        spans = spans.unionByName(places.select("row", (F.col("at") + F.col("low")).alias("begin"), (F.col("at") + F.col("high") + length).alias("end")))
    spans = spans.join(names, "row").groupBy("id", "copy").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return saved(spans, "spans", True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, at, runs, removed = text.encode("utf-8", "replace"), [], 0, 0, 0
            last = -1
            for begin, end in sorted((s["begin"], min(s["end"], len(data))) for s in spans or []):
                runs += begin > last
                if begin > at:
                    kept.append(data[at:begin])
                removed += max(0, end - max(at, begin))
                at, last = max(at, end), max(last, end)
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((len(data), removed, runs, rest, hashlib.sha256(rest).hexdigest()))
        columns = list(zip(*out)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        names = ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]], ["id", *names])


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a repeated window of ``length`` bytes covers.

    Windows repeat within a text or across texts, may overlap, and are judged on the texts
    as given. Returns one row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches), ``kept`` (the bytes that stay, which may cut
    through a character) and ``kept_sha256``. Null texts are empty. Every row is a text of
    its own, so repeated rows repeat each other.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1 << 62)).alias("id"), F.xxhash64(text_col).alias("copy"), whole(text_col).alias("text"))
    cut = rows.join(repeated_spans(rows, length), ["id", "copy"], "left").select("id", "text", "spans")
    schema = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    return cut.mapInArrow(_cut, schema).withColumn("id", F.nullif("id", F.lit(-1 << 62))).withColumnRenamed("id", id_col)
