"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. One permutation scatters the shingles over a
large circle; a second one assigns the ranks. Coordinate k of the signature is the
smallest rank after the ranks have been shifted by k places, so two permutations give all
coordinates, and the ranks that a shingle contributes lie side by side in memory.

Equal sets are one class from the start. Classes whose signatures agree in a band of
coordinates meet in a bucket. There everyone is compared with the bucket's smallest id
first; what this links needs no further comparison. Where a bucket still holds several
components, its members are described by what sets them apart from the most linked text
around. Two of them can only be similar if they share enough of these differences, so
members meet only in a difference that they share, early in the order of both. Where they
meet, the parity of their sets in a few hundred cells bounds how far apart they are from
below and rules out nearly all that are not similar, without losing one that is. Every link
is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.components import components
from anemo.llm.text import whole
from anemo.session import saved

#: Bands, and signature coordinates in each. At a similarity of 0.8 a pair shares no band
#: once in 20,000 times, at 0.85 once in a million.
BANDS, ROWS = 25, 5
#: Places on the circle of shingles.
CIRCLE = 1 << 22
#: Bytes that are shingled together.
TOGETHER_BYTES = 1 << 20
#: 64-bit words in the parity sketch of a set.
PARITY_WORDS = 8
DIFFERENCES = "a bigint, b bigint, size bigint, apart bigint, linked boolean, parts array<bigint>, parity array<bigint>"
_ODD, _MIX = 0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str], k: int) -> Iterator[np.ndarray]:
    """The set of each text's ``k``-word shingles, as sorted 64-bit hashes. Words are runs
    without white space, A-Z lower-cased. A text of fewer words is one shingle, one
    without words the empty set."""
    data = [t.encode("utf-8", "replace") for t in texts]
    first = 0
    while first < len(data):
        last, total = first, 0
        while last < len(data) and (last == first or total + len(data[last]) <= TOGETHER_BYTES):
            total += len(data[last])
            last += 1
        yield from _shingled(data[first:last], k)
        first = last


def _shingled(data: list[bytes], k: int) -> Iterator[np.ndarray]:
    chars = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    lower = chars + 32 * ((chars >= 65) & (chars <= 90)).astype(np.uint8)
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's hash: its characters mixed with their distance from the word's start.
    length = ends - starts
    owner = np.repeat(np.arange(len(starts)), length)
    at = np.flatnonzero(~space)
    value = _mix((lower[at].astype(np.uint64) << np.uint64(32)) + (at - starts[owner]).astype(np.uint64) * np.uint64(_ODD) + np.uint64(1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
    edge = np.concatenate(([0], np.cumsum(length)))
    words = _mix(sums[edge[1:]] - sums[edge[:-1]] + length.astype(np.uint64))

    bounds = np.cumsum([1] + [len(d) + 1 for d in data])
    first_word = np.searchsorted(starts, bounds)
    for i in range(len(data)):
        own = words[first_word[i] : first_word[i + 1]]
        n = max(1, len(own) - k + 1) if len(own) else 0
        mixed = np.full(n, len(own) if len(own) < k else k, np.uint64)
        for j in range(min(k, len(own))):
            mixed = _mix(mixed * np.uint64(_ODD) + own[j : j + n])
        yield np.unique(mixed)


def ranks() -> np.ndarray:
    """The second permutation, followed by its beginning so that shifts wrap around."""
    order = np.random.default_rng(20).permutation(CIRCLE).astype(np.int32)
    return np.concatenate((order, order[: BANDS * ROWS]))


def signature(shingles: np.ndarray, circle: np.ndarray) -> np.ndarray:
    """Smallest rank of the set under each shift of the ranks."""
    places = (shingles >> np.uint64(42)).astype(np.int64)
    shifted = np.lib.stride_tricks.sliding_window_view(circle, BANDS * ROWS)
    low = shifted[places[:4096]].min(axis=0)
    for at in range(4096, len(places), 4096):
        np.minimum(low, shifted[places[at : at + 4096]].min(axis=0), out=low)
    return low


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 64 * PARITY_WORDS cells holds an odd number of the set's shingles.
    Shingles that two sets share cancel out, so the sketches differ in no more cells than
    there are shingles that only one of the sets has."""
    cells = (shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64)
    odd = (np.bincount(cells, minlength=64 * PARITY_WORDS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        circle = ranks()
        weights = np.random.default_rng(21).integers(1, 1 << 63, ROWS).astype(np.uint64) | np.uint64(1)
        salt = np.arange(BANDS, dtype=np.uint64) * np.uint64(_ODD)
        for batch in batches:
            sizes, low, high, bands = [], [], [], []
            for s in shingle_sets(batch.column("text").to_pylist(), k):
                sizes.append(len(s))
                low.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                high.append(int(_mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                if len(s):
                    coordinates = signature(s, circle).reshape(BANDS, ROWS).astype(np.uint64)
                    bands.append(_mix((_mix(coordinates + np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64) + salt).view(np.int64))
                else:
                    bands.append(np.empty(0, np.int64))
            offsets = np.cumsum([0] + [len(b) for b in bands]).astype(np.int32)
            flat = pa.array(np.concatenate(bands) if bands else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                ["id", "n_shingles", "set_low", "set_high", "bands"],
            )

    return run


def _confirm(k: int, percent: int):
    """Keep the pairs whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            distinct = list(dict.fromkeys(one + other))
            sets = dict(zip(distinct, shingle_sets(distinct, k)))
            keep = []
            for x, y in zip(one, other):
                a, b = sets[x], sets[y]
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    keep.append(False)
                    continue
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _differences(k: int, percent: int):
    """Describe each text a by the shingles that only one of a and b has: those of a
    first, then those of b, both in order of their hashes. Only as many are returned as
    can hold the first one that a shares with a similar text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            distinct = list(dict.fromkeys(one + other))
            sets = dict(zip(distinct, shingle_sets(distinct, k)))
            sketches = {text: parity(s) for text, s in sets.items()}
            sizes, apart, linked, parts = [], [], [], []
            for x, y in zip(one, other):
                a, b = sets[x], sets[y]
                both = np.concatenate((np.setdiff1d(a, b, assume_unique=True), np.setdiff1d(b, a, assume_unique=True)))
                sizes.append(len(a))
                apart.append(len(both))
                linked.append((100 + percent) * len(both) <= (100 - percent) * (len(a) + len(b)))
                parts.append(both[: len(a) * (100 - percent) // percent + 1].view(np.int64))
            offsets = pa.array(np.cumsum([0] + [len(p) for p in parts]).astype(np.int32))
            flat = pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(apart, pa.int64()), pa.array(linked, pa.bool_()), pa.ListArray.from_arrays(offsets, flat)]
            columns.append(pa.array([sketches[x] for x in one], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], ["a", "b", "size", "apart", "linked", "parts", "parity"])

    return run


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    text = lambda side: texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")


def _hubs(links: DataFrame) -> DataFrame:
    """(id, hub) for every linked id: the id with most links among itself and those that
    it is linked to, with their number."""
    hubs = links.groupBy("b").agg(F.count(F.lit(1)).alias("links"))
    near = links.join(hubs, "b").select(F.col("a").alias("id"), "links", "b")
    return near.unionByName(hubs.select(F.col("b").alias("id"), "links", "b")).groupBy("id").agg(F.max(F.struct("links", "b")).alias("hub"))


def _across(seen: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar, among the ids a whose
    differences from the same b are given.

    With d(x, y) the number of shingles that only one of x and y has, x and y are similar
    if d(x, y) is at most (100 - percent) / (100 + percent) of their sizes' sum. Seen from
    a common b, d(x, y) is d(x, b) + d(y, b) less twice the differences that x and y
    share, which says how many they must share. That is at least one unless both are
    similar to b, and the first one shared has as many behind it in both lists. Their
    parity sketches differ in at most d(x, y) cells.
    """
    seen = seen.join(grouped.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    cells = [f"cells{i}" for i in range(PARITY_WORDS)]
    known = ["a", "size", "apart", "linked", "component", *cells]
    seen = seen.select("*", *[F.col("parity")[i].alias(c) for i, c in enumerate(cells)])
    each = seen.select("b", *known, F.posexplode("parts").alias("at", "part"))
    side = lambda s: each.select("b", "part", *[F.col(c).alias(f"{c}_{s}") for c in (*known, "at")])
    shared = (100 + percent) * (F.col("apart_x") + F.col("apart_y")) - (100 - percent) * (F.col("size_x") + F.col("size_y"))
    reach = lambda s: 2 * (100 + percent) * (F.col(f"apart_{s}") - F.col(f"at_{s}")) >= shared
    differ = sum(F.bit_count(F.col(f"{c}_x").bitwiseXOR(F.col(f"{c}_y"))) for c in cells)
    close = (100 + percent) * differ <= (100 - percent) * (F.col("size_x") + F.col("size_y"))
    once = F.col("linked_y") | (F.col("a_x") > F.col("a_y"))
    y = side("y").withColumnsRenamed({"b": "b_y", "part": "part_y"})
    met = (F.col("b") == F.col("b_y")) & (F.col("part") == F.col("part_y")) & (F.col("component_x") != F.col("component_y"))
    pairs = side("x").filter("not linked_x").join(y, met & once & reach("x") & reach("y") & close)
    return pairs.select(F.greatest("a_x", "a_y").alias("a"), F.least("a_x", "a_y").alias("b")).distinct()


def _links(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids that are near duplicates by their full sets."""
    return _with_texts(pairs, texts).mapInArrow(_confirm(k, percent), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of ``percent`` or more
    between their sets of ``words``-word shingles.

    Returns for every row ``id_col``, ``n_shingles``, ``component_id`` (the smallest id
    that links reach, the own one included) and ``kept`` (whether that is the own id).
    Null texts and texts without words are linked with nothing. Rows that share an id
    count as one document; a row without id belongs to the group of its copies.

    Each step is written, and its shuffled texts are removed at its end.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), whole(text_col).alias("text"))
    signed = saved(rows.mapInArrow(_signatures(words), "id bigint, n_shingles bigint, set_low bigint, set_high bigint, bands array<bigint>"), "signatures")
    content = ["n_shingles", "set_low", "set_high"]
    classes = saved(
        signed.filter("n_shingles > 0 and id is not null").groupBy(*content).agg(F.min("id").alias("class")), "classes", True
    )
    first = signed.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    buckets = first.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    members = saved(buckets.join(shared.select("bucket", "first"), "bucket"), "buckets", True)

    texts = saved(rows.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "candidates", True)
    star = members.filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = saved(_links(star, texts, words, percent), "links", True)
    grouped = components(links)

    # Buckets that still hold several components: compare across them.
    named = members.join(grouped.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", "first", F.coalesce("component", "id").alias("component")
    )
    open_buckets = named.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("bucket")
    still_open = named.join(open_buckets, "bucket").join(_hubs(links), "id", "left").withColumn("hub", F.coalesce("hub", F.struct(F.lit(0).cast("bigint").alias("links"), F.col("first").alias("b"))))
    centres = still_open.groupBy("bucket").agg(F.max("hub").alias("hub")).select("bucket", F.col("hub.b").alias("b"))
    stars = still_open.select("bucket", F.col("id").alias("a")).join(centres, "bucket").filter("a != b").select("a", "b").distinct()
    seen = saved(_with_texts(stars, texts).mapInArrow(_differences(words, percent), DIFFERENCES), "differences", True)
    more = saved(_links(_across(seen, grouped, percent), texts, words, percent).unionByName(seen.filter("linked").select("a", "b")), "links", True)
    if not more.isEmpty():
        grouped = components(links.unionByName(more))

    by_class = classes.join(grouped.withColumnRenamed("node", "class"), "class", "left").select(
        *content, F.coalesce("component", "class").alias("component_id")
    )
    out = signed.join(by_class, content, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
