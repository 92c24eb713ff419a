"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns, named by a hash of that sequence. Totals of
whole subtrees are rolled up in bands of depths. Within a band every node adds its value to
its ancestors there, at most ``band`` of them. The nodes at the borders of bands then form
a trie of their own, a ``band``-th as deep, whose totals are found in the same way; each
completed border total is at last added to the ancestors between it and the border above.
So no node is copied more than ``band`` times for each border above it, and the number of
rounds grows with the logarithm of the depth.

All sums are combined before they are shuffled, so an opening that most conversations
share costs one row for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.ordering import numbered
from anemo.llm.text import whole
from anemo.session import saved

#: Turns of a conversation that one window takes.
STRETCH = 4096
#: Conversation ids that are hashed as one piece.
PIECE = 256
VALUES = ("n_leaves", "saved_tokens")


def placed_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns numbered from 1 within their conversation.

    They stand by ``turn``, null first, and equal ones by role and text. Null roles and texts
    become empty. Turns without a conv_id belong to no conversation and are left out."""
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", whole("role").alias("role"), whole("text").alias("text"))
    rows = numbered(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "__at")
    starts = rows.groupBy("conv_id").agg(F.min("__at").alias("__start"))
    return rows.join(starts, "conv_id").select("conv_id", (F.col("__at") - F.col("__start") + 1).alias("place"), "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = 8) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text, ordered as in :func:`placed_turns`;
    ``conversations`` may name further ones (conv_id) that have no turn. Columns:

    conv_id, depth    -- smallest conversation that starts so; number of turns
    parent_conv_id    -- conv_id of the sequence without its last turn; null at the root
    n_convs           -- conversations that start so
    n_children        -- sequences one turn longer
    n_leaves          -- sequences in the subtree that none continues
    saved_tokens      -- bytes of text that need not be processed again when conversations
                         share their openings, summed over the subtree
    ends_sha256       -- digest of the ids of the conversations that end here, ascending
                         and joined by commas

    Without any conversation there is no row."""
    steps = saved(_steps(placed_turns(turns)), "steps")
    ids = turns.filter(F.col("conv_id").isNotNull()).select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter(F.col("conv_id").isNotNull()).select("conv_id"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("key")).unionByName(steps.select("conv_id", "depth", "key"))
    ends = saved(ends.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last")).select("conv_id", "last.*"), "ends")

    nodes = steps.groupBy("key", "parent", "depth", "cost").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    top = top.select(root.alias("key"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("cost"), "*")
    nodes = saved(nodes.unionByName(top), "nodes")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, "key", "left").na.fill(0, ["n_children"]), "nodes")

    own = nodes.select("key", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("cost")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(steps.select("conv_id", "depth", "key", "parent"), own, deepest, band)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(totals, "key")
        .join(_id_digests(ends), "key", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *VALUES, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def _steps(placed: DataFrame) -> DataFrame:
    """Each turn with the keys of the sequences that end with it (``key``) and before it
    (``parent``). A key combines the hashes of all turns with their places by exclusive or,
    so long conversations are hashed in stretches."""
    hashes = {k: F.xxhash64(F.lit(seed), F.col("place"), F.col("role"), F.col("text")) for seed, k in enumerate(("a", "b"))}
    rows = placed.select("conv_id", F.col("place").alias("depth"), F.octet_length("text").cast("long").alias("cost"), *[h.alias(k) for k, h in hashes.items()])
    rows = rows.withColumn("stretch", F.floor((F.col("depth") - 1) / STRETCH))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("conv_id", "stretch").agg(*[F.bit_xor(k).alias(k) for k in hashes])
    earlier = earlier.select("conv_id", "stretch", *[F.bit_xor(k).over(before).alias(f"{k}0") for k in hashes]).filter("stretch > 0")
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[F.bit_xor(k).over(so_far).alias(f"{k}1") for k in hashes]).join(earlier, ["conv_id", "stretch"], "left")
    key = {k: F.col(f"{k}1").bitwiseXOR(F.coalesce(F.col(f"{k}0"), F.lit(0).cast("long"))) for k in hashes}
    return rows.select(
        "conv_id", "depth", "cost", F.struct(*[c.alias(k) for k, c in key.items()]).alias("key"), F.struct(*[c.bitwiseXOR(F.col(k)).alias(k) for k, c in key.items()]).alias("parent")
    )


def _subtree_totals(steps: DataFrame, own: DataFrame, deepest: int, band: int) -> DataFrame:
    """(key, values) summed over each node's subtree. ``steps`` has each conversation's
    nodes with their parents, ``own`` every node's depth and values."""
    sums = lambda rows: rows.groupBy("key").agg(F.max("depth").alias("depth"), *[F.sum(v).alias(v) for v in VALUES])
    in_band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / band)).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("above", F.collect_list("parent").over(in_band))
    above = steps.groupBy("key").agg(F.min_by("above", "conv_id").alias("above"))
    border = F.col("depth") % band == 0

    inner = own.filter(~border).join(above, "key").select(F.explode("above").alias("key"), F.lit(None).cast("long").alias("depth"), *VALUES)
    totals = saved(sums(own.unionByName(inner)), "totals")
    if deepest < band:
        return totals.drop("depth")
    borders = steps.filter(border).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), "key", F.col("above")[0].alias("parent"))
    complete = _subtree_totals(borders, totals.filter(border).withColumn("depth", (F.col("depth") / band).cast("long")), deepest // band, band)
    passed_on = complete.join(above, "key").select(F.explode(F.slice("above", 2, band)).alias("key"), F.lit(None).cast("long").alias("depth"), *VALUES)
    return sums(totals.filter(~border).unionByName(passed_on)).drop("depth").unionByName(complete)


def _id_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the nodes at which conversations end.

    Ids are sorted over all tasks and joined in pieces there, so the one task that hashes a
    node's list reads few rows, and keeps none of them."""
    flat = ends.select("key.a", "key.b", "conv_id")
    by_id = flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = by_id.mapInArrow(_joined, f"a long, b long, first {flat.schema['conv_id'].dataType.simpleString()}, ids string")
    hashed = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_hashed, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("key"), "ends_sha256")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of neighbouring ids of one node, joined by commas."""
    for batch in batches:
        rows = list(zip(*[c.to_pylist() for c in batch.columns]))
        out, at = [], 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][:2] != rows[at][:2] or i - at == PIECE:
                out.append((*rows[at], ",".join(str(r[2]) for r in rows[at:i])))
                at = i
        if out:
            types = [*batch.schema.types, pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["a", "b", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, of its pieces in order."""
    node, state = None, None

    def made(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])

    for batch in batches:
        done = []
        for a, b, ids in zip(*[batch.column(k).to_pylist() for k in (0, 1, 3)]):
            if (a, b) == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (a, b), hashlib.sha256(ids.encode())
        yield made(done)
    if node:
        yield made([(*node, state.hexdigest())])
