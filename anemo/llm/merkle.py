"""Merkle manifest of a table: one root that fixes every row, and a proof for each row.

Every row is a leaf, the SHA-256 of its fields. Leaves stand in order within their group;
every ``fanout`` consecutive nodes hash to their parent until one is left, the group's
subroot, and the subroots form such a tree again. A row's proof lists its siblings on the
way to the root, so whoever holds the root can check one row without the others.

A run of siblings is a few neighbouring rows. Fixed-offset ``lag`` and ``lead`` columns,
masked by the row's slot in its run and the run's length, therefore supply the siblings,
and the first row of each run hashes the parent. Each level is a table an eighth as long
as the one below. Windows span a few runs, never a group, and rows find their ancestors by
number, so a group that holds most of the table is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.ordering import numbered
from anemo.session import saved

#: A node's tree, its place among the nodes of its level, and how many these are.
NODE = ("__tree", "__place", "__level_size")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts' concatenation."""
    return F.sha2(F.concat(F.lit(""), *parts), 256)


def leaf_digest(*fields: str) -> Column:
    """A row's leaf: the digest of its fields, each ``-`` if null, otherwise its length in
    bytes, a colon and its value, so that no two different rows read alike."""
    values = [F.col(f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf gives with its proof's siblings."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def proof_digest(proof: Column | str) -> Column:
    """Digest of all siblings of a proof, from the leaf's level up, left to right."""
    return digest(F.concat_ws("", F.transform(proof, lambda run: F.concat(run["before"], run["after"]))))


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 8) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row of ``leaves``.

    Within a group, rows stand by ``order`` (null first), equal ones by leaf. Groups stand by
    name, null first. ``proof`` is an array with one entry for each level: the siblings
    before and after the row's ancestor there, as concatenated digests. Repeated rows are
    leaves of their own. A table without rows gives none. Columns of ``leaves`` that have the
    names of the added ones are replaced."""
    leaves = leaves.drop("subroot", "root", "proof")
    rows = numbered(saved(leaves, "leaves"), [F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first(), F.col(leaf)], "__at")
    groups = rows.groupBy(F.col(group).alias("__group")).agg(F.min("__at").alias("__tree"), F.count(F.lit(1)).alias("__level_size"))
    groups = numbered(groups, [F.col("__tree")], "__rank")
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.max("__level_size")).first()
    rows = (
        rows.join(groups.drop("__rank"), F.col(group).eqNullSafe(F.col("__group")))
        .withColumn("__place", F.col("__at") - F.col("__tree"))
        .select(*leaves.columns, *NODE, F.col(leaf).alias("__node"))
    )
    levels, subroots = _levels(rows, largest or 0, fanout)
    subroots = subroots.join(groups.select(F.col("__tree").alias("__of"), "__rank"), F.col("__tree") == F.col("__of")).select(
        F.lit(0).cast("long").alias("__tree"), F.col("__rank").alias("__place"), F.lit(n_groups).cast("long").alias("__level_size"), "__node", "__of"
    )
    upper, root = _levels(subroots, n_groups, fanout)
    root = root.select(*NODE, F.array().cast("array<struct<before:string,after:string>>").alias("proof"), F.col("__node").alias("root"))
    tops = _proofs(subroots, upper, root, fanout).select(
        F.col("__of").alias("__tree"), F.lit(0).cast("long").alias("__place"), F.lit(1).cast("long").alias("__level_size"), "proof", "root", F.col("__node").alias("subroot")
    )
    return _proofs(rows, levels, saved(tops, "subroots"), fanout).select(*leaves.columns, "subroot", "root", "proof")


def check_received(docs: DataFrame, fields: list[str], received: dict[str, str], group: str, order: str, fanout: int = 8) -> DataFrame:
    """Check received copies of rows against the manifest of the rows that were sent.

    ``received`` names, for some of ``fields``, the column that holds the received value.
    Returns ``order``, leaf, subroot, root, proof, ``folded_root`` (from the received row and
    the sent rows' siblings) and ``verified``, true where that is the root."""
    arrived = leaf_digest(*[received.get(f, f) for f in fields])
    leaves = docs.select(order, group, leaf_digest(*fields).alias("leaf"), arrived.alias("__received"))
    out = manifest(leaves, group, order, fanout=fanout).withColumn("folded_root", folded("__received", "proof"))
    return out.select(order, "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _levels(nodes: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees whose lowest nodes are given, each with its rows' siblings,
    and the nodes that are left in the end. ``largest`` is the longest level."""
    levels, tops = [], [nodes.filter("__level_size = 1")]
    while largest > 1:
        level = saved(_with_siblings(nodes.filter("__level_size > 1"), fanout), "level")
        levels.append(level)
        nodes = level.filter(F.col("__parent").isNotNull()).select("__tree", *_parent(fanout), F.col("__parent").alias("__node"))
        tops.append(nodes.filter("__level_size = 1"))
        largest = -(-largest // fanout)
    return levels, reduce(DataFrame.unionByName, [t.select(*NODE, "__node") for t in tops])


def _parent(fanout: int) -> list[Column]:
    """Place and level size of a node's parent."""
    up = lambda c: F.floor(c / fanout).cast("long")
    return [up(F.col("__place")).alias("__place"), up(F.col("__level_size") + (fanout - 1)).alias("__level_size")]


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``__before`` and ``__after``, the siblings' digests, and on the first row of each run
    ``__parent``, the digest of the run."""
    slot = F.col("__place") % fanout
    length = F.least(F.lit(fanout), F.col("__level_size") - F.col("__place") + slot)
    near = Window.partitionBy("__tree", F.floor(F.col("__place") / fanout**2)).orderBy("__place")
    before = [F.when(slot >= k, F.lag("__node", k).over(near)) for k in range(fanout - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("__node", k).over(near)) for k in range(1, fanout)]
    placed = nodes.select("*", F.concat_ws("", *before).alias("__before"), F.concat_ws("", *after).alias("__after"))
    return placed.withColumn("__parent", F.when(slot == 0, digest(F.col("__node"), F.col("__after"))))


def _proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Every node with its proof. ``tops`` has the proofs of the trees' last nodes, and
    columns that all nodes of a tree take over."""
    taken = [c for c in tops.columns if c not in (*NODE, "proof")]
    above, place = tops, [F.col(c).alias(f"{c}_above") for c in NODE]
    out = nodes.filter("__level_size = 1").join(tops.select("__tree", "proof", *taken), "__tree").select(*nodes.columns, "proof", *taken)
    for level in reversed(levels):
        parents = level.select("*", *[c.alias(f"{n}_up") for c, n in zip(_parent(fanout), NODE[1:])]).join(
            above.select(*place, F.col("proof").alias("__rest"), *taken),
            (F.col("__tree") == F.col("__tree_above")) & (F.col("__place_up") == F.col("__place_above")) & (F.col("__level_size_up") == F.col("__level_size_above")),
        )
        proved = parents.withColumn("proof", F.concat(F.array(F.struct(F.col("__before").alias("before"), F.col("__after").alias("after"))), F.col("__rest")))
        above = proved.select(*NODE, "proof", *taken).unionByName(tops)
    return out.unionByName(proved.select(*out.columns)) if levels else out
