"""Mixing sources to target weights by cube-method balanced sampling.

A source's target divided by its words is the rate at which its documents are taken. The
whole part of the rate is taken of every document; its fraction is an inclusion
probability. The cube method turns these fractions into yes or no: it moves the
probabilities of three documents at a time along the null space of the constraints, which
keeps the expected numbers of words and of documents exactly, until one of the three is 0
or 1. At most two documents of a group stay undecided.

Each source is dealt into groups of bounded size, which Spark balances in parallel. The
few undecided documents of all groups are dealt and balanced again, until one group for
each source is left. There a few documents of all sizes wait until the others are settled,
and land together on the choice that comes nearest to the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.ordering import numbered
from anemo.llm.text import word_count
from anemo.session import saved

#: Documents that one task balances at a time, about.
GROUP_ROWS = 5_000
UNDECIDED = 1e-9
#: Documents of a source that are decided together in the end.
LANDING = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3.0) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    Sources take the weights in turn, by code point, null last. They share the sum of all
    sizes by weight, but none beyond ``max_repeat`` times its own size; what such a source
    leaves is shared by the others. ``sizes`` has the columns source and size.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(totals, [F.col("source").asc_nulls_last()], "__rank")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("__rank", F.lit(len(weights))).cast("int"))
    ranked = saved(ranked.withColumn("__weight", weight).withColumn("__cap", F.col("source_size") * float(max_repeat)), "source-weights")

    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped_before = 0.0, -1
    while True:
        capped = F.col("__cap") <= per_weight * F.col("__weight")
        row = ranked.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("__cap"))), F.sum(F.when(~capped, F.col("__weight")))
        ).first()
        if row[0] == capped_before or not row[2]:
            break
        capped_before = row[0]
        per_weight = (total - (row[1] or 0.0)) / row[2]
    target = F.least(F.col("__cap"), F.col("__weight") * per_weight)
    return ranked.select("source", "source_size", target.alias("target"))


def _flight(group: pd.DataFrame) -> pd.DataFrame:
    """Move the ``chance`` of a group's rows to 0 or 1, all but two at most, keeping the
    sums of chance and of chance times size. Large rows go first, so small ones are left."""
    group = group.sort_values(["size", "dice", "id"], ascending=[False, True, True], kind="stable")
    chance, size, dice = group["chance"].tolist(), group["size"].astype(float).tolist(), group["dice"].tolist()
    live: list[int] = []
    for new in range(len(chance)):
        live.append(new)
        while len(live) == 3:
            a, b, c = live
            step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(step):
                step = (1.0, -1.0, 0.0)
            up = min((1 - chance[k] if s > 0 else -chance[k]) / s for k, s in zip(live, step) if s)
            down = min((chance[k] if s > 0 else chance[k] - 1) / s for k, s in zip(live, step) if s)
            move = up if dice[a] * (up + down) < down else -down
            for k, s in zip(live, step):
                chance[k] = min(1.0, max(0.0, chance[k] + move * s))
            live = [k for k in live if UNDECIDED < chance[k] < 1 - UNDECIDED]
    group["chance"] = [round(p) if p <= UNDECIDED or p >= 1 - UNDECIDED else p for p in chance]
    return group


def _land(group: pd.DataFrame) -> pd.DataFrame:
    """Balance a source's last group, all but LANDING rows of all sizes. These and the two rows
    still undecided are then taken so that the words miss their expectation by as little as
    possible; among equally good choices, the number of documents decides."""
    group = group.sort_values(["size", "dice", "id"], kind="stable")
    kept = np.zeros(len(group), bool)
    kept[np.linspace(0, len(group) - 1, LANDING).astype(int)] = True
    group = pd.concat([group[kept], _flight(group[~kept])])
    left = group.index[(group["chance"] > 0) & (group["chance"] < 1)]
    size, chance = group.loc[left, "size"].to_numpy(float), group.loc[left, "chance"].to_numpy(float)
    words, rows = np.zeros(1), np.zeros(1)
    for s in size:
        words, rows = np.concatenate((words, words + s)), np.concatenate((rows, rows + 1))
    best = int(np.argmin(abs(words - size @ chance) + 1e-3 * abs(rows - chance.sum())))
    group.loc[left, "chance"] = [float(best >> k & 1) for k in range(len(left))]
    return group


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeat: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``id_col``, ``size`` (words; null text has none),
    ``source_size`` and ``target`` of its source, and ``copies``, a whole number up to
    ``max_repeat``. Reruns with one ``seed`` agree. A null source is a source of its own.
    Documents without words are taken as often as the rate's whole part says, which adds
    no words. Repeated rows are drawn one by one.
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")), "sizes")
    targets = source_targets(sized, weights, max_repeat)
    rate = F.coalesce(F.least(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(float(max_repeat))), F.lit(0.0))
    repeats = sized.withColumn("source", F.struct("source")).join(targets.withColumn("source", F.struct("source")), "source")
    rows = repeats.select(
        "id", F.col("source.source").alias("source"), "size", "source_size", "target", F.floor(rate).cast("int").alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("chance"),
    )

    settled, level = [], 0
    while True:
        undecided = (F.col("chance") > UNDECIDED) & (F.col("chance") < 1 - UNDECIDED)
        rows = saved(rows, f"mix-{level}")
        settled.append(rows.filter(~undecided).withColumn("chance", F.round("chance")))
        rows = rows.filter(undecided)
        counts = rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / group_rows).alias("groups"))
        most = counts.agg(F.max("groups")).first()[0]
        if most is None:
            break
        rows = _balance(rows, counts, seed + level, _land if most == 1 else _flight)
        level += 1
    every = settled[0]
    for part in settled[1:]:
        every = every.unionByName(part)
    return every.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    )


def _balance(rows: DataFrame, counts: DataFrame, seed: int, balance) -> DataFrame:
    """Deal each source's rows into its number of groups and balance every group."""
    null_safe = lambda df: df.withColumn("source", F.struct("source"))
    draw: Column = F.xxhash64("id", "size", F.lit(seed))
    dealt = null_safe(rows).join(null_safe(counts), "source").select(
        "id", F.col("source.source").alias("source"), "size", "source_size", "target", "whole", "chance",
        F.pmod(draw, F.col("groups")).cast("int").alias("deal"),
        (F.pmod(F.xxhash64("id", F.lit(~seed)), F.lit(1 << 30)) / float(1 << 30)).alias("dice"),
    )
    return dealt.groupBy("source", "deal").applyInPandas(balance, dealt.schema).drop("deal", "dice")


def mixed(docs: DataFrame, id_col: str = "doc_id", copy_col: str | None = None, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources` takes
    it. Rows that share an id are taken equally often, as the most taken of them. With
    ``copy_col``, a last column of that name numbers the copies of a row from 1; it
    replaces one that ``docs`` has."""
    copies = mix_sources(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("__id")).agg(F.max("copies").alias("__copies"))
    joined = docs.join(copies.filter("__copies > 0"), docs[id_col].eqNullSafe(F.col("__id")))
    number = [F.col("__copy").alias(copy_col)] if copy_col else []
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(
        *[docs[c] for c in docs.columns if c != copy_col], *number
    )
