"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learnt on a sample turns each vector into a binary code that loses as little as
possible. Codes are split into bytes and every byte is indexed. Two codes within a Hamming
radius agree in some byte up to the radius divided by the number of bytes, so probing the
near values of each byte finds every code within the radius. What lies within it is ranked
by the inner products of the original vectors.

Vectors are dealt into blocks of bounded size and queries into groups of bounded size;
each task indexes one block and answers one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors indexed and queries answered by one task, about.
BLOCK_ROWS, GROUP_QUERIES = 16_384, 4_096
#: Rows that the rotation and the radius are fitted on, at most.
SAMPLE_ROWS = 5_000
#: Share of true neighbours in the sample that must lie within the radius.
WITHIN = 0.97


class Codes:
    """Rotation to binary codes (iterative quantization), and the radius to search."""

    def __init__(self, sample: np.ndarray, top: int):
        self.mean = sample.mean(0)
        x = sample - self.mean
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
        axes = np.linalg.svd(x, full_matrices=True)[2] if len(x) < x.shape[1] else np.linalg.eigh(x.T @ x)[1].T[::-1]
        turn = np.linalg.qr(np.random.default_rng(8).normal(size=(x.shape[1],) * 2))[0]
        projected = x @ axes.T
        for _ in range(30):
            left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (left @ right).T
        self.rotation = axes.T @ turn
        self.bits = 8 * -(-x.shape[1] // 8)
        self.radius = self._radius(sample, top)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes for each vector."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)

    def _radius(self, sample: np.ndarray, top: int) -> int:
        codes = self.of(sample)
        distances = []
        for i in range(0, len(sample), max(1, len(sample) // 300)):
            near = sample @ sample[i]
            near[i] = -np.inf
            best = np.argsort(-near)[: min(top, len(sample) - 1)]
            distances.append(np.bitwise_count(codes[best] ^ codes[i]).sum(axis=1))
        return int(np.quantile(np.concatenate(distances), WITHIN)) if len(sample) > 1 else self.bits


def _search(codes: Codes, top: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(rows):
            read = lambda t: (t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1))
            (query_ids, wanted), (ids, vectors) = read(queries), read(rows)
            own, asked = codes.of(vectors), codes.of(wanted)
            n_bytes = own.shape[1]
            values = np.arange(256, dtype=np.uint8)
            near = np.bitwise_count(values[:, None] ^ values) <= codes.radius // n_bytes
            order = np.argsort(own, axis=0, kind="stable")
            edges = [np.searchsorted(own[order[:, j], j], np.arange(257)) for j in range(n_bytes)]
            probed: dict[tuple[int, int], np.ndarray] = {}

            def probe(j: int, value: int) -> np.ndarray:
                """Rows whose byte j is near the value."""
                if (j, value) not in probed:
                    spans = [order[edges[j][v] : edges[j][v + 1], j] for v in np.flatnonzero(near[value])]
                    probed[j, value] = np.concatenate(spans).astype(np.int32)
                return probed[j, value]

            single = vectors.astype(np.float32)
            found = np.zeros(len(ids), bool)
            for query_id, vector, code in zip(query_ids, wanted, asked):
                found[:] = False
                for j, value in enumerate(code.tolist()):
                    found[probe(j, value)] = True
                hits = np.flatnonzero(found)
                hits = hits[np.bitwise_count(own[hits] ^ code).sum(axis=1) <= codes.radius]
                if len(hits) <= top:  # too few within the radius: all rows are candidates
                    hits = np.arange(len(ids))
                hits = hits[ids[hits] != query_id]
                # Single precision sorts out what is far off, double precision ranks.
                rough = single[hits] @ vector.astype(np.float32)
                if len(hits) > top:
                    least = np.partition(rough, len(rough) - top)[len(rough) - top]
                    hits = hits[rough >= least - 1e-5 * max(1.0, float(np.abs(rough).max()))]
                score = np.array([float(np.dot(vectors[h], vector)) for h in hits]) if len(hits) else np.empty(0)
                best = np.lexsort((ids[hits], -score))[:top]
                out.append((np.full(len(best), query_id), ids[hits][best], score[best]))
        merged = [np.concatenate([o[i] for o in out]) if out else np.empty(0) for i in range(3)]
        return pa.table({"query_id": merged[0].astype(np.int64), "id": merged[1].astype(np.int64), "score": merged[2].astype(float)})

    return run


def nearest(vectors: DataFrame, queries, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``top`` nearest vectors of every query by inner product, in double precision.

    ``queries`` is a condition on the rows of ``vectors`` that ask; a row is never its own
    neighbour. Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, ties to the
    smaller id. Vectors that are null, zero, or hold a null or a number that is not finite
    take no part, nor do those of another length than most.
    """
    spark = vectors.sparkSession
    plain = vectors.withColumn("__asks", queries).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce("__asks", F.lit(False)).alias("asks")
    )
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = plain.filter(F.col("id").isNotNull() & F.forall("vector", usable) & F.exists("vector", lambda x: x != 0))
    lengths = valid.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asks"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    schema = "query_id bigint, id bigint, score double"
    if usual is None:
        found = spark.createDataFrame([], schema)
    else:
        valid = valid.filter(F.size("vector") == usual["n"])
        sample = valid.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()
        codes = Codes(np.array([r[0] for r in sample]), top)
        blocks, groups = -(-usual["rows"] // BLOCK_ROWS), max(1, -(-usual["asks"] // GROUP_QUERIES))
        deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        rows = valid.select("id", "vector", deal(blocks, 1).alias("block"), each(groups).alias("group"))
        asking = valid.filter("asks").select("id", "vector", deal(groups, 2).alias("group"), each(blocks).alias("block"))
        found = asking.groupBy("block", "group").cogroup(rows.groupBy("block", "group")).applyInArrow(_search(codes, top), schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
