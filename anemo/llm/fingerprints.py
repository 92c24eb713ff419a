"""Context-triggered piecewise hashes of whole texts.

A rolling hash over the last eight bytes decides where a chunk ends, so the same passage
is cut alike wherever it stands. Each chunk gives one character of a signature; a
fingerprint holds the signatures at a block size and at twice that size, which lets texts
of different length be compared. Likeness follows from the edit distance (insertions and
deletions) between signatures of one block size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.text import whole

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Bytes that decide on the end of a chunk.
WINDOW = 8
#: A signature has about 32 to 64 characters. One longer than MOST_CHUNKS (periodic text)
#: ends in one chunk that holds all the rest.
FULL_SIGNATURE, MOST_CHUNKS = 64, 128
#: Signatures without a common run of this length count as unlike.
COMMON_RUN = 4
#: Text bytes that one task handles, about, and texts that it hashes together.
TASK_BYTES, TOGETHER_BYTES = 16 << 20, 1 << 20


def fingerprints(texts: list[str]) -> list[str]:
    """``blocksize:signature:signature at twice the block size`` of each text."""
    out: list[str] = []
    data = [t.encode("utf-8", "replace") for t in texts]
    first = 0
    while first < len(data):
        last, total = first, 0
        while last < len(data) and (last == first or total + len(data[last]) <= TOGETHER_BYTES):
            total += len(data[last])
            last += 1
        out += _hashed(data[first:last])
        first = last
    return out


def _hashed(data: list[bytes]) -> list[str]:
    gap = bytes(WINDOW)
    rolling = np.frombuffer(gap + gap.join(data) + gap, np.uint8).astype(np.uint32)
    rolling += 1
    for step, factor in ((1, 0x01000193), (2, 0x9E3779B1), (4, 0x85EBCA6B)):
        rolling[step:] = rolling[step:] * np.uint32(factor) + rolling[:-step]
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(13)
    sums = np.cumsum(rolling * (rolling | np.uint32(1)), dtype=np.uint32)
    out, start = [], WINDOW
    for text in data:
        end = start + len(text)
        block = 2
        while block * FULL_SIGNATURE < len(text):
            block *= 2
        ends = np.flatnonzero((rolling[start:end] & np.uint32(block - 1)) == block - 1) + start
        coarse = ends[(rolling[ends] & np.uint32(block)) != 0]
        out.append(f"{block}:{_signature(sums, ends, start, end)}:{_signature(sums, coarse, start, end)}")
        start = end + WINDOW
    return out


def _signature(sums: np.ndarray, ends: np.ndarray, start: int, end: int) -> str:
    """One character for each chunk; what follows the last boundary is a chunk too."""
    edges = np.concatenate(([start - 1], ends[: MOST_CHUNKS - 1], [end - 1]))
    if edges[-1] == edges[-2]:
        edges = edges[:-1]
    chunks = np.diff(sums[edges]) * np.uint32(0x9E3779B1) >> np.uint32(26)
    return "".join([ALPHABET[c] for c in chunks.tolist()])


def _signature_likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    # The longest common subsequence, one bit for each character of a.
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for c in b:
        hit = free & places.get(c, 0)
        free = (free + hit | free - hit) & full
    common = len(a) - free.bit_count()
    return 2 * common / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """Likeness of two fingerprints from 0 to 1: one less the edit distance between their
    signatures, as a part of both lengths. Fingerprints without a block size in common
    are unlike, and equal ones are alike."""
    if one == other:
        return 1.0
    (block, fine, coarse), (other_block, other_fine, other_coarse) = one.split(":"), other.split(":")
    block, other_block = int(block), int(other_block)
    pairs = []
    if block == other_block:
        pairs = [(fine, other_fine), (coarse, other_coarse)]
    elif block == 2 * other_block:
        pairs = [(fine, other_coarse)]
    elif other_block == 2 * block:
        pairs = [(coarse, other_fine)]
    return max((_signature_likeness(a, b) for a, b in pairs), default=0.0)


def _stretches(docs: DataFrame, n: int) -> DataFrame:
    """Deal (id, text) into ``n`` stretches of ascending id, null first, each in one
    partition and in order. The last row of a stretch also comes, marked ``lead``, before
    the first row of the next one; the last row of all comes before the very first."""
    bounds = docs.agg(
        F.percentile_approx("id", [i / n for i in range(1, n)] or [1.0], 100 * n).alias("at"), F.max("id").alias("top")
    ).first()
    at, top = sorted(set(bounds["at"] or [])) if n > 1 else [], bounds["top"]
    if at and at[-1] == top:
        at = at[:-1]
    edges = F.array(*[F.lit(b) for b in at]) if at else F.array().cast("array<bigint>")
    # Binary search: how many edges lie below the id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(at).bit_length()))]) if at else F.array().cast("array<int>")
    stretch = F.coalesce(
        F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(edges, low + step - 1) < F.col("id"), low + step).otherwise(low)), F.lit(0)
    )
    place = lambda part, lead: F.struct(part.cast("int").alias("part"), F.lit(lead).alias("lead"))
    doubled = docs.withColumn("__own", stretch).withColumn(
        "__place",
        F.explode(
            F.array_compact(
                F.array(
                    place(F.col("__own"), False),
                    F.when(F.get(edges, F.col("__own")) == F.col("id"), place(F.col("__own") + 1, True)),
                    F.when(F.col("id").eqNullSafe(F.lit(top)), place(F.lit(0), True)),
                )
            )
        ),
    )
    dealt = doubled.select("id", "text", F.col("__place.part").alias("part"), F.col("__place.lead").alias("lead"))
    return dealt.repartitionById(len(at) + 1, F.col("part")).sortWithinPartitions(
        F.col("lead").desc(), F.col("id").asc_nulls_first(), F.xxhash64("text")
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows in ascending order: fingerprints of each text and of its edited text, and
    their likeness. The row before is the next one in descending order."""
    before_text, before_print = "", ""
    for batch in batches:
        ids, leads, texts = (batch.column(name).to_pylist() for name in ("id", "lead", "text"))
        edited = []
        for i, text in enumerate(texts):
            half = len(text) // 2
            edited.append(text[: len(text) - half] + (texts[i - 1] if i else before_text)[:half])
        own, changed = fingerprints(texts), fingerprints(edited)
        previous = [before_print or own[0], *own[:-1]] if own else []
        rows = [i for i, lead in enumerate(leads) if not lead]
        yield pa.RecordBatch.from_pydict(
            {
                "id": [ids[i] for i in rows],
                "n_chars": [len(texts[i]) for i in rows],
                "edited_sha256": [hashlib.sha256(edited[i].encode("utf-8", "replace")).hexdigest() for i in rows],
                "fingerprint": [own[i] for i in rows],
                "edited_fingerprint": [changed[i] for i in rows],
                "near_edited": [likeness(own[i], changed[i]) for i in rows],
                "near_next": [likeness(own[i], previous[i]) for i in rows],
            },
            schema=pa.schema(
                [("id", pa.int64()), ("n_chars", pa.int64())]
                + [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
                + [("near_edited", pa.float64()), ("near_next", pa.float64())]
            ),
        )
        if texts:
            before_text, before_print = texts[-1], own[-1]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and test the fingerprint on an edited text.

    The edited text has its last half (rounded down, in code points) replaced by as many
    code points from the start of the next document, or all of them. Documents follow
    each other by descending id, null last, and the first follows the last; rows that
    share an id are ordered by a hash of their text. Null texts are empty.

    Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text
    and to the next document).
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), whole(text_col).alias("text"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = _stretches(rows, 1 + n_bytes // TASK_BYTES)
    out = dealt.mapInArrow(
        _compare,
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return out.withColumnRenamed("id", id_col)

