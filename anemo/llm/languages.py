"""Language of texts by error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier, which weighs the
short byte sequences of a text, tells the languages with a 1 from those with a 0. The text
gets the language whose codeword the answers come nearest to. As codewords differ in many
bits, single wrong answers do not change the outcome. An answer counts by its margin and by
how often that classifier was right on texts of the language in question. Where two codewords
are about equally near, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.text import whole

#: Lengths of the byte sequences, and the number of weights for each length.
LENGTHS = (1, 2, 3, 4)
TABLE = 1 << 15
#: Weights are whole numbers of this fraction, so sums do not depend on their order.
UNIT = 256
#: Bytes read at a time; longer texts are read in pieces.
PIECE = 1 << 18
#: What a text without any letter gets.
UNKNOWN = "und"


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` classes.

    Up to seven classes get every way to split them in two. More get random codewords of a
    fixed seed, the most distant of several draws."""
    if n <= 7:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    draws = np.random.default_rng(0).choice([-1, 1], (64, n, int(np.ceil(10 * np.log2(n)))))
    likeness = np.abs(np.einsum("dik,djk->dij", draws, draws)) * (1 - np.eye(n, dtype=int))
    usable = np.abs(draws.sum(1)).max(1) < n
    return draws[np.argmin(likeness.max((1, 2)) + np.where(usable, 0, draws.shape[2]))]


def _letters() -> np.ndarray:
    """Bytes as the classifiers see them: letters, and a space for anything else in ASCII."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table


def _pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(owners, starts, bytes): stretches of neighbouring texts. Each text ends with zeros,
    so sequences never reach into the next."""
    table, group, owners, size = _letters(), [], [], 0
    gap = np.zeros(max(LENGTHS), np.uint32)

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0] + [len(g) for g in group[:-1]])
        return np.array(owners), starts, np.concatenate(group)

    for i, text in enumerate(texts):
        raw = table[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
        raw = raw[np.concatenate(([True], (raw[1:] != 32) | (raw[:-1] != 32)))]
        for at in range(0, len(raw), PIECE):
            group.append(np.concatenate((raw[at : at + PIECE], gap)))
            owners.append(i)
            size += len(group[-1])
            if size >= PIECE:
                yield joined()
                group, owners, size = [], [], 0
    if group:
        yield joined()


def _sequences(data: np.ndarray) -> Iterator[np.ndarray]:
    """Place in the table of the sequence that starts at each byte, for every length."""
    wide = np.concatenate((data, np.zeros(max(LENGTHS), np.uint32)))
    packed = np.zeros(len(data), np.uint32)
    for k, length in enumerate(LENGTHS):
        packed = packed << np.uint32(8) | wide[length - 1 : length - 1 + len(data)]
        yield k * TABLE + (packed * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


@dataclass
class Model:
    """languages: in the order of the codes' rows; weights: of each sequence, a column for
    each bit; scales: a bit's usual margin; trust: of each language in each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    trust: np.ndarray

    def margins(self, texts: list[str]) -> np.ndarray:
        """Each binary classifier's mean weight over each text's sequences."""
        total = np.zeros((len(texts), self.codes.shape[1]), np.int64)
        count = np.zeros(len(texts), np.int64)
        for owners, starts, data in _pieces(texts):
            gain = sum(self.weights[s] for s in _sequences(data))
            gain[data == 0] = 0
            np.add.at(total, owners, np.add.reduceat(gain, starts, axis=0))
            np.add.at(count, owners, np.add.reduceat(data != 0, starts, dtype=np.int64))
        return total / (np.maximum(count, 1) * UNIT)[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Nearest language of each text, and how much nearer than the next one it is, from 0
        (equally near) to 1."""
        if len(self.languages) < 2:
            return (self.languages or [UNKNOWN]) * len(texts), np.full(len(texts), float(len(self.languages)))
        answers = np.clip(self.margins(texts) / self.scales, -4, 4)
        loss = (self.trust * np.exp(-self.codes * answers[:, None, :])).sum(2)
        nearest = np.sort(loss, axis=1)
        return [self.languages[k] for k in loss.argmin(1)], 1 - nearest[:, 0] / nearest[:, 1]


def fit(docs: DataFrame, per_language: int = 2_000, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Model:
    """Train on whole texts whose language is known, about ``per_language`` of each, chosen by
    a hash of their id. Texts are counted on the executors; only sums reach the driver."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return Model(languages, codes, np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / sizes[k])])
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")

    size = len(LENGTHS) * TABLE
    counts = np.zeros((len(languages), size))
    for row in sample.repartition("lang").mapInArrow(_counted, "lang string, counts binary").toLocalIterator():
        counts[languages.index(row["lang"])] += np.frombuffer(row["counts"], np.int64)
    rates = (counts + 0.5) / (counts.reshape(len(languages), len(LENGTHS), TABLE).sum(2).repeat(TABLE, axis=1) + 0.5 * TABLE)
    sides = [np.log(np.stack([rates[codes[:, k] == side].mean(0) for k in range(codes.shape[1])], 1)) for side in (1, -1)]
    weights = np.round(np.clip(sides[0] - sides[1], -6, 6) * UNIT).astype(np.int32)
    model = Model(languages, codes, weights, np.ones(codes.shape[1]), np.ones(codes.shape))

    # How wide each margin usually is, and how often its sign is right for each language.
    udf = F.pandas_udf(lambda texts: pd.Series(list(model.margins(texts.tolist()))), "array<double>")
    margins = sample.select("lang", F.posexplode(udf("text")).alias("bit", "margin"))
    found = margins.groupBy("lang", "bit").agg(F.avg(F.abs("margin")), F.avg((F.col("margin") > 0).cast("double"))).collect()
    width, positive = np.zeros(codes.shape), np.full(codes.shape, 0.5)
    for lang, bit, mean, share_above in found:
        width[languages.index(lang), bit], positive[languages.index(lang), bit] = mean, share_above
    right = np.where(codes > 0, positive, 1 - positive) + 1e-3
    return Model(languages, codes, weights, np.maximum(width.mean(0), 1e-6), right / right.sum(1, keepdims=True))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sequence occurs in a task's texts of each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = (c.to_pylist() for c in batch.columns)
        for lang in set(langs):
            into = counts.setdefault(lang, np.zeros(len(LENGTHS) * TABLE, np.int64))
            for _, _, data in _pieces([t for t, of in zip(texts, langs) if of == lang]):
                for numbers in _sequences(data):
                    into += np.bincount(numbers[data != 0], minlength=len(into))
    for lang, total in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total.tobytes()], pa.binary())], ["lang", "counts"])


def with_languages(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (score below ``least``) to every
    row, replacing columns of those names. A text that is null or has no letter is ``und``,
    with score 0."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": languages, "score": scores})

    lettered: Column = whole(text_col).rlike(r"\p{L}")
    found = F.pandas_udf(predict, "lang string, score double")(whole(text_col))
    out = docs.withColumn("__found", found).withColumn("__lettered", lettered)
    return (
        out.withColumn("lang_pred", F.when(F.col("__lettered"), F.col("__found.lang")).otherwise(UNKNOWN))
        .withColumn("score", F.when(F.col("__lettered"), F.col("__found.score")).otherwise(0.0))
        .withColumn("ambiguous", F.col("score") < least)
        .drop("__found", "__lettered")
    )
