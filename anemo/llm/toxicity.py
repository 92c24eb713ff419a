"""Toxicity scores from a subsequence string-kernel support vector machine.

The kernel compares two strings by the subsequences of four characters that they share. A
subsequence may leave out characters, at a discount for each, so an insult with letters
inserted between its own still resembles the plain one. Subsequences do not cross the end
of a sentence.

Words of the labelled sentences serve as Nystrom landmarks: a string's kernel values with
the landmarks, whitened by the landmarks' own kernel matrix, are the features of a linear
support vector machine. As the kernel is a sum over subsequences, the trained machine
folds into one weight per subsequence, a fixed table of 4 MB. Scoring a text of any length
is then one pass over its characters, which sums the weights in a short sliding window and
keeps the largest sum.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.text import whole

#: Offsets of the three later characters of a subsequence, by how many it leaves out.
GAPS = {c - 3: [(a, b, c) for a in range(1, c) for b in range(a + 1, c)] for c in range(3, 7)}
#: Weight of a subsequence for each character that it leaves out.
DISCOUNT = 0.6
#: Characters whose weights are summed, about the length of a long insult.
WINDOW = 20
TABLE = 1 << 20
#: Windows that a toxic text gives to a round of training, at most.
WITNESSES = 6
#: Characters scored at a time; longer texts are read in overlapping pieces.
PIECE = 1 << 19
#: Strings whose kernel values or products are computed at a time.
BLOCK = 1024


def _letters() -> np.ndarray:
    """A code from 1 to 31 for each character below 0x250: a to z without their accents,
    27 for digits, 28 for white space, 29 for the rest."""
    table = np.full(0x250, 29, np.uint8)
    for point in range(0x250):
        base = unicodedata.normalize("NFKD", chr(point).lower())[:1]
        if "a" <= base <= "z":
            table[point] = ord(base) - 96
        elif base.isdigit():
            table[point] = 27
        elif chr(point).isspace():
            table[point] = 28
    return table


def codes(text: str, table: np.ndarray) -> np.ndarray:
    """The text's character codes; 0 where a sentence ends."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    out = table[np.minimum(points, 0x24F)]
    other = points >= 0x250
    if other.any():
        out[other] = 1 + points[other] % 26
    stop = (points == 46) | (points == 33) | (points == 63)
    stop[:-1] &= out[1:] == 28
    out[stop | (points == 10)] = 0
    return out


def subsequences(c: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Numbers of the subsequences that start at each character, one array for each
    pattern of gaps, with the pattern's weight. 0 stands for none."""
    n = len(c)
    wide = np.zeros(n + 6, np.int32)
    wide[:n] = c
    inner = [wide[k : n + k] for k in range(7)]
    valid = c > 0
    reach = [valid]
    for k in range(1, 7):
        reach.append(reach[-1] & (inner[k] > 0))
    for left_out, patterns in GAPS.items():
        live = reach[3 + left_out]
        for a, b, last in patterns:
            yield ((inner[0] << 15) | (inner[a] << 10) | (inner[b] << 5) | inner[last]) * live, DISCOUNT**left_out


@dataclass
class Model:
    """weights: of each subsequence; bias: of a window; slope, offset: from a text's
    largest window to the log odds of being toxic."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def windows(self, c: np.ndarray) -> np.ndarray:
        """The machine's decision for the window that starts at each character; none starts
        between sentences."""
        gain = np.zeros(len(c), np.float32)
        for numbers, weight in subsequences(c):
            gain += self.weights[numbers] * np.float32(weight)
        total = np.concatenate(([0.0], np.cumsum(gain, dtype=np.float64), np.zeros(WINDOW)))
        total[len(c) + 1 :] = total[len(c)]
        return np.where(c > 0, total[WINDOW : WINDOW + len(c)] - total[: len(c)] + self.bias, -np.inf)

    def decisions(self, texts: list[str]) -> np.ndarray:
        """The largest window of each text; the bias alone for one without characters."""
        out = np.full(len(texts), self.bias)
        table, group, owners, size = _letters(), [], [], 0
        gap = np.zeros(WINDOW, np.uint8)

        def flush() -> None:
            if group:
                starts = np.cumsum([0] + [len(g) + WINDOW for g in group[:-1]])
                joined = np.concatenate([x for g in group for x in (g, gap)])
                np.maximum.at(out, owners, np.maximum.reduceat(self.windows(joined), starts))

        for i, text in enumerate(texts):
            for at in range(0, len(text), PIECE - WINDOW - 8):
                piece = codes(text[at : at + PIECE], table)
                group.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= PIECE:
                    flush()
                    group, owners, size = [], [], 0
        flush()
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.decisions(texts) + self.offset, -30, 30)))


def _landmarks(texts: list[str], toxic: np.ndarray, n: int) -> list[str]:
    """Words of the labelled sentences: those that tell the classes apart most, and the
    most frequent of the rest."""
    found = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        found[int(label)].update({w.strip(".,;:!?\"'()").lower() for w in text.split()})
    size = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    gain = {
        w: (found[1][w] / size[1] - found[0][w] / size[0]) / ((k + found[0][w] + 1) / sum(size)) ** 0.5
        for w, k in found[1].items()
        if 3 <= len(w) <= WINDOW
    }
    telling = sorted(gain, key=lambda w: (-gain[w], w))[: n // 2]
    common = [w for w, _ in sorted((found[0] + found[1]).items(), key=lambda x: (-x[1], x[0])) if 3 <= len(w) <= WINDOW and w not in set(telling)]
    return telling + common[: n - len(telling)]


def _profile(strings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, subsequence, weight) of all subsequences of short strings, summed."""
    joined = np.concatenate([x for s in strings for x in (s, np.zeros(7, np.uint8))])
    owner = np.repeat(np.arange(len(strings)), [len(s) + 7 for s in strings])
    keys, weights = [], []
    for numbers, weight in subsequences(joined):
        at = np.flatnonzero(numbers)
        keys.append(owner[at] * TABLE + numbers[at])
        weights.append(np.full(len(at), weight))
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    return unique // TABLE, unique % TABLE, np.bincount(place, np.concatenate(weights), len(unique))


def _kernel(strings: list[np.ndarray], landmarks: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Kernel values of short strings with ``n`` landmarks."""
    owner, number, weight = _profile(strings)
    order = np.argsort(landmarks[1], kind="stable")
    marks, numbers, gains = (x[order] for x in landmarks)
    low, high = np.searchsorted(numbers, number), np.searchsorted(numbers, number, "right")
    count = high - low
    match = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    cell = np.repeat(owner, count) * n + marks[match]
    return np.bincount(cell, np.repeat(weight, count) * gains[match], len(strings) * n).reshape(-1, n)


def _witnesses(decisions: np.ndarray, most: int) -> list[tuple[float, int]]:
    """The largest windows of a text that do not overlap, at most ``most``: (decision, start)."""
    found = []
    while len(found) < most and len(decisions):
        at = int(np.argmax(decisions))
        if decisions[at] == -np.inf:
            break
        found.append((float(decisions[at]), at))
        decisions[max(0, at - WINDOW) : at + WINDOW] = -np.inf
    return found


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps. Products are
    summed over blocks of rows, so they need little memory beside ``x``."""
    w = np.zeros(x.shape[1])
    active = np.ones(len(y), bool)
    for _ in range(30):
        products, sums = np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(y), BLOCK):
            now = active[at : at + BLOCK]
            a, c = x[at : at + BLOCK][now].astype(float), cost[at : at + BLOCK][now]
            products += (a.T * c) @ a
            sums += a.T @ (c * y[at : at + BLOCK][now])
        new = np.linalg.solve(products, sums)
        active, before = y * (x @ new) < 1, active
        w = new
        if (active == before).all():
            break
    return w


def train(texts: list[str], toxic: list[int], n_landmarks: int = 384, rounds: int = 3, class_ratio: float = 1.0) -> Model:
    """Fit the machine to labelled texts.

    A toxic text need not be toxic throughout. Each round therefore takes the window of
    every text that the machine so far finds most toxic, and learns it with the label of
    its text. Toxic texts also give their next windows, up to WITNESSES, as far as these
    look more toxic than nearly all clean texts. ``class_ratio`` says how many clean texts stand behind each clean
    one in the sample, compared with toxic ones, for the final odds. Without both labels
    every text gets the share of toxic ones as its score.
    """
    y = np.asarray(toxic, float)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(TABLE, np.float32), 0.0, 0.0, -30.0 if not len(y) or not y[0] else 30.0)
    letters = _letters()
    marks = [codes(w, letters) for w in _landmarks(texts, y == 1, n_landmarks)]
    profile = _profile(marks)
    norm = np.sqrt(np.bincount(profile[0], profile[2] ** 2, len(marks)))
    profile = (profile[0], profile[1], profile[2] / np.maximum(norm, 1e-9)[profile[0]])
    own = _kernel(marks, profile, len(marks)) / np.maximum(norm, 1e-9)[:, None]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])

    def folded(alpha: np.ndarray) -> np.ndarray:
        return np.bincount(profile[1], profile[2] * alpha[profile[0]], TABLE).astype(np.float32)

    telling = np.arange(len(marks)) < n_landmarks // 2
    model = Model(folded(np.where(telling, 1.0, -0.1)), 0.0, 1.0, 0.0)
    padded = [codes(t, letters) for t in texts]
    strings: list[np.ndarray] = []
    labels: list[float] = []
    for _ in range(rounds):
        found = [_witnesses(model.windows(c), WITNESSES if label else 1) for c, label in zip(padded, y)]
        clean = [f[0][0] for f, label in zip(found, y) if label == 0 and f]
        least = np.quantile(clean, 0.98) if clean else 0.0
        for c, windows, label in zip(padded, found, y):
            for turn, (decision, at) in enumerate(windows):
                if turn == 0 or decision > least:
                    strings.append(c[at : at + WINDOW].copy())
                    labels.append(2 * label - 1)
        x = np.ones((len(strings), whiten.shape[1] + 1), np.float32)
        for at in range(0, len(strings), BLOCK):
            x[at : at + BLOCK, :-1] = _kernel(strings[at : at + BLOCK], profile, len(marks)) @ whiten
        target = np.array(labels)
        cost = np.where(target > 0, 0.5 / (target > 0).mean(), 0.5 / max((target < 0).mean(), 1e-9))
        w = _machine(x, target, cost)
        model = Model(folded(whiten @ w[:-1]), float(w[-1]), 1.0, 0.0)

    # Log odds that are a line of the decision, fitted with labels a little short of 0 and 1.
    design = np.column_stack([model.decisions(texts), np.ones(len(y))])
    weight = np.where(y == 1, 1.0, class_ratio)
    soft = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))

    def loss(line: np.ndarray) -> float:
        odds = design @ line
        return float((weight * (np.logaddexp(0, odds) - soft * odds)).sum() + 5e-4 * (line**2).sum())

    beta, now = np.array([1.0, 0.0]), np.inf
    while loss(beta) < now - 1e-6:
        now = loss(beta)
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design.T * (weight * p * (1 - p))) @ design + 1e-3 * np.eye(2), design.T @ (weight * (soft - p)) - 1e-3 * beta)
        while loss(beta + step) > now and abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
    return Model(model.weights, model.bias, float(max(beta[0], 1e-3)), float(beta[1]))


def held_out(id_col: Column | str) -> Column:
    """A quarter of the documents, by checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2_500, max_chars: int = 20_000) -> Model:
    """Train on a bounded sample: about ``per_class`` labelled texts of each class, chosen by a
    hash of their id, none of them held out. A text above ``max_chars`` characters gives a
    stretch of that length, at a place that depends on its id. ``docs`` has doc_id and text,
    ``labels`` doc_id and toxic."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(per_class / max(sizes.get(0, 0), 1))
    # The sample is chosen before its texts are read, so its size bounds what is broadcast.
    chosen = F.broadcast(known.filter(draw < share))
    texts = docs.select("doc_id", "text").filter(F.char_length("text") > 0).join(chosen, "doc_id")
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.char_length("text") - max_chars, F.lit(0)) + 1)
    stretch = F.substring(F.col("text"), start.cast("int") + 1, F.lit(max_chars))
    rows = sorted(texts.select("doc_id", "toxic", stretch.alias("text")).collect(), key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    picked = Counter(r["toxic"] for r in rows)
    ratio = (sizes.get(0, 0) / max(picked[0], 1)) / max(sizes.get(1, 0) / max(picked[1], 1), 1e-9) if picked[1] else 1.0
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], class_ratio=max(ratio, 1e-3))


def with_scores(docs: DataFrame, model: Model, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row,
    replacing columns of those names. Null texts score like empty ones."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    udf = F.pandas_udf(score, "double")
    scored = docs.withColumn("score", udf(whole(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
