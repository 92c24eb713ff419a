"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Encoding merges the best pair of neighbouring pieces first, word by word. With dropout, a
candidate merge is skipped when a keyed hash falls below the dropout rate. The hash takes
in the seed, the document, the number of the repeated row, the place of the word in the
text, and the candidate, so every occurrence of a word is drawn anew. The same seed always
gives the same pieces, other seeds give other segmentations, and each decodes to the text
exactly. Without dropout the ids are those of the SentencePiece library.

All different words of a batch are merged side by side, one merge of each word at a time.
Occurrences for which no merge made that way is skipped share the result; the others are
merged again, each with its own draws.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.text import whole
from anemo.session import saved

#: No piece joins a word to the space after it or to a line end, so these parts of a text
#: are encoded on their own.
PARTS = re.compile(r"\n| +[^ \n]*|[^ \n]+")
SPACE = "▁"
#: Characters that are encoded together.
TOGETHER_CHARS = 8 << 20
#: Symbols that are merged side by side, about; few enough to stay in the processor's cache.
TOGETHER_SYMBOLS = 1 << 16
#: Words whose merges are drawn side by side.
TOGETHER_WORDS = 1 << 15
NONE = np.int64(1) << 40
_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Codec:
    """Encoder and decoder for the BPE model with byte fallback in ``model``."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        self.size = n = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(n)]
        byte = [library.is_byte(i) for i in range(n)]
        normal = [not (byte[i] or library.is_control(i) or library.is_unknown(i) or library.is_unused(i)) for i in range(n)]
        self.bytes = np.array([i for i in range(n) if byte[i]], np.int64)
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        ids = {p: i for i, p in enumerate(pieces) if normal[i]}
        single = {ord(p): i for p, i in ids.items() if len(p) == 1 and p != SPACE} | {32: ids[SPACE]}
        self.chars = np.full(max(single) + 1, -1, np.int64)
        self.chars[list(single)] = list(single.values())
        pairs = {
            ids[p[:k]] * n + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        order = np.argsort([-library.get_score(i) for i in range(n)], kind="stable")
        self.rank = np.empty(n, np.int64)
        self.rank[order] = np.arange(n)
        raw = [bytes([int(p[1:-1], 16)]) if byte[i] else p.replace(SPACE, " ").encode() if normal[i] else b"" for i, p in enumerate(pieces)]
        self.raw_length = np.array([len(r) for r in raw])
        self.raw_start = np.cumsum(self.raw_length) - self.raw_length
        self.raw = np.frombuffer(b"".join(raw), np.uint8)

    def _symbols(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A piece for each character, or one for each of its bytes, and how many each
        part has."""
        points = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
        length = np.array([len(p) for p in parts], np.int64)
        piece = np.where(points < len(self.chars), self.chars[np.minimum(points, len(self.chars) - 1)], -1)
        unknown = np.flatnonzero(piece < 0)
        if len(unknown):
            raw = [chr(c).encode("utf-8", "replace") for c in points[unknown].tolist()]
            width = np.ones(len(points), np.int64)
            width[unknown] = [len(r) for r in raw]
            length = np.add.reduceat(width, np.cumsum(length) - length)
            piece = np.repeat(piece, width)
            piece[piece < 0] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return piece, length

    def _merge(self, piece: np.ndarray, length: np.ndarray, salt: np.ndarray | None, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge words of ``length`` symbols each, which lie one after the other. Returns
        their pieces, the number of each word's, and the marks of the merges made. With
        ``salt``, one number for each word, candidates are skipped."""
        words = len(length)
        owner = np.repeat(np.arange(words), length)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(length) - length, length)

        def candidates(at):
            """Order of merging the pieces at ``at`` with the next, lowest first, and the
            piece that makes."""
            key = piece[at] * self.size + piece[at + 1]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            makes = self.merged[slot]
            good = self.keys[slot] == key
            if salt is not None:
                good &= ~_skipped(salt[owner[at]], _mark(key, place[at]), limit)
            return np.where(good, self.rank[makes], NONE), makes

        order = np.full(len(piece), NONE)
        makes = np.zeros(len(piece), np.int64)
        pairs = np.flatnonzero(owner[:-1] == owner[1:])
        order[pairs], makes[pairs] = candidates(pairs)
        done, made = [], []
        while len(piece):
            start = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.minimum.reduceat(order, start)
            size = np.diff(np.append(start, len(piece)))
            live = np.repeat(best < NONE, size)
            if not live.all():
                done.append((owner[~live], piece[~live]))
                piece, owner, place, order, makes = (x[live] for x in (piece, owner, place, order, makes))
                size, best = size[best < NONE], best[best < NONE]
                if not len(piece):
                    break
            hits = np.flatnonzero(order == np.repeat(best, size))  # the leftmost of equals
            hits = hits[np.concatenate(([True], owner[hits][1:] != owner[hits][:-1]))]
            if salt is None:
                made.append((owner[hits], _mark(piece[hits] * self.size + piece[hits + 1], place[hits])))
            piece[hits] = makes[hits]
            keep = np.ones(len(piece), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))
            piece, owner, place, order, makes = (x[keep] for x in (piece, owner, place, order, makes))
            changed = np.concatenate((at, at[at > 0] - 1))
            order[changed] = NONE
            changed = changed[changed < len(piece) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            order[changed], makes[changed] = candidates(changed)
        owner, piece = _by_owner(done, np.int64)
        return piece.astype(np.int32), np.bincount(owner, minlength=words), _by_owner(made, np.uint64)[1]

    def _merge_all(self, piece: np.ndarray, length: np.ndarray, words: np.ndarray, salt: np.ndarray | None = None, limit: int = 0):
        """Merge each of ``words``, numbers of words that lie one after the other in
        ``piece``, a few of similar length at a time. Returns all pieces, where each word's
        start and how many it has, then all marks and where each word's start."""
        first = np.cumsum(length) - length
        order = np.argsort(length[words], kind="stable")
        ends = np.flatnonzero(np.diff(np.cumsum(length[words[order]]) // TOGETHER_SYMBOLS)) + 1
        pieces, counts, marks = [np.empty(0, np.int32)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for some in np.split(order, ends):
            own = words[some]
            p, c, m = self._merge(piece[_spans(first[own], length[own])], length[own], None if salt is None else salt[some], limit)
            pieces.append(p), counts.append(c), marks.append(m)
        count, start, start_marks = (np.empty(len(words), np.int64) for _ in range(3))
        sizes = np.concatenate(counts)
        merges = length[words[order]] - sizes
        count[order], start[order], start_marks[order] = sizes, np.cumsum(sizes) - sizes, np.cumsum(merges) - merges
        return np.concatenate(pieces), start, count, np.concatenate(marks), start_marks

    def encode(self, texts: list[str], keys: list[str] | None = None, dropout: float = 0.0, seed: int = 0) -> list[np.ndarray]:
        """The piece ids of each text. ``keys`` tell equal texts apart that are to be
        segmented in different ways."""
        out: list[np.ndarray] = []
        keys = keys or [""] * len(texts)
        first = 0
        while first < len(texts):
            last, total = first, 0
            while last < len(texts) and (last == first or total + len(texts[last]) <= TOGETHER_CHARS):
                total += len(texts[last])
                last += 1
            out += self._encode(texts[first:last], keys[first:last], dropout, seed)
            first = last
        return out

    def _encode(self, texts: list[str], keys: list[str], dropout: float, seed: int) -> list[np.ndarray]:
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        used = [np.array([known[p] for p in PARTS.findall(" " + text)] if text else [], np.int64) for text in texts]
        if not known:
            return [np.empty(0, np.int32) for _ in texts]
        symbols, length = self._symbols(list(known))
        pieces, start, count, marks, start_marks = self._merge_all(symbols, length, np.arange(len(known)))
        words = np.concatenate(used)
        first, many = start[words], count[words]
        if dropout:
            limit = int(dropout * (1 << 32))
            salt = np.concatenate([_salts(_draw(seed, f"{key}\n{text}"), len(u)) for key, text, u in zip(keys, texts, used)])
            merges = length - count
            again = np.concatenate([
                at + _any_skipped(salt[at : at + TOGETHER_WORDS], marks, start_marks[some], merges[some], limit)
                for at in range(0, len(words), TOGETHER_WORDS)
                for some in [words[at : at + TOGETHER_WORDS]]
            ])
            other, other_start, many[again], _, _ = self._merge_all(symbols, length, words[again], salt[again], limit)
            first[again] = other_start + len(pieces)
            pieces = np.concatenate((pieces, other))
        ends = np.cumsum([len(u) for u in used])
        return [pieces[_spans(first[e - len(u) : e], many[e - len(u) : e])] for u, e in zip(used, ends)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids were made from."""
        return self.raw[_spans(self.raw_start[ids], self.raw_length[ids])].tobytes()[1:].decode("utf-8", "replace")


def _draw(seed: int, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8, key=str(seed).encode()).digest(), "little")


def _salts(draw: int, n: int) -> np.ndarray:
    """A number for each of the ``n`` words of a text."""
    return _mixed(np.uint64(draw) ^ np.arange(1, n + 1, dtype=np.uint64) * _M1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    return (x ^ (x >> np.uint64(27))) * _M3


def _mark(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Tells a candidate merge from all others in its word."""
    return key.astype(np.uint64) * _M1 + place.astype(np.uint64) * _M3


def _skipped(salt: np.ndarray, mark: np.ndarray, limit: int) -> np.ndarray:
    """Whether dropout skips the candidates with these marks."""
    return (_mixed(salt ^ mark) >> np.uint64(32)) < np.uint64(limit)


def _any_skipped(salt: np.ndarray, marks: np.ndarray, start: np.ndarray, merges: np.ndarray, limit: int) -> np.ndarray:
    """The words of which dropout skips at least one of the merges made without it. All
    others come out as without dropout."""
    owner = np.repeat(np.arange(len(salt)), merges)
    return np.unique(owner[_skipped(salt[owner], marks[_spans(start, merges)], limit)])


def _by_owner(parts: list[tuple[np.ndarray, np.ndarray]], dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All owners and values, those of one owner next to each other and in their order."""
    owner = np.concatenate([np.empty(0, np.int64), *(o for o, _ in parts)])
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate([np.empty(0, dtype), *(v for _, v in parts)])[order]


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of several spans, one span after the other."""
    total = int(length.sum())
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(total)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (id, copy, text) with ``number``, which counts equal rows from 0."""
    keys = rows.select("id", "copy", F.xxhash64("text").alias("hash"))
    repeated = saved(keys.groupBy("id", "copy", "hash").count().filter("count > 1").select(*[F.col(c).alias(f"__{c}") for c in keys.columns]), "repeated-rows")
    if repeated.isEmpty():
        return rows.withColumn("number", F.lit(0))
    match = F.col("id").eqNullSafe(F.col("__id")) & F.col("copy").eqNullSafe(F.col("__copy")) & (F.xxhash64("text") == F.col("__hash"))
    counted = rows.join(repeated, match, "left_semi").groupBy("id", "copy", "text").count()
    each = counted.select("id", "copy", "text", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("number"))
    return rows.join(repeated, match, "left_anti").withColumn("number", F.lit(0)).unionByName(each.repartition("id", "copy", "number"))


def with_tokens(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    copy_col: str | None = None,
) -> DataFrame:
    """Token ids of every whole text, checked by decoding them.

    Returns ``id_col``, ``token_ids``, ``n_tokens`` and ``decoded_sha256``, the checksum of
    the text that the ids decode to. Null and empty texts have no tokens. Repeated rows
    are segmented each in its own way. Where ``docs`` already numbers them, ``copy_col``
    names that column, which saves telling them apart.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model.value)
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text").to_pylist()
            keys = [f"{i} {c} {n}" for i, c, n in zip(*(batch.column(k).to_pylist() for k in ("id", "copy", "number")))]
            tokens = codec.encode(texts, keys, dropout, seed)
            digests = [hashlib.sha256(codec.decode(t).encode()).hexdigest() for t in tokens]
            length = np.array([len(t) for t in tokens], np.int64)
            offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            flat = pa.array(np.concatenate(tokens) if tokens else np.empty(0, np.int32), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(offsets, flat), pa.array(length), pa.array(digests, pa.string())],
                ["id", "token_ids", "n_tokens", "decoded_sha256"],
            )

    copy = (F.col(copy_col) if copy_col else F.lit(0)).cast("bigint").alias("copy")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), copy, whole(text_col).alias("text"))
    rows = _numbered(rows) if dropout else rows.withColumn("number", F.lit(0))
    return rows.mapInArrow(run, "id bigint, token_ids array<int>, n_tokens bigint, decoded_sha256 string").withColumnRenamed("id", id_col)
