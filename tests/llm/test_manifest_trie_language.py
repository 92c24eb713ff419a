"""Manifests, conversation tries and language identification against plain versions, on
small made-up rows with nulls, ties, repeated rows and clashing column names."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from anemo.llm import languages, merkle, tries


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest(spark, fanout):
    rows = [(i, None if i % 11 == 0 else f"g{i % 3}" if i < 80 else f"single{i}", "é" * (i % 4)) for i in range(83)]
    rows += [(5, "g2", "again"), (5, "g2", "again"), (None, "g2", None)]
    leaves = spark.createDataFrame(rows, "id long, name string, root string").withColumn("before", F.lit("clash"))
    leaves = leaves.withColumn("leaf", merkle.leaf_digest("id", "name", "root"))
    text = lambda f: "-" if f is None else f"{len(str(f).encode())}:{f}"
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, sha(*map(text, r))))
    subroots = {k: climb([n[2] for n in sorted(g)], fanout) for k, g in groups.items()}
    root = climb([subroots[k] for k in sorted(groups, key=lambda k: (k is not None, k or ""))], fanout)

    out = merkle.manifest(leaves, "name", "id", fanout=fanout).withColumn("up", merkle.folded("leaf", "proof")).cache()
    assert out.count() == len(rows)
    for r in out.collect():
        assert (r["subroot"], r["root"], r["up"], r["before"]) == (subroots[r["name"]], root, root, "clash")
    assert out.filter(merkle.folded(F.lit("0" * 64), "proof") == F.col("root")).isEmpty()


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(1, None, "text")], "id long, name string, text string").withColumn("leaf", merkle.leaf_digest("text"))
    r = merkle.manifest(one, "name", "id").first()
    assert r["leaf"] == r["subroot"] == r["root"] == sha("4:text") and r["proof"] == []
    assert merkle.manifest(one.limit(0), "name", "id").isEmpty()


def test_received_rows_are_checked(spark):
    docs = spark.createDataFrame([(i, "en", "a", "b" if i == 3 else "a") for i in range(20)], "doc_id long, lang string, text string, arrived string")
    out = merkle.check_received(docs, ["doc_id", "text"], {"text": "arrived"}, "lang", "doc_id")
    assert [r["doc_id"] for r in out.filter("NOT verified").collect()] == [3]


def plain_trie(conversations):
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = collections.Counter(n[:-1] for n in members if n)
    leaves, saved = collections.Counter(), collections.Counter()
    for n, of in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += n not in children
            saved[n[:d]] += (len(of) - 1) * len(n[-1][1].encode()) if n else 0
    for n, of in members.items():
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(n))
        yield min(of), len(n), min(members[n[:-1]]) if n else None, len(of), children[n], leaves[n], saved[n], sha(ends)


@pytest.mark.parametrize("band", [2, 3, 8])
def test_trie(spark, monkeypatch, band):
    monkeypatch.setattr(tries, "STRETCH", 5)
    monkeypatch.setattr(tries, "PIECE", 4)
    draw = random.Random(band)
    # Made-up turns; few different ones, so that conversations share openings of any length.
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["", "hé", "a, b"])) for _ in range(draw.randrange(7))] for c in range(60)}
    conversations |= {c: [("user", "same")] * 40 for c in range(100, 130)} | {200: [("user", "same")] * 35 + [("user", "end")] * 30}
    rows = [(c, t if t else None, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", 1))
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = tries.prefix_trie(turns, ids, band=band)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tries.prefix_trie(turns).isEmpty()
    r = tries.prefix_trie(turns, spark.createDataFrame([(7,), (10,), (7,)], "conv_id long")).collect()
    assert [tuple(x) for x in r] == [(7, 0, None, 2, 0, 1, 0, sha("7,10"))]


# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["tré", "sch", "ul"], "cc": ["ñan", "oi", "per"], "dd": ["wyx", "zut", "ek"], "ee": ["hum", "lo", "gra"]}


def sentence(draw, lang, words):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(words))


def test_languages(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, lang, draw.randrange(3, 60)), lang, "clash") for i, lang in enumerate(sorted(SYLLABLES) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = languages.fit(docs.filter("doc_id % 4 != 2"))
    extra = [(1000, None, None, ""), (1001, "", "aa", ""), (1002, "12 ... !", "bb", ""), (1003, sentence(draw, "cc", 200_000), "cc", ""), (1003, "ñan oi", "cc", "")]
    out = languages.with_languages(docs.unionByName(spark.createDataFrame(extra, docs.schema)), model).collect()
    assert len(out) == len(rows) + len(extra)
    for r in out:
        assert 0 <= r["score"] <= 1 and r["ambiguous"] == (r["score"] < 0.1)
        assert r["lang_pred"] == ("und" if r["doc_id"] in (1000, 1001, 1002) else r["lang"])


def test_margins_are_mean_weights():
    draw, gen = random.Random(2), np.random.default_rng(2)
    weights = gen.integers(-500, 500, (len(languages.LENGTHS) * languages.TABLE, 3)).astype(np.int32)
    model = languages.Model(["aa", "bb", "cc"], languages.codewords(3), weights, np.ones(3), np.ones((3, 3)))
    texts = ["", "x", sentence(draw, "bb", 30), sentence(draw, "cc", 100_000)]
    for text, got in zip(texts, model.margins(texts)):
        raw = f" {text} ".encode() if text else b" "
        total = np.zeros(3)
        for at in range(0, len(raw), languages.PIECE):
            piece = raw[at : at + languages.PIECE] + b"\0" * 4
            for i in range(len(piece) - 4):
                for k, length in enumerate(languages.LENGTHS):
                    packed = int.from_bytes(piece[i : i + length], "big")
                    total += weights[k * languages.TABLE + (packed * 2654435761 % 2**32 >> 17)]
        assert np.allclose(got, total / len(raw) / languages.UNIT)


@pytest.mark.parametrize("n", [2, 4, 7, 12])
def test_codewords_are_apart(n):
    codes = languages.codewords(n)
    apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(apart) >= max(1, codes.shape[1] // 4) and (np.abs(codes.sum(0)) < n).all()


def test_few_known_languages(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in languages.with_languages(docs, languages.fit(docs)).collect()} == {"und"}
    one = spark.createDataFrame([(1, "text", "aa"), (2, "?", "aa")], docs.schema)
    assert [r["lang_pred"] for r in languages.with_languages(one, languages.fit(one)).orderBy("doc_id").collect()] == ["aa", "und"]
    assert languages.with_languages(one.limit(0), languages.fit(one)).isEmpty()
