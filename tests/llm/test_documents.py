"""Every document operator against a plain version of its rule, on small made-up texts
that include nulls, empty and long texts, repeated rows and clashing column names."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from anemo.llm import fingerprints, licenses, line_dedup, mixing, near_duplicates, neighbours, repeats, sharding, tokens, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_lines string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "ra", "s", "vel", "dor", "pi")]


def made_up(seed, n):
    """n made-up words."""
    return " ".join(WORDS[int(hashlib.md5(f"{seed}-{i}".encode()).hexdigest(), 16) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = made_up("shared", 120)
    texts = {i: f"{made_up(i, 20 + i)}\nMenu \n{made_up(-i, 30)}" for i in range(1, 30)}
    texts |= {40: None, 41: "", 42: "\n\n", 43: "one", 44: texts[5], 45: texts[29].replace("kan", "kAn", 1) + " end", 46: " menu"}
    texts |= {50: "start " + shared, 51: shared + " stop é", 52: made_up("long", 4000), 53: "aaaa " * 300}
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "clash") for i, t in texts.items()]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_common_lines(docs, empty, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    count = collections.Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    got = {r["doc_id"]: r for r in line_dedup.drop_common_lines(docs).collect()}
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if not key(x) or count[key(x)] < 10]
        assert (got[r[0]]["text"], got[r[0]]["n_lines"], got[r[0]]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[46]["text"] == ""
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == docs.count() and all(0 <= r["copies"] <= 3 for r in mix)
    assert sorted(mix) == sorted(mixing.mix_sources(docs).collect())
    total = {(r["source_size"], r["target"]): 0 for r in mix}
    for r in mix:
        total[r["source_size"], r["target"]] += r["copies"] * r["size"]
    assert sum(t for _, t in total) == pytest.approx(sum(r["size"] for r in mix))
    assert all(abs(taken - target) <= 100 or size > 4000 for (size, target), taken in total.items())
    assert mixing.mix_sources(empty).count() == 0


def test_mix_of_few_documents_takes_the_best_choice(docs):
    """Against every choice of documents, each taken the rate's whole part or once more."""
    by_source = collections.defaultdict(list)
    for r in mixing.mix_sources(docs).collect():
        by_source[r["source_size"], r["target"]].append(r)
    for (total, target), of in by_source.items():
        rate = min(target / total, 3) if total else 0
        sums = {0}
        for r in of:
            whole = int(rate + 1e-12) * r["size"]
            sums = {s + whole + extra for s in sums for extra in {0, r["size"] if rate % 1 > 1e-9 else 0}}
        assert abs(sum(r["copies"] * r["size"] for r in of) - target) <= min(abs(s - target) for s in sums) + 1e-6


def test_shards(docs, empty):
    got = sharding.assign_shards(docs.unionByName(docs.limit(3)), 4).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(got) == docs.count() + 3 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    place = {r["doc_id"]: r["shard"] for r in got}
    assert place[5] == place[44] and place[40] == place[41]
    assert sharding.assign_shards(empty, 4).count() == 0


def test_near_duplicates(docs, empty, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = by_id(near_duplicates.near_duplicates(docs, words=3, percent=85))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert group[45] == 29 and near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty, rows):
    length, data = 60, {r[0]: (r[1] or "").encode() for r in rows}
    windows = collections.Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, length).collect()}
    for i, b in data.items():
        gone = {k + j for k in range(len(b) - length + 1) if windows[b[k : k + length]] > 1 for j in range(length)}
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(b) if k not in gone) and got[i]["n_removed"] == len(gone)
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)
    assert repeats.remove_repeats(empty).count() == 0


def test_passages_cut_at_any_place(spark):
    pool, pick = [made_up(f"pool{i}", 60) for i in range(4)], random.Random(5)
    texts = []
    for i in range(80):
        parts = [made_up(f"own{i}", pick.randrange(12))]
        for _ in range(pick.randrange(4)):
            source, begin = pick.choice(pool), pick.randrange(250)
            parts += [source[begin : begin + pick.randrange(40, 200)], made_up(f"gap{i}", pick.randrange(3))]
        texts.append("".join(parts))
    length = 60
    windows = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    got = by_id(repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), length))
    removed = 0
    for i, t in enumerate(texts):
        gone = {k + j for k in range(len(t) - length + 1) if windows[t[k : k + length]] > 1 for j in range(length)}
        assert got[i]["kept"].decode() == "".join(c for k, c in enumerate(t) if k not in gone)
        removed += len(gone)
    assert removed > 2000


def test_fingerprints(docs, empty, rows):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    for k, (i, text) in enumerate(order):
        half, following = len(text) // 2, order[(k + 1) % len(order)][1]
        edited = text[: len(text) - half] + following[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[5]["fingerprint"] == got[44]["fingerprint"] and got[52]["near_edited"] > 0.3 > got[52]["near_next"]
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_toxicity_finds_held_out_insults():
    # Insults and texts are made up for the test.
    toxic = [f"{made_up(i, 15)} you {('grobnik', 'fulzard')[i % 2]} {made_up(-i, 9)}" for i in range(120)]
    clean = [made_up(1000 + i, 25) for i in range(240)]
    model = toxicity.train(toxic[:80] + clean[:160], [1] * 80 + [0] * 160)
    found, alarms = model.scores(toxic[80:]) >= 0.3, model.scores(clean[160:]) >= 0.3
    assert found.mean() > 0.9 and alarms.mean() < 0.1
    assert model.scores(["grob-nik"])[0] > model.scores([""])[0]


def test_toxicity_without_labels_or_texts(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert {r["predicted"] for r in toxicity.with_scores(docs, toxicity.fit(docs, labels)).collect()} == {0}


def test_licences(spark, docs, empty):
    notices = [(100, "Released under the MIT License.\n" + made_up(1, 20)), (101, made_up(2, 9) + "\nLicensed under CC BY-NC 4.0.")]
    got = by_id(licenses.find_notices(docs.select("doc_id", "text").union(spark.createDataFrame(notices, "doc_id bigint, text string"))))
    assert got[100]["families"] == ["mit"] and got[101]["families"] == ["cc-by-nc-4.0"] and got[40]["families"] == []


def test_relatives_of_a_licence_are_not_taken_for_it(spark, docs):
    # Notices made up for the test.
    notices = {
        100: "This work is licensed under the GNU General Public License, version 2.",
        101: "This software is released under the BSD 2-Clause License.",
        102: "This work is licensed under the GNU General Public License, version 3.",
        103: "This software is released under the BSD 3-Clause License.",
    }
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(notices.items()), "doc_id bigint, text string"))
    got = by_id(licenses.find_notices(table))
    assert [got[i]["families"] for i in notices] == [["unknown"], ["unknown"], ["gpl-3.0"], ["bsd-3-clause"]]


def test_wrapped_and_double_notices(spark, docs):
    # Documents made up for the test, with the usual notices.
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files, to deal in it."
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    )
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    texts = {100: mit, 101: made_up(3, 30) + ".\n" + gpl, 102: both, 103: bsd, 104: bsd + "\n3. Neither the name of the holder may be used."}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    got = by_id(licenses.find_notices(table))
    assert [got[i]["families"] for i in texts] == [["mit"], ["gpl-3.0"], ["apache-2.0", "mit"], ["unknown"], ["bsd-3-clause"]]
    assert [got[i]["n_notices"] for i in (100, 101)] == [1, 1]


def test_neighbours_reach_the_wanted_recall(spark):
    import numpy as np

    x = np.random.default_rng(1).normal(size=(1200, 16))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<double>")
    got = collections.defaultdict(set)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, top=10).collect():
        got[r["query_id"]].add(r["vec_id"])
    hits = sum(len(got[i] & set(np.argsort(-(x @ x[i]) + 1e9 * (np.arange(1200) == i))[:10].tolist())) for i in range(0, 1200, 20))
    assert hits / 600 >= 0.9 and len(got) == 60


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_tokens_decode_to_the_text(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain, library = by_id(tokens.with_tokens(docs, path, dropout=0.0)), SentencePieceProcessor(model_file=path)
    dropped, again = (by_id(tokens.with_tokens(docs, path, dropout=0.2, seed=s)) for s in (1, 1))
    for i, text, *_ in rows:
        assert plain[i]["token_ids"] == library.encode(text or "")
        assert dropped[i] == again[i] and dropped[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert dropped[52]["n_tokens"] > plain[52]["n_tokens"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_dropout_is_drawn_for_every_occurrence(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        codec = tokens.Codec(file.read())
    whole, split = codec.encode(["of"])[0], codec.encode(["of " * 20_000], dropout=0.1)[0]
    assert len(whole) == 1
    assert 0.08 < 1 - np.mean(split == whole[0]) * len(split) / 20_000 < 0.2
    text = made_up("repeated", 200)
    table = spark.createDataFrame([(1, text)] * 3 + [(None, text)] * 2 + [(2, "one")], "doc_id bigint, text string")
    first, again = ([(r[0], tuple(r[1])) for r in tokens.with_tokens(table.repartition(n), path).collect()] for n in (1, 4))
    assert len(first) == 6 and len(set(first)) == 6 and len({ids for _, ids in first}) == 6
    assert set(first) == set(again)


def test_the_mix_numbers_its_copies(docs):
    plain, numbered = mixing.mixed(docs), mixing.mixed(docs, copy_col="copy")
    assert numbered.columns == [*docs.columns, "copy"]
    assert sorted(r[0] for r in numbered.collect()) == sorted(r[0] for r in plain.collect())
    assert numbered.groupBy("doc_id").agg(F.max("copy").alias("last"), F.count_distinct("copy").alias("n")).filter("last <> n").isEmpty()


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    """Made-up copies of one text, some edited so much that only other copies are near."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(160):
        words = list(rows[rng.randrange(len(rows))][1].split() if rows and i % 3 == 0 else base)
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[j : j + 3]) for j in range(len(t.split()) - 2)} for i, t in rows}
    want = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if want[b] < want[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    want[a], changed = want[b], True
    assert 1 < len(set(want.values())) < len(rows)
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in out.collect()} == want


def test_parity_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    for size in (0, 1, 40, 5000):
        common = draw.integers(0, 1 << 63, size).astype(np.uint64)
        for apart in (0, 1, 30, 900):
            one = np.unique(np.concatenate((common, draw.integers(0, 1 << 63, apart).astype(np.uint64))))
            other = np.unique(common)
            cells = near_duplicates.parity(one) ^ near_duplicates.parity(other)
            differ = int(np.unpackbits(cells.view(np.uint8)).sum())
            assert differ <= len(np.setxor1d(one, other))
            assert (differ == 0) or apart


def test_kernel_sums_shared_subsequences():
    letters = toxicity._letters()
    strings = [toxicity.codes(t, letters) for t in ("abcde", "ab-cde", "a.b cd", "xyz")]

    def plain(c):
        """Weight of every subsequence of four characters with at most three left out."""
        found = collections.Counter()
        for i in range(len(c)):
            for spread in range(3, 7):
                for a, b in ((a, b) for a in range(1, spread) for b in range(a + 1, spread)):
                    if i + spread < len(c) and c[i : i + spread + 1].all():
                        found[tuple(c[[i, i + a, i + b, i + spread]])] += toxicity.DISCOUNT ** (spread - 3)
        return found

    profiles = [plain(c) for c in strings]
    want = [[sum(w * q[k] for k, w in p.items()) for q in profiles] for p in profiles]
    assert np.allclose(toxicity._kernel(strings, toxicity._profile(strings), len(strings)), want)


def test_long_labelled_texts_train(spark):
    # Made-up insult, hidden in texts longer than a training stretch allows whole.
    rows = [(i, made_up(i, 300) + (" grobflegel" * 30 + " " + made_up(-i, 100) if i % 2 else "")) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, max_chars=len(rows[0][1]))
    assert model.scores(["grobflegel"])[0] > model.scores([made_up(99, 50)])[0]
