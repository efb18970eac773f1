"""Text operators against brute force, round trips and held-out accuracy, on
small rows that hold nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from courtline.llm import (byte_bpe, license_scan, minhash_dedup, packing, quality, substring_dedup,
                           suffix_tree, url_filter)
from courtline.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, bucket int"


def prose(rng: random.Random, words: int) -> str:
    parts = ["ta", "ro", "min", "el", "sko", "ven", "i", "dar", "pu", "lo"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def frame(spark, texts, ids=None):
    """Made-up documents with two extra columns whose names operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), "x", 1)
                                  for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    base = [prose(rng, rng.randint(1, 160)) for _ in range(60)]
    near = []
    for text in base[:25]:
        for edits in (1, 2, 4, 9):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = prose(rng, 1)
            near.append(" ".join(words))
    return base + near + base[:5] + [None, "", " \n\t ", "One", "one", prose(rng, 20_000)]


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(200, 230)]
    parent = {n: n for pair in links for n in pair}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {n: root(n) for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_match_all_pairs(spark, corpus, block, monkeypatch):
    """A tiny block sends every group down the path of large groups."""
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    sets = []
    for text in corpus:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for _ in label:
        for i, j in combinations(range(len(sets)), 2):
            if label[i] != label[j] and sets[i] \
                    and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
        break
    got = {r["doc_id"]: r for r in minhash_dedup.near_duplicates(frame(spark, corpus)).collect()}
    assert [got[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(sets))] == label
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_near_duplicates_are_found_among_texts_of_one_template(spark):
    """All pages share a third of their shingles; only the edited copies are links."""
    rng = random.Random(12)
    template = [f"t{i}" for i in range(136)]
    pages = [template + [f"w{rng.random()}" for _ in range(122)] for _ in range(600)]
    for copied in range(0, 600, 60):
        edited = list(pages[copied])
        for at in (20, 90, 200):
            edited[at] = f"e{copied}"
        pages.append(edited)
    found = minhash_dedup.near_duplicates(frame(spark, [" ".join(p) for p in pages]))
    assert {r["doc_id"]: r["component_id"] for r in found.where("not kept").collect()} \
        == {600 + i: 60 * i for i in range(10)}


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    """The first two share 82 percent of their shingles, the third 75 percent with the first."""
    words = [f"w{i}" for i in range(1000)]
    texts = [" ".join("new" + w if i % (1000 // edits) == 9 else w for i, w in enumerate(words)) if edits else
             " ".join(words) for edits in (0, 20, 29)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(996)} for t in texts]
    shares = [len(sets[0] & s) / len(sets[0] | s) for s in sets[1:]]
    assert 0.8 < shares[0] < 0.85 and shares[1] < 0.8
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_byte_bpe_equals_the_reference_library_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    letters = "ab -_=.a\n\t  '!?éñß漢字🙂1230'sthe "
    texts = ["".join(rng.choice(letters) * rng.choice([1, 1, 2, 3, 7]) for _ in range(rng.randint(0, 14)))
             for _ in range(400)] + [None, "", "<|endoftext|>", "x" * 5000, "a  b   c \n \n d"]
    encoded = byte_bpe.encode(frame(spark, texts), path, offsets=True)
    for row in byte_bpe.decode(encoded, path).collect():
        text = texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text) and row["n_tokens"] == len(ids)
        assert bytes(row["decoded"]).decode() == text
        for i, a, b in zip(ids, row["starts"], row["ends"]):
            assert list(ranks)[i] in text[a:b].encode()


def test_repeated_passages_go_and_other_text_stays(spark):
    rng = random.Random(3)
    passage, short = prose(rng, 60), "All rights reserved."
    own = [prose(rng, 80) for _ in range(30)]
    texts = [f"{a[:200]} {passage} {a[200:]}\n{short}" for a in own[:20]] + own[20:] + [None, "", " "]
    got = {r["doc"]["doc_id"]: r for r in substring_dedup.remove_repeats(frame(spark, texts)).collect()}
    middle = " ".join(passage.split()[15:45])
    assert [middle in (got[i]["text"] or "") for i in range(20)] == [True] + [False] * 19
    for i, text in enumerate(own[:20]):
        assert text[:180] in got[i]["text"] and text[230:] in got[i]["text"] and short in got[i]["text"]
    assert all(got[i]["text"] == texts[i] and not got[i]["removed_words"] for i in [0, *range(20, 33)])


def test_chunk_edges_follow_the_content():
    text = prose(random.Random(5), 400).encode()
    tail = set(substring_dedup.digests(text, substring_dedup.cut(text)[0]))
    moved = b"zzz inserted words " + text
    assert len(tail & set(substring_dedup.digests(moved, substring_dedup.cut(moved)[0]))) >= len(tail) - 2


def test_suffix_tree_scores(spark, corpus):
    got = {r["doc_id"]: r for r in suffix_tree.score_documents(frame(spark, corpus)).collect()}
    tokens = [[*(t or "").lower().split(), "\n"] for t in corpus]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(corpus))]
    seen = Counter(t for words, out in zip(tokens, held) if not out for t in words)
    total = sum(seen.values())
    for i, words in enumerate(tokens):
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(words), total)
        assert row["n_known"] == sum(seen[w] > 0 for w in words)
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0


def test_suffix_tree_learns_what_follows_what(spark):
    """Each word here is told by the one before, which word counts cannot know."""
    cycle = "ab cd ef gh ij kl mn op".split()
    texts = [" ".join(cycle[(i + k) % 8] for k in range(60)) for i in range(200)]
    held = suffix_tree.score_documents(frame(spark, texts)).where("held_out").collect()
    assert held and all(r["score"] > 0.1 * r["base_score"] for r in held)


def test_suffix_tree_states_hold_distributions():
    data = [suffix_tree._stream(prose(random.Random(i), 50).encode().split()) for i in range(40)]
    runs = np.concatenate([suffix_tree._codes(np.frombuffer(d, np.uint8), 7) for d in data])
    levels = {}
    for length in range(7):
        keys, n = np.unique(runs & np.uint64((1 << 8 * (length + 1)) - 1), return_counts=True)
        levels[length] = (keys.astype(np.int64), n.astype(float))
    model = suffix_tree.SuffixAutomaton(levels)
    unseen = 256 - len(levels[0][0])
    total = (10.0 ** model.log10.astype(float)) @ np.array([1.0] * len(levels[0][0]) + [unseen])
    assert total == pytest.approx(np.ones(len(total)), abs=1e-3)
    # Cutting a text into segments changes nothing.
    assert model.scores([data[0] + b"".join(data)])[0] == pytest.approx(
        sum(model.log10[s, c] for s, c in _walk(model, data[0] + b"".join(data))), rel=1e-4)


def _walk(model, stream):
    state = 0
    for i, byte in enumerate(stream):
        symbol = model.symbol[byte]
        if i >= suffix_tree.CONTEXT_BYTES:
            yield state, symbol
        state = model.next[state, symbol]


def test_suffix_tree_uses_contexts_of_any_frequency(spark, monkeypatch):
    """Which contexts are frequent decides only where they are held, not the scores."""
    texts = [prose(random.Random(i), 40) for i in range(120)] + [None, "", "\u00e9t\u00e9 \u00df"]

    def scores(share):
        monkeypatch.setattr(suffix_tree, "FREQUENT_CONTEXT_SHARE", share)
        return {r["doc_id"]: r["score"] for r in suffix_tree.score_documents(frame(spark, texts)).collect()}
    whole = scores(0)
    for share in (1e-3, 1):
        assert scores(share) == pytest.approx(whole, rel=1e-4)


def test_url_rules_and_model(spark):
    cases = [
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://blog.EXAMPLE.com/en/1?x=/fr/", "blog.example.com", "/en/1", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/fr/1#x", "a.net", "/fr/1", "net/fr/", "block"),
        ("http://a.com", "a.com", "", None, None), ("no scheme", "", "", None, None),
        (None, "", "", None, None), ("", "", "", None, None),
    ]
    good = [f"https://news{i}.com/story/{i}" for i in range(300)]
    bad = [f"http://win-cash{i}.net/es/{i}" for i in range(300)]
    new = ["https://news7.org/story/9", "http://win-cash3.org/es/5"]
    urls = [c[0] for c in cases] + good + bad + new + new
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, score string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict or verdict is None
    assert [got[i]["verdict"] for i in range(len(urls) - 4, len(urls))] == ["allow", "block"] * 2
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_license_notices(spark, corpus):
    notices = {"apache": "Licensed under the Apache License, Version 2.0", "mit": "released under the MIT license.",
               "gpl": "This work is licensed under the GNU General Public License, version 3."}
    texts = corpus + [f"{corpus[0]}\n{n}\n{corpus[1]}" for n in notices.values()] + ["the rights of all people"]
    got = license_scan.scan_licenses(frame(spark, texts)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == \
        [(len(corpus) + i, 1, family) for i, family in enumerate(notices)]


def test_wrapped_headers_and_whole_licenses(spark, corpus):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    texts = corpus + [f"{corpus[0]}\n\n{n}\n\n{corpus[1]}" for n in (gpl, mit, bsd)] + [f"{corpus[0]}\n{gpl}\n{corpus[1]}"]
    got = license_scan.scan_licenses(frame(spark, texts)).collect()
    assert sorted((r["doc_id"] - len(corpus), r["paragraph"], r["family"]) for r in got) == \
        [(0, 2, "gpl"), (1, 2, "mit"), (2, 2, "bsd"), (3, 1, "gpl")]


def test_quality_separates_held_out_documents(spark):
    """Made-up junk: shouting, lists of links and stammering, among ordinary prose."""
    rng = random.Random(6)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "),
            lambda t: " ".join(w for w in t.split() for _ in range(6))]
    texts = [prose(rng, 90) if i % 3 else junk[i // 3 % 3](prose(rng, 90)) for i in range(600)]
    docs = frame(spark, [*texts, None, ""]).withColumn("good", F.lit("x")).withColumn("score", F.lit("y"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    kept = {r["doc_id"]: r["s"] >= 0.5 for r in docs.select(
        "doc_id", quality.quality_score(docs, labels).alias("s")).collect()}
    assert len(kept) == 602
    assert sum(kept[i] == (i % 3 > 0) for i in range(400, 600)) >= 198
    assert docs.where(quality.quality_score(docs, labels.limit(0)) < 1).count() == 0
    assert docs.limit(0).select(quality.quality_score(docs.limit(0), labels)).count() == 0


def test_tokens_hash_alike_wherever_they_stand():
    words = b"one two!! \xc3\xa9t\xc3\xa9 ... one\n!! two ||"
    found = quality.token_hashes(b"  " + words)
    names = ["one", "two", "!!", "ete", "...", "one", "!!", "two", "||"]
    assert len(found) == len(names)
    assert [[a == b for b in names] for a in names] == (found[:, None] == found).tolist()
    assert len(quality.token_hashes(b"")) == len(quality.token_hashes(b" \n")) == 0
    assert len(quality.token_hashes(b"ab " * 1_000_000)) in range(1_000_000, 1_000_004)


def test_views_teach_each_other(spark, monkeypatch):
    """All labelled junk shouts.  Unlabelled junk from the same source has links
    instead, which the text view can only learn from the page's source."""
    monkeypatch.setattr(quality, "PRIOR", 5.0)
    rng = random.Random(9)
    rows = []
    for i in range(900):
        text, bad = prose(rng, 60), i % 2 == 0
        if bad:
            text = text.upper().replace(" ", "!! ") if i < 400 else text.replace(" ", " | ")
        source = f"new{i}" if i >= 800 else "spam" if bad else f"web{i % 7}"
        rows.append((i, text, "en", source, 500))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")

    def gap():
        """By how much good pages of new sources score above junk there."""
        rows = docs.where("doc_id >= 800").select("doc_id", quality.quality_score(docs, labels).alias("s")).collect()
        return np.mean([r["s"] * (1 if r["doc_id"] % 2 else -1) for r in rows]) * 2
    together = gap()
    monkeypatch.setattr(quality, "ROUNDS", 0)
    assert together > 0.5 and together > gap() + 0.2


def test_whole_pipeline(spark, tmp_path):
    """Junk, a copy and a shared passage go; every other document is packed whole."""
    rng = random.Random(12)
    texts = [prose(rng, 120) for _ in range(200)]
    passage = prose(rng, 80)
    for i in range(40, 200, 4):
        texts[i] = texts[i].upper().replace(" ", "!! ")
    texts[1], texts[2] = f"{texts[1]} {passage}", f"{texts[2]} {passage}"
    docs = frame(spark, [*texts, texts[7]]).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 40 or i % 4 > 0)) for i in range(160)], "doc_id long, quality int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    packed = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(packed) == {i for i in range(200) if i < 40 or i % 4}
    assert packed[2] < packed[1] - 60
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "none" / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_packing(spark, corpus):
    rows = packing.pack(frame(spark, corpus), buckets=5, token_budget=1000).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(len((t or "").split()) + 1 for t in corpus)
    assert len({r["padded_tokens"] for r in rows}) <= 5
    assert len({(r["padded_tokens"], r["batch_id"], r["slot"]) for r in rows}) == len(rows)
    for (edge, _), n in Counter((r["padded_tokens"], r["batch_id"]) for r in rows).items():
        assert n == 1 or n * edge <= 1000
    assert all(r["n_tokens"] <= r["padded_tokens"] for r in rows)
    assert packing.pack(frame(spark, [])).count() == 0


def test_token_budget_holds_in_tokens(spark):
    library = packing.token_counts(frame(spark, ["one two", None, "漢字 漢字"] * 9),
                                   os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    tokens = {r["doc_id"]: r["n_tokens"] + 1 for r in library.collect()}
    rows = packing.pack_tokens(frame(spark, ["one two", None, "漢字 漢字"] * 9)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == tokens and tokens[0] == 3 and tokens[1] == 1
    assert all(r["padded_tokens"] == r["n_tokens"] for r in rows)


def test_bucket_edges_are_optimal():
    rng = np.random.default_rng(0)
    for _ in range(30):
        lengths = np.sort(rng.choice(60, 8, replace=False) + 1).astype(float)
        counts = rng.integers(1, 30, 8)

        def padded(edges):
            return sum(c * min(e for e in edges if e >= n) for n, c in zip(lengths, counts))
        best = min(padded([*e, lengths[-1]]) for k in range(3) for e in combinations(lengths[:-1], k))
        assert padded(packing.best_edges(lengths.tolist(), counts.tolist(), 3)) == best


def test_empty_and_repeated_rows(spark, corpus):
    none = frame(spark, [])
    assert minhash_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert suffix_tree.score_documents(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    twice = frame(spark, [corpus[0]] * 3 + [corpus[1]], [7, 7, None, None])
    assert minhash_dedup.near_duplicates(twice).count() == 4
    assert substring_dedup.remove_repeats(twice).count() == 4
    assert suffix_tree.score_documents(twice).count() == 4
    assert packing.pack(twice).count() == 4
    assert twice.where(F.col("doc_id").isNull()).count() == 2
