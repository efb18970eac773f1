"""Packing into full sequences against the tokenizer, the pieces' own laws and
the least number of sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm import complement_packing as packing

SCHEMA = "doc_id long, text string, offset long, length int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 5, 5) for i, t in enumerate(texts)], SCHEMA)


def test_sequences_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["one", "Über", "漢字", "\n", "it's", "42"], k=rng.randint(0, 90)))
             for _ in range(300)] + [None, "", "<|endoftext|>", "word " * 3000, "x" * 700] + ["same"] * 40
    docs = frame(spark, texts).repartition(5)
    placed = packing.place(packing.tokenized_pieces(docs, path, 64), 64)
    rows = sorted(placed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    whole, at = {i: [] for i in range(len(texts))}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == len(whole[r["doc_id"]])
        assert r["length"] == 64 or r["piece"] == 0
        whole[r["doc_id"]] += ids
        at.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], ids))
    for i, text in enumerate(texts):
        assert whole[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    packed = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(placed).collect()}
    for sequence, parts in at.items():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert packed[sequence] == [x for p in parts for x in p[2]] and len(packed[sequence]) <= 64
    assert len(at) <= 1.01 * sum(map(len, whole.values())) / 64


@pytest.mark.parametrize("pieces", [
    {600: 5, 424: 5}, {700: 4, 300: 4, 24: 4}, {500: 3, 300: 3, 200: 3, 24: 3}, {512: 7}, {256: 9, 1024: 2},
    {600: 10 ** 12, 400: 10 ** 12, 24: 10 ** 12}, {1: 5000}, {341: 6, 342: 3}, {100: 92}])
def test_known_lengths_need_no_more_than_the_least(pieces):
    counts = np.zeros(1025, np.int64)
    for length, n in pieces.items():
        counts[length] = n
    rows = packing.slots(counts, 1024)
    used = max(sequence + copies for _, _, _, copies, sequence, _ in rows)
    least = -(-sum(length * n for length, n in pieces.items()) // 1024)
    assert used == (10 if pieces == {100: 92} else least)


def test_slots_cover_each_piece_once_and_waste_little():
    rng = np.random.default_rng(3)
    for _ in range(20):
        lengths = np.minimum(rng.geometric(rng.choice([0.002, 0.01, 0.05]), 3000), 1024)
        counts = np.bincount(lengths, minlength=1025)
        taken, room = np.zeros(1025, np.int64), {}
        for length, first, last, copies, sequence, offset in packing.slots(counts, 1024):
            assert first == taken[length] and (last - first + 1) % copies == 0
            taken[length] = last + 1
            for n in range(last - first + 1):
                room.setdefault(sequence + n % copies, []).append((offset + n // copies * length, length))
        assert (taken == counts).all()
        for parts in room.values():
            parts.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 1024
        assert len(room) <= -(-lengths.sum() // 1024) + 1


def test_endless_white_space_and_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)) as f:
        encoder = packing.Encoder(f.read())
    for text in (" " * 100_000, "\n " * 50_000, " " * 2_000_000, "a" * 99_999):
        ids = np.frombuffer(encoder.encode(text), "<u4")
        assert "".join(encoder.slow.decode(ids.tolist())) == text


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    assert packing.place(packing.tokenized_pieces(frame(spark, []), path)).count() == 0
