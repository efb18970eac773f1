"""Source divergence against sums over the whole vocabulary, term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtline.llm import source_divergence as divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def by_terms(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        everywhere = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        p, q = shares(own), shares(everywhere)

        def f(a, b):
            return (a - b) ** 2 // (a + b)
        pairs = [(s, sum(f(p[t], r[t]) for t in kept)) for s, r in ((s, shares(c)) for s, c in groups.items() if s != source)]
        terms = [(t, f(p[t], q[t])) for t in kept if own[t] and p[t] > q[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [divergence._CELLS, 60])
def test_divergence_matches_sums_over_all_terms(spark, cells, monkeypatch):
    """Few cells a chunk split the vocabulary over many tasks."""
    monkeypatch.setattr(divergence, "_CELLS", cells)
    rng = random.Random(8)
    words = ["the", "The", "ÉTÉ", "été", "漢字", "x1y", "don't", "A-b", "zz", "é\x7fq", "_", "9"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rng.choices(words[i % 12:i % 12 + 18], k=rng.randrange(30))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "ä", None, ""]), "x", 1) for i in range(400)]
    rows += [(1, None, "en", "silent", "x", 1), (2, "only one", "fr", "a", "x", 1), (3, "", "fr", "b", "x", 1), rows[0]]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), 10, 3).collect()
    assert sorted(tuple(r) for r in got) == by_terms(rows, 10, 3)
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_stand_for_their_columns():
    rng = np.random.default_rng(1)
    counts, same = rng.integers(0, 3, (200, 4)), rng.integers(1, 9, 200)
    runs = divergence.run_length_columns(counts, same)
    columns = np.stack([np.repeat(values, np.diff(ends, prepend=0)) for ends, values in runs], 1)
    assert sorted(map(tuple, columns)) == sorted(map(tuple, np.repeat(counts, same, 0)))
    assert len(runs[int(counts.sum(0).argmin())][0]) == 3
