"""The manifest against a plain recursive one over small, odd documents."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courtline.llm import merkle_manifest as manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, position int, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, at):
    """The root over ``nodes`` and the siblings that node ``at`` meets."""
    met = []
    while len(nodes) > 1:
        run = nodes[at // 3 * 3:at // 3 * 3 + 3]
        met += run[:at % 3] + run[at % 3 + 1:]
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], met


@pytest.mark.parametrize("width", [None, 3])
def test_manifest_matches_a_recursive_one(spark, width, monkeypatch):
    """A tiny block width sends every tree through several tables."""
    if width:
        monkeypatch.setattr(manifest, "_WIDTH", width)
    sizes = {None: 5, "": 1, "a": 31, "ä": 4, "b": 28, "c": 1, "Z": 9}
    rows = [(100 * s - i, None if i == 2 else f"é {i}\n\nx" * (i % 4), ["en", None][i % 2], source, i or None, 1, "t")
            for s, (source, n) in enumerate(sizes.items()) for i in range(n)]
    found = {r[0]: r[1].replace("\n", "") if r[1] and r[0] % 2 else r[1] for r in rows}
    groups = {s: sorted(r for r in rows if r[3] == s) for s in
              sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    groups = {s: sorted(g, key=lambda r: r[0]) for s, g in groups.items()}
    leaves = {s: [leaf(r, r[1]) for r in g] for s, g in groups.items()}
    subroots = {s: climb(nodes, 0)[0] for s, nodes in leaves.items()}
    text = F.when(F.col("doc_id") % 2 != 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = {r["doc_id"]: r for r in manifest.check_documents(spark.createDataFrame(rows, SCHEMA), text).collect()}
    assert len(got) == len(rows)
    for k, (s, group) in enumerate(groups.items()):
        for i, row in enumerate(group):
            root, above = climb([*subroots.values()], k)
            changed = leaves[s][:i] + [leaf(row, found[row[0]])] + leaves[s][i + 1:]
            tops = [*subroots.values()]
            tops[k] = climb(changed, 0)[0]
            folded, r = climb(tops, 0)[0], got[row[0]]
            assert (r["leaf"], r["subroot"], r["root"]) == (leaves[s][i], subroots[s], root)
            assert r["proof_sha256"] == h(*climb(leaves[s], i)[1], *above)
            assert (r["folded_root"], r["verified"]) == (folded, folded == root)
    assert {r["verified"] for r in got.values()} == {True, False}


def test_single_and_repeated_and_no_documents(spark):
    row = (1, "a\nb", None, None, 3, 1, "t")
    one = manifest.check_documents(spark.createDataFrame([row], SCHEMA), F.col("text")).collect()
    assert [(r["leaf"], r["root"], r["proof_sha256"], r["verified"]) for r in one] == \
        [(leaf(row, row[1]), leaf(row, row[1]), h(), True)]
    twice = [row, row, (None, *row[1:])]
    assert manifest.check_documents(spark.createDataFrame(twice, SCHEMA), F.col("text")).where("verified").count() == 3
    assert manifest.check_documents(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
