"""Score histograms against a brute-force binning, on scored rows built here:
one class with a single repeated score (every row in bin 1, no density),
the other spread with its maximum in the closed last bin."""

from __future__ import annotations

import random

from courtline.plans.diagnostics import score_histogram


def _brute(rows, bins=30):
    out = {}
    for y in {y for y, _ in rows}:
        ps = [p for yy, p in rows if yy == y]
        lo, hi = min(ps), max(ps)
        width = (hi - lo) / bins
        counts = [0] * bins
        for p in ps:
            if width <= 0:
                b = 1
            else:
                b = next(k for k in range(1, bins + 1)
                         if lo + (k - 1) * width <= p and (p < lo + k * width or k == bins))
            counts[b - 1] += 1
        for k in range(1, bins + 1):
            density = counts[k - 1] / (len(ps) * width) if width > 0 else None
            out[(y, k)] = (lo + (k - 1) * width, counts[k - 1], density)
    return out


def test_histogram_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(0, 0.4)] * 25 + [(1, round(rnd.uniform(0.2, 0.9), 3)) for _ in range(300)]
    rows.append((1, 0.9))
    got = {(r.y, r.bin): (r.lo_edge, r["count"], r.density)
           for r in score_histogram(spark.createDataFrame(rows, "y int, p double")).collect()}
    want = _brute(rows)
    assert got.keys() == want.keys()
    for k, (edge, count, density) in want.items():
        g_edge, g_count, g_density = got[k]
        assert abs(g_edge - edge) < 1e-12 and g_count == count, k
        assert (g_density is None) if density is None else abs(g_density - density) < 1e-9, k
    assert got[(0, 1)][1] == 25 and sum(got[(1, b)][1] for b in range(1, 31)) == 301
