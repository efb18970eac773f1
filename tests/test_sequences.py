"""Recurrent scoring: the batched UDF equals a one-sequence-at-a-time
forward pass, and the oldest-first option reverses the steps."""

from __future__ import annotations

import numpy as np
import pytest

from courtline.plans import sequences as sq


def _one_by_one(x, w):
    return np.vstack([sq.final_state(x[i:i + 1], w) for i in range(x.shape[0])])


@pytest.mark.parametrize("cell", ["tanh", "lstm", "gru"])
def test_udf_matches_single_sequence_pass(spark, cell):
    rng = np.random.default_rng(1)
    # Made-up sequences for the test: 7 games of 10 steps and 8 factors.
    x = rng.normal(size=(7, 10, 8))
    rows = [(f"g{i}", int(i % 2), [list(map(float, s)) for s in x[i]]) for i in range(7)]
    df = spark.createDataFrame(rows, "game_id string, home_win int, seq array<array<double>>")
    w = sq.seeded_weights(cell, seed=4)
    got = {r.game_id: np.array(r.state) for r in sq.with_final_state(df, w).collect()}
    want = _one_by_one(x, w)
    for i in range(7):
        assert np.allclose(got[f"g{i}"], want[i])
    rev = {r.game_id: np.array(r.state)
           for r in sq.with_final_state(df, w, oldest_first=True).collect()}
    assert np.allclose(rev["g0"], sq.final_state(x[:1, ::-1, :], w)[0])
    p = sq.score_sequences(df, w).collect()
    assert all(0.0 <= r.p <= 1.0 for r in p)


@pytest.mark.parametrize("cell, steps, gate_inputs, recurrent, hidden_bias, want", [
    # tanh(1) = 0.761594, then tanh(0 + 0.5 * 0.761594).
    ("tanh", [1, 0], [1], 0.5, [0], 0.363399),
    # Gates stand at one half: cell 0.380797, then 0.190399 + 0.482014 = 0.672412.
    ("lstm", [1, 2], [0, 0, 1, 0], 0, [0, 0, 0, 0], 0.293282),
    # A half-open reset gate halves the hidden bias of 2, so the new states
    # are tanh(1) and tanh(2), each mixed half and half with the old state.
    ("gru", [0, 1], [0, 0, 1], 0, [0, 0, 2], 0.672412),
])
def test_cells_match_hand_computed_states(cell, steps, gate_inputs, recurrent, hidden_bias, want):
    column = np.array(gate_inputs, float)[:, None]
    w = sq.RecurrentWeights(cell, column, np.full(column.shape, float(recurrent)), np.zeros(len(column)),
                            np.array(hidden_bias, float), np.ones(1), 0.0)
    got = sq.final_state(np.array(steps, float).reshape(1, -1, 1), w)
    assert got[0, 0] == pytest.approx(want, abs=1e-5)
