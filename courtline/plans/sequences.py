"""Scoring of matchup sequences with recurrent-network weights.

A game's sequence is ten steps of eight per-game factors (four away, four
home), newest first as the sequence table stores them; ``oldest_first``
reverses the steps so the network ends on the most recent game.  Cells are
a plain tanh recurrence, an LSTM or a GRU with 32 units, in the usual
stacked-gate weight layout (input, forget, cell, output gates for the LSTM;
reset, update, new for the GRU), followed by a linear head on the last
hidden state.

The forward pass is a pandas UDF: Arrow hands each task a batch of
sequences and numpy runs the recurrence for the whole batch at once, so the
Python cost is per batch, not per game.  Training recurrent networks is out
of scope; the job below pairs seeded recurrent weights with a linear head
fitted by MLlib on the training games' final states (a fixed-reservoir
readout), and any trained weights can be passed in their place.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.ordering import with_head_flag
from courtline.plans.cleaning import written_team_games
from courtline.plans.four_factors import matchup_sequences
from courtline.plans.stored import written

# The forward pass runs in Python workers; shipping this module's functions
# and weight class by value means executors need numpy and pandas, not this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIDDEN = 32
GATES = {"tanh": 1, "lstm": 4, "gru": 3}
TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class RecurrentWeights:
    cell: str
    w_ih: np.ndarray  # (gates * hidden, inputs)
    w_hh: np.ndarray  # (gates * hidden, hidden)
    b_ih: np.ndarray  # (gates * hidden,)
    b_hh: np.ndarray  # (gates * hidden,)
    head_w: np.ndarray  # (hidden,)
    head_b: float


def seeded_weights(cell: str, inputs: int = 8, hidden: int = HIDDEN,
                   seed: int = 0) -> RecurrentWeights:
    """Weights drawn uniformly from +-1/sqrt(hidden), the usual initial
    range for recurrent layers."""
    rng = np.random.default_rng(seed)
    k = 1.0 / np.sqrt(hidden)
    g = GATES[cell] * hidden

    def u(*shape):
        return rng.uniform(-k, k, size=shape)
    return RecurrentWeights(cell, u(g, inputs), u(g, hidden), u(g), u(g), u(hidden),
                            float(u(1)[0]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def final_state(x: np.ndarray, w: RecurrentWeights) -> np.ndarray:
    """Last hidden state for a batch ``x`` of shape (batch, steps, inputs)."""
    batch, steps, _ = x.shape
    hidden = w.w_hh.shape[1]
    h = np.zeros((batch, hidden))
    c = np.zeros((batch, hidden))
    for t in range(steps):
        gi = x[:, t, :] @ w.w_ih.T + w.b_ih
        gh = h @ w.w_hh.T + w.b_hh
        if w.cell == "tanh":
            h = np.tanh(gi + gh)
        elif w.cell == "lstm":
            i, f, g, o = np.split(gi + gh, 4, axis=1)
            c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
            h = _sigmoid(o) * np.tanh(c)
        else:
            ir, iz, inn = np.split(gi, 3, axis=1)
            hr, hz, hn = np.split(gh, 3, axis=1)
            r, z = _sigmoid(ir + hr), _sigmoid(iz + hz)
            n = np.tanh(inn + r * hn)
            h = (1.0 - z) * n + z * h
    return h


def with_final_state(seqs: DataFrame, w: RecurrentWeights,
                     oldest_first: bool = False) -> DataFrame:
    """Add ``state``: the network's last hidden state for each sequence."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(seq: pd.Series) -> pd.Series:
        if seq.empty:
            return pd.Series([], dtype=object)
        x = np.stack([np.stack(s) for s in seq]).astype(float)
        if oldest_first:
            x = x[:, ::-1, :]
        return pd.Series(list(final_state(x, w)))
    return seqs.withColumn("state", run("seq"))


def score_sequences(seqs: DataFrame, w: RecurrentWeights,
                    oldest_first: bool = False) -> DataFrame:
    """Home-win probability from the linear head on the last state."""
    head = F.array(*[F.lit(float(v)) for v in w.head_w])
    logit = F.aggregate(F.zip_with("state", head, lambda a, b: a * b), F.lit(w.head_b),
                        lambda acc, v: acc + v)
    return with_final_state(seqs, w, oldest_first).select(
        "game_id", "home_win", F.lit(w.cell).alias("cell"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("p"))


def fit_head(states: DataFrame, w: RecurrentWeights) -> RecurrentWeights:
    """Fit the linear head on training rows' final states (MLlib logistic
    regression); the recurrent weights stay as given."""
    data = states.select(array_to_vector("state").alias("features"),
                         F.col("home_win").cast("double").alias("label"))
    lr = LogisticRegression(regParam=0.0, maxIter=100).fit(data)
    return RecurrentWeights(w.cell, w.w_ih, w.w_hh, w.b_ih, w.b_hh,
                            lr.coefficients.toArray(), float(lr.intercept))


def sequence_model_scoring(spark: SparkSession, seqs: DataFrame,
                           cells=("tanh", "lstm", "gru"), seed: int = 0) -> DataFrame:
    """Per cell: seeded recurrent weights, a head fitted on the earlier 80%
    of games, and scores of the later games.

    Sequences and states are written, so that the split, the networks and the
    many passes of a fit read them in partitions of their size."""
    flagged = written(with_head_flag(written(seqs, "sequences"), ["game_date", "game_id"], TRAIN_FRACTION,
                                     name="train"), "sequence-split")
    out = None
    for cell in cells:
        w = seeded_weights(cell, seed=seed)
        states = with_final_state(flagged.filter("train"), w).select("state", "home_win")
        w = fit_head(written(states, "sequence-states"), w)
        test = flagged.filter("NOT train")
        scored = score_sequences(test, w).withColumn(
            "prediction", (F.col("p") > 0.5).cast("int"))
        out = scored if out is None else out.unionByName(scored)
    return out


def sequence_model_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    tg = written_team_games(spark, root)
    dates = tg.select("game_id", "game_date").distinct()
    seqs = matchup_sequences(tg).join(dates, "game_id")
    return sequence_model_scoring(spark, seqs)
