"""Keep good documents with two classifiers that teach each other.

One model reads the text: its words, the runs of symbols between them, and
pairs of neighbouring ones.  The other sees only the page's metadata: source,
language and stated size.  Both are naive Bayes models on hashed features, so
they are nothing but counts by class.

Both start from labelled documents.  In every round each model judges all
documents, and those it is sure about add to the counts of the other model.
Whether a model is sure is decided by its calibrated probability, from labelled
documents that neither has learned from.  The same documents finally weigh the
two views against each other.

At most ``MAX_LABELLED`` labelled documents take part, chosen by a hash of
their id; all others count as unlabelled.  Counts are added up in Spark, and
only their sums, one for each class and feature bucket, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import corpus_table, sliced, stored
from courtline.llm.words import mix, to_bytes

MAX_LABELLED = 20_000
ROUNDS = 2
CONFIDENT = 0.98
BUCKETS = 1 << 16
#: Occurrences that a bucket is given before any are seen, so that rare words say little.
PRIOR = 50.0
TEXT, METADATA = 0, 1
#: Columns of ``view_scores`` for each view.
_SCORES = [[0, 1], [2]]
_COLUMNS = ["text", "source", "lang", "n_chars"]
_MASK, _NEXT = np.uint64(BUCKETS - 1), np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = 1 << 20
#: White space, then the bytes of words, then all other signs.
_KINDS = np.array([0 if bytes([b]).isspace() else 1 if b >= 0x80 or bytes([b]).isalnum() else 2
                   for b in range(256)], np.int8)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2 ** 64, and their inverses."""
    base = int(_NEXT)
    factors = np.full((2, _SEGMENT), np.uint64(1))
    factors[0, 1:], factors[1, 1:] = _NEXT, np.uint64(pow(base, -1, 1 << 64))
    return tuple(np.cumprod(factors, axis=1))


def token_hashes(data: bytes) -> np.ndarray:
    """Hashes of a text's tokens: its words, and runs of other signs without white space.

    Each token is hashed as a polynomial of its bytes, all at once from sums
    over the whole text.  Texts are read in segments of ``_SEGMENT`` bytes; a
    token across their edge counts as two.
    """
    up, down = _powers()
    found = [np.zeros(0, np.uint64)]
    for at in range(0, len(data), _SEGMENT):
        part = np.frombuffer(data, np.uint8, min(_SEGMENT, len(data) - at), at)
        kinds = _KINDS[part]
        starts = np.flatnonzero(np.diff(kinds, prepend=np.int8(0)))
        if len(starts):
            sums = np.add.reduceat((part + np.uint64(1)) * up[:len(part)], starts) * down[starts]
            found.append(mix(sums[kinds[starts] > 0]))
    return np.concatenate(found)


def text_features(text: str | None) -> np.ndarray:
    """Buckets of a text's tokens and of its pairs of neighbouring tokens.

    Tokens that repeat one of the two before them also count in bucket 0,
    whatever they are.
    """
    words = token_hashes(to_bytes(text))
    again = np.count_nonzero((words[2:] == words[1:-1]) | (words[2:] == words[:-2]))
    return (np.concatenate([words, mix(words[:-1] * _NEXT + words[1:]), np.zeros(again, np.uint64)])
            & _MASK).astype(np.int64)


@lru_cache(maxsize=100_000)
def _bucket(value: str) -> int:
    return xxhash.xxh3_64_intdigest(to_bytes(value)) % BUCKETS


def metadata_features(source: str | None, lang: str | None, size: int | None) -> np.ndarray:
    """Buckets of a page's source, language, both together, and magnitude."""
    values = [f"source {source}", f"lang {lang}", f"both {source} {lang}", f"size {(size or 0).bit_length()}"]
    return np.array([_bucket(v) for v in values])


def _features(rows: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both views of each row of ``_COLUMNS``."""
    for text, source, lang, size in rows:
        yield text_features(text), metadata_features(source, lang, size)


class Logistic:
    """Logistic regression on standardised features, fitted by Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1e-3):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        self.weights = np.zeros(z.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            slope = z.T @ (p - y) / len(y) + ridge * self.weights
            curve = (z * (p * (1 - p))[:, None]).T @ z / len(y) + ridge * np.eye(z.shape[1])
            self.weights -= np.linalg.solve(curve, slope)

    def probability(self, x: np.ndarray) -> np.ndarray:
        logit = (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """For each view and bucket, how much more frequent it is in good documents.

    ``counts`` has a view, a class and a bucket axis.  ``PRIOR`` is added to
    each class in proportion to its size.
    """
    total = counts.sum(2, keepdims=True) + 1.0
    shares = (counts + PRIOR * total / total.mean(1, keepdims=True)) / total
    return np.log(shares[:, 1] / shares[:, 0])


def view_scores(ratios: np.ndarray, rows: list) -> np.ndarray:
    """How good each row looks in both views, 0 for an empty text.

    The text has its mean log ratio and the weight of its bad parts, which a
    long good part would hide in the mean; the metadata have their mean.
    """
    scores = np.zeros((len(rows), 3))
    for score, (text, metadata) in zip(scores, _features(rows)):
        if len(text):
            found = ratios[TEXT][text]
            score[:2] = found.mean(), np.sqrt((np.minimum(found, 0) ** 2).mean())
        score[2] = ratios[METADATA][metadata].mean()
    return scores


def _rows(batch: pa.RecordBatch) -> list:
    return list(zip(*(batch.column(c).to_pylist() for c in _COLUMNS)))


def _counted(docs: DataFrame, teach) -> np.ndarray:
    """Feature counts by view and class over all rows of ``docs``.

    ``teach(batch, rows)`` gives for each row the class that it has for either
    view, -1 for none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, BUCKETS), np.int64)
        for batch in sliced(batches):
            rows = _rows(batch)
            classes = teach(batch, rows)
            taught = np.flatnonzero((classes >= 0).any(1))
            for row, views in zip(taught, _features([rows[i] for i in taught])):
                for view, x in enumerate(views):
                    if classes[row, view] >= 0:
                        np.add.at(counts[view, classes[row, view]], x, 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.ravel()[found])], ["at", "n"])

    found = docs.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(4 * BUCKETS)
    counts[found["at"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return counts.reshape(2, 2, BUCKETS)


def _known_scores(known: DataFrame, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """View scores and labels of the bounded rows of ``known``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            scores = view_scores(ratios, _rows(batch))
            yield pa.RecordBatch.from_arrays([*map(pa.array, scores.T), batch.column("good")], ["a", "b", "c", "good"])

    found = known.mapInArrow(run, "a double, b double, c double, good int").toPandas()
    return found[["a", "b", "c"]].to_numpy(float), found["good"].to_numpy(float)


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit on ``labels`` (``doc_id``, ``quality`` 1 or 0) and return the
    probability that a row of ``docs`` is a good document, as an expression
    over its ``text``, ``source``, ``lang`` and ``n_chars``.

    Ids labelled both ways count as bad; null ids and labels are ignored.  A null
    text counts as empty, other nulls as values of their own.  Without examples
    of both kinds every row scores 1.  Other columns of ``docs`` may have any name.
    """
    docs = docs.select("doc_id", *_COLUMNS[:3], F.col("n_chars").cast("long").alias("n_chars"))
    chosen = labels.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("good")) \
        .orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED)
    chosen = stored(chosen, "quality-labels")
    known = stored(docs.join(F.broadcast(chosen), "doc_id"), "quality-examples")
    classes = {r["good"]: r["rows"] for r in known.groupBy("good").agg(F.count(F.lit(1)).alias("rows")).collect()}
    if len(classes) < 2:
        return F.lit(1.0)
    # Each fourth example of a class, by a hash of its id, is kept for calibration.
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0
    fit, rest = known.where(~held), known.where(held)
    if min(part.select("good").distinct().count() for part in (fit, rest)) < 2:
        fit = rest = known
    labelled = _counted(fit, lambda batch, rows: np.repeat(batch.column("good").to_numpy()[:, None], 2, 1))
    others, counts = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti"), labelled
    context = docs.sparkSession.sparkContext
    for _ in range(ROUNDS):
        ratios = log_ratios(counts)
        x, y = _known_scores(rest, ratios)
        shared = context.broadcast((ratios, [Logistic(x[:, own], y) for own in _SCORES]))

        def teach(batch: pa.RecordBatch, rows: list, shared=shared) -> np.ndarray:
            ratios, judges = shared.value
            scores = view_scores(ratios, rows)
            sure = [judge.probability(scores[:, own]) for own, judge in zip(_SCORES, judges)]
            classes = [np.where(p >= CONFIDENT, 1, np.where(p <= 1 - CONFIDENT, 0, -1)) for p in sure]
            return np.stack([classes[METADATA], classes[TEXT]], 1)
        counts = labelled + _counted(others, teach)

    ratios = log_ratios(counts)
    final = context.broadcast((ratios, Logistic(*_known_scores(rest, ratios))))

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, size: pd.Series) -> pd.Series:
        ratios, judge = final.value
        size = size.astype("Int64").astype(object).where(size.notna(), None)
        return pd.Series(judge.probability(view_scores(ratios, list(zip(text, source, lang, size)))))

    return score("text", "source", "lang", F.col("n_chars").cast("long"))


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, and whether they are good enough to keep."""
    docs = corpus_table(spark, root, "documents")
    score = quality_score(docs, corpus_table(spark, root, "labels"))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)
