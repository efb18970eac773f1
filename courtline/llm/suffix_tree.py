"""Language-model scores from a probabilistic suffix tree.

The model predicts a text byte by byte.  A text is its lower-cased words
joined by single spaces, and one end mark.  The tree's nodes are all contexts
of up to ``CONTEXT_BYTES`` preceding bytes that training texts hold.  A
context has a distribution of its own when it passes a divergence test: the
log-likelihood ratio of its next bytes against the next shorter context must
exceed ``MIN_GAIN`` times the number of distinct next bytes.  Otherwise it
predicts as the shorter one does.

Each distribution is smoothed with the next shorter one (absolute
discounting), down to add-half counts over all bytes, so every text has a
positive probability.

Counting covers all training texts: each task counts its own byte runs and
words, and the counts are merged by key range.  The tree grows with the corpus,
so it is held in two parts.  Contexts above a fixed share of all positions are
few at any size; they become an automaton that every task holds and that reads
each byte once.  The rarer contexts below one of its states stay together in
one range of a distributed table.  Positions that may have a rarer context are
sent to that range, which returns by how much it changes each text's score.
Words are treated alike: frequent ones are broadcast, the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtline.llm.storage import corpus_table, sliced, stored
from courtline.llm.words import WordHashes, mix, split_words

CONTEXT_BYTES = 6
FREQUENT_CONTEXT_SHARE = 5e-6
MIN_GAIN = 3.0
DISCOUNT = 0.7
FREQUENT_WORD_SHARE = 1e-6

_END = b"\n"
_START = _END * CONTEXT_BYTES
_WORDS, _RUNS = 0, 1
_FLUSH_BYTES = 6_000_000
_FLUSH_WORDS = 400_000
_HELD_RUNS = 2_500_000
_OPEN_POSITIONS = 3_000_000
_OPEN_TEXTS = 16_000
_TEXT_NUMBERS = 1 << 15
_RANGE_RUNS = 2_000_000
_SEGMENT = 512


def _stream(words: list[bytes]) -> bytes:
    return _START + b" ".join(words) + _END


def _codes(data: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` bytes as one integer, first byte highest."""
    padded = np.append(data, np.zeros(8, np.uint8))
    runs = np.ndarray(max(0, len(data) - length + 1), ">u8", padded, strides=(1,))
    return runs.astype(np.uint64) >> np.uint64(8 * (8 - length))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, grouped by their place in the number."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _unpacked_counts(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one row of ``_by_range``."""
    return np.cumsum(_unpacked(keys)), _unpacked(counts)


def _spread(values: np.ndarray, ranges: int) -> np.ndarray:
    return (mix(values.astype(np.uint64)) % np.uint64(ranges)).astype(np.uint16)


def _range_order(part: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order by range, and by key in each."""
    order = np.argsort(keys)
    return order[np.argsort(part[order], kind="stable")]


def _by_range(part: np.ndarray, ranges: int, keys: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """Counts as one row per key range, so few rows carry many distinct keys.

    Each key is kept as its distance from the one before, which is small.
    """
    order = _range_order(part, keys)
    cuts = list(pairwise(np.searchsorted(part[order], np.arange(ranges + 1))))
    keys, counts = keys[order].astype(np.int64), counts[order].astype(np.int64)
    return {"part": pa.array(np.arange(ranges, dtype=np.int32)),
            "keys": pa.array([_packed(np.diff(keys[a:b], prepend=0)) for a, b in cuts], pa.binary()),
            "counts": pa.array([_packed(counts[a:b]) for a, b in cuts], pa.binary())}


def _counter(ranges: int):
    """Count words and byte runs of the texts of one task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, words, texts, size, held = WordHashes(), Counter(), [], 0, []

        def counted(kind, keys, counts):
            return pa.RecordBatch.from_pydict({"kind": pa.array(np.full(ranges, kind, np.int32)),
                                               **_by_range(_spread(keys, ranges), ranges, keys, counts)})

        def count_runs():
            runs = [_codes(np.frombuffer(t, np.uint8), CONTEXT_BYTES + 1) for t in texts]
            held.append(np.unique(np.concatenate(runs), return_counts=True))
            texts.clear()

        def flush_runs():
            yield counted(_RUNS, *_summed(*map(np.concatenate, zip(*held))))
            held.clear()

        def flush_words():
            yield counted(_WORDS, hashes.of(list(words)), np.fromiter(words.values(), np.int64, len(words)))
            words.clear()

        for batch in sliced(batches):
            for text in batch.column(0).to_pylist():
                tokens = split_words(text)
                words.update(tokens)
                words[_END] += 1
                texts.append(_stream(tokens))
                size += len(texts[-1])
                if size >= _FLUSH_BYTES:
                    count_runs()
                    size = 0
                    if sum(len(keys) for keys, _ in held) >= _HELD_RUNS:
                        yield from flush_runs()
                if len(words) >= _FLUSH_WORDS:
                    yield from flush_words()
        if texts:
            count_runs()
        if held:
            yield from flush_runs()
        if words:
            yield from flush_words()
    return count


def _merge(table: pa.Table) -> pa.Table:
    """Sum the counts of one key range over all tasks."""
    rows = zip(table.column("keys").to_pylist(), table.column("counts").to_pylist())
    keys, counts = map(np.concatenate, zip(*(_unpacked_counts(*row) for row in rows)))
    keys, total = _summed(keys, counts)
    kind = table.column("kind")[0].as_py()
    return pa.table({"kind": pa.array(np.full(len(total), kind, np.int32)), "key": keys, "n": total})


def corpus_counts(texts: DataFrame) -> DataFrame:
    """Counts over all ``texts`` (one string column): ``kind`` 0 for words and
    ends by hash, 1 for byte runs by their bytes; ``key``, ``n``."""
    ranges = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = texts.mapInArrow(_counter(ranges),
                               "kind int, part int, keys binary, counts binary")
    merged = partial.groupBy("kind", "part").applyInArrow(_merge, "kind int, key long, n long")
    return stored(merged, "suffix-tree-counts")


def _tree_nodes(runs: DataFrame, positions: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each context length the frequent contexts' next-byte counts.

    Keys hold the context and the next byte.  At most
    ``1 / FREQUENT_CONTEXT_SHARE`` contexts of each length are frequent;
    ``RareContexts`` holds all others.
    """
    least = FREQUENT_CONTEXT_SHARE * positions
    levels = {}
    for length in range(CONTEXT_BYTES + 1):
        key = F.col("key").bitwiseAND((1 << (8 * (length + 1))) - 1)
        counts = runs.groupBy(key.alias("key")).agg(F.sum("n").alias("n"))
        contexts = counts.groupBy(F.shiftright("key", 8).alias("context")) \
            .agg(F.sum("n").alias("total"), F.collect_list(F.struct("key", "n")).alias("next")) \
            .where(F.col("total") >= least)
        rows = contexts.select(F.inline("next")).toPandas().sort_values("key")
        levels[length] = (rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))
    return levels


def _interpolated(at: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How contexts mix their own counts with the next shorter context.

    ``at`` numbers the context of each seen next byte, ``lower`` is that byte's
    probability after the shorter context.  Returns the byte's own share, and
    for each context the weight of the shorter one's probabilities.
    """
    total, kinds = np.bincount(at, counts), np.bincount(at)
    gain = np.bincount(at, counts * np.log(counts / total[at] / lower))
    kept = gain > MIN_GAIN * kinds
    return kept[at] * (counts - DISCOUNT) / total[at], np.where(kept, DISCOUNT * kinds / total, 1.0)


class SuffixAutomaton:
    """The frequent contexts as a table of next states and log10 probabilities."""

    def __init__(self, levels: dict[int, tuple[np.ndarray, np.ndarray]]):
        root_keys, root_counts = levels[0]
        self.symbol = np.full(256, len(root_keys), np.int32)
        self.symbol[root_keys] = np.arange(len(root_keys))
        # Bytes never seen share the last column; each has the add-half probability.
        smoothed = np.append(root_counts + 0.5, 0.5) / (root_counts.sum() + 128)
        states = [np.zeros(1, np.int64)]
        probabilities = smoothed[None].astype(np.float32)
        for length in range(1, CONTEXT_BYTES + 1):
            keys, counts = levels[length]
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            # A context without its last byte must be a state, or no state leads here.
            before = np.searchsorted(states[-1], contexts >> 8)
            before[before == len(states[-1])] = 0
            known = states[-1][before] == contexts >> 8 if len(contexts) else before == 1
            row = np.cumsum(known) - 1
            keep = known[at]
            contexts, at, keys, counts = contexts[known], row[at[keep]], keys[keep], counts[keep]
            lower = probabilities[self._suffix(states, contexts, length)]
            column = self.symbol[keys & 255]
            own, rest = _interpolated(at, counts, lower[at, column])
            lower *= rest.astype(np.float32)[:, None]
            lower[at, column] += own.astype(np.float32)
            probabilities = np.concatenate([probabilities, lower])
            states.append(contexts)
        self.depth = np.repeat(np.arange(len(states), dtype=np.int8), [len(s) for s in states])
        self.log10 = np.log10(probabilities)
        self.next = self._transitions(states)

    @staticmethod
    def _suffix(states: list[np.ndarray], contexts: np.ndarray, length: int) -> np.ndarray:
        """State of each context's longest proper suffix that is a state."""
        out, open_ = np.zeros(len(contexts), np.int64), np.ones(len(contexts), bool)
        offsets = np.cumsum([0] + [len(s) for s in states])
        for shorter in range(length - 1, 0, -1):
            tail = contexts & ((1 << (8 * shorter)) - 1)
            at = np.searchsorted(states[shorter], tail)
            at[at == len(states[shorter])] = 0
            hit = open_ & (states[shorter][at] == tail) if len(states[shorter]) else open_ & False
            out[hit] = offsets[shorter] + at[hit]
            open_ &= ~hit
        return out

    def _transitions(self, states: list[np.ndarray]) -> np.ndarray:
        """Next state by state and symbol: the longest suffix that is a state."""
        offsets = np.cumsum([0] + [len(s) for s in states])
        table = np.zeros(self.log10.shape, np.int32)
        for length, contexts in enumerate(states):
            if length:
                rows = slice(offsets[length], offsets[length + 1])
                table[rows] = table[self._suffix(states, contexts, length)]
            if length < CONTEXT_BYTES:
                longer = states[length + 1]
                source = offsets[length] + np.searchsorted(contexts, longer >> 8)
                table[source, self.symbol[longer & 255]] = \
                    offsets[length + 1] + np.arange(len(longer))
        return table

    def read(self, streams: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each stream after its start marks, by frequent contexts.

        Also returns the positions whose whole context is not frequent: their
        places in the joined streams, and the numbers of their streams.
        Streams are cut into segments that advance together; a segment first
        reads the bytes of one context, after which its state is exact.
        """
        data = self.symbol[np.frombuffer(b"".join(streams), np.uint8)]
        sizes = np.array([len(s) for s in streams], np.int64) - CONTEXT_BYTES
        starts = np.cumsum(sizes + CONTEXT_BYTES) - sizes - CONTEXT_BYTES
        pieces = -(-sizes // _SEGMENT)
        text = np.repeat(np.arange(len(streams)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(sizes[text] - nth * _SEGMENT, _SEGMENT)
        order = np.argsort(-size, kind="stable")
        text, size, at = text[order], size[order], (starts[text] + nth * _SEGMENT)[order]
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        places, texts = [at[:0]], [text[:0]]
        for step in range(CONTEXT_BYTES + (int(size[0]) if len(size) else 0)):
            live = np.searchsorted(-size, CONTEXT_BYTES - step, side="left") \
                if step >= CONTEXT_BYTES else len(size)
            now, place = state[:live], at[:live] + step
            cell = now * self.next.shape[1] + data[place]
            if step >= CONTEXT_BYTES:
                total[:live] += self.log10.take(cell)
                rare = np.flatnonzero(self.depth.take(now) < CONTEXT_BYTES)
                places.append(place[rare])
                texts.append(text[rare])
            state[:live] = self.next.take(cell)
        return np.bincount(text, total, len(streams)), np.concatenate(places), np.concatenate(texts)

    def scores(self, streams: list[bytes]) -> np.ndarray:
        """log10 probability of each stream after its start marks."""
        return self.read(streams)[0]

    def states_after(self, contexts: np.ndarray) -> np.ndarray:
        """The longest frequent suffix of each whole context, as a state."""
        state = np.zeros(len(contexts), np.int64)
        for k in reversed(range(CONTEXT_BYTES)):
            symbol = self.symbol.take((contexts >> (8 * k)) & 255)
            state = self.next.take(state * self.next.shape[1] + symbol).astype(np.int64)
        return state


class RareContexts:
    """What the contexts too rare for the automaton add to its predictions.

    ``keys`` are distinct byte runs, a whole context and the next byte, with
    their ``counts``.  They must hold all runs below each automaton state that
    is asked for, so each longer context is counted in full.
    """

    def __init__(self, automaton: SuffixAutomaton, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.automaton, self.keys, counts = automaton, keys[order], counts[order]
        depth, self.p = self._frequent(self.keys)
        self.levels = []
        for length in range(1, CONTEXT_BYTES + 1):
            runs = np.flatnonzero(depth < length)
            pairs, first, at_pair = np.unique(self.keys[runs] & ((1 << 8 * (length + 1)) - 1),
                                              return_index=True, return_inverse=True)
            contexts, at = np.unique(pairs >> 8, return_inverse=True)
            lower = self.p[runs[first]]
            own, rest = _interpolated(at, np.bincount(at_pair, counts[runs], len(pairs)), lower)
            p = own + rest[at] * lower
            self.p[runs] = p[at_pair]
            self.levels.append((pairs, p, contexts, rest))

    def _frequent(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest frequent context, and the probability after it."""
        state = self.automaton.states_after(keys >> 8)
        logs = self.automaton.log10[state, self.automaton.symbol[keys & 255]]
        return self.automaton.depth[state], 10.0 ** logs.astype(np.float64)

    def changes(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability by all contexts over that by frequent ones."""
        depth, frequent = self._frequent(keys)
        at, seen = _found(self.keys, keys)
        p = frequent.copy()
        p[seen] = self.p[at[seen]]
        new = np.flatnonzero(~seen)
        for length, (pairs, known, contexts, rest) in enumerate(self.levels, 1):
            asked = new[depth[new] < length]
            at, hit = _found(contexts, (keys[asked] >> 8) & ((1 << 8 * length) - 1))
            p[asked[hit]] *= rest[at[hit]]
            at, hit = _found(pairs, keys[asked] & ((1 << 8 * (length + 1)) - 1))
            p[asked[hit]] = known[at[hit]]
        return np.log10(p / frequent)


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def fit_automaton(counts: DataFrame) -> SuffixAutomaton:
    """Build the frequent part of the tree from ``corpus_counts``."""
    runs = counts.where(F.col("kind") == _RUNS)
    positions = runs.agg(F.sum("n")).first()[0] or 0
    return SuffixAutomaton(_tree_nodes(runs, positions))


def _range_of(automaton: SuffixAutomaton, keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range that holds the rare contexts of each run."""
    return _spread(automaton.states_after(keys >> 8), ranges)


_TEXT = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
    ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
    ("rare", pa.list_(pa.int64()))])
_DEALT = pa.schema([("part", pa.int32()), *_TEXT, ("keys", pa.binary()),
                    ("counts", pa.binary()), ("texts", pa.binary())])
_ANSWERED = pa.schema([*_TEXT, ("changes", pa.list_(pa.float32()))])


def _batch(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with nulls in the columns that are not given."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


def _rare_runs(model, ranges: int):
    """Deal the runs whose whole context is rare to their ranges."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.value
        for batch in batches:
            keys, counts = (batch.column(name).to_numpy() for name in ("key", "n"))
            rare = automaton.depth[automaton.states_after(keys >> 8)] < CONTEXT_BYTES
            keys, counts = keys[rare], counts[rare]
            yield _batch(_DEALT, **_by_range(_range_of(automaton, keys, ranges), ranges, keys, counts))
    return deal


def _open_positions(automaton: SuffixAutomaton, first: int, keys: np.ndarray, texts: np.ndarray,
                    ranges: int) -> pa.RecordBatch:
    """Runs to look up among rare contexts, by range: each distinct run, how
    often it occurs, and the texts that it occurs in, numbered from ``first``."""
    run, distinct = pd.factorize(keys)
    part = _range_of(automaton, distinct, ranges)
    order = _range_order(part, distinct)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    texts = (np.sort(rank[run] * _TEXT_NUMBERS + texts) % _TEXT_NUMBERS).astype(np.int16)
    counts = np.bincount(run, minlength=len(distinct))
    ends = np.cumsum(np.bincount(part, counts, ranges)).astype(np.int64)
    return _batch(_DEALT, row=pa.array(np.full(ranges, first)),
                  texts=pa.array([_packed(texts[a:b]) for a, b in pairwise([0, *ends])], pa.binary()),
                  **_by_range(part, ranges, distinct, counts))


def _scorer(model, frequent, tokens: int, distinct: int, ranges: int):
    """Score texts by frequent words and contexts.

    Other words are returned by hash, and positions that may have a rarer
    context as rows of their own, for the range that holds such contexts.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, automaton = WordHashes(), model.value
        common, counts = frequent.value
        logs = np.log10((counts + 1.0) / (tokens + distinct + 1))
        first = row = TaskContext.get().partitionId() << 33
        open_keys, open_texts = [], []

        for batch in sliced(batches):
            base, known, lengths, rare, streams = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                words = split_words(text)
                streams.append(_stream(words))
                codes = hashes.of([*words, _END]).astype(np.int64)
                at, hit = _found(common, codes)
                base.append(float(logs[at[hit]].sum()))
                known.append(int(hit.sum()))
                lengths.append(len(codes))
                rare.append(codes[~hit])
            if not streams:
                continue
            scores, places, texts = automaton.read(streams)
            runs = _codes(np.frombuffer(b"".join(streams), np.uint8), CONTEXT_BYTES + 1)
            open_keys.append(runs[places - CONTEXT_BYTES].astype(np.int64))
            open_texts.append((texts + (row - first)).astype(np.int16))
            edges = np.cumsum([0] + [len(r) for r in rare]).astype(np.int32)
            rows = np.arange(row, row + len(streams))
            yield _batch(
                _DEALT, part=pa.array((rows % ranges).astype(np.int32)), row=pa.array(rows),
                doc_id=batch.column("doc_id"), held_out=batch.column("held_out"),
                n_tokens=pa.array(lengths, pa.int64()), n_known=pa.array(known, pa.int64()),
                base_score=pa.array(base, pa.float64()),
                score=pa.array(scores),
                rare=pa.ListArray.from_arrays(edges, pa.array(np.concatenate(rare))))
            row += len(streams)
            if row - first >= _OPEN_TEXTS or sum(map(len, open_keys)) >= _OPEN_POSITIONS:
                yield _open_positions(automaton, first, np.concatenate(open_keys),
                                      np.concatenate(open_texts), ranges)
                first, open_keys, open_texts = row, [], []
        if open_keys:
            yield _open_positions(automaton, first, np.concatenate(open_keys),
                                  np.concatenate(open_texts), ranges)
    return score


def _answerer(model):
    """Look up the open positions of one range, whose rare runs come first.

    Texts pass unchanged.  Each lookup becomes a row with the changes of the
    scores of the texts numbered from its ``row``.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, rare = [], None
        for batch in batches:
            texts = batch.filter(batch.column("n_tokens").is_valid())
            yield _batch(_ANSWERED, **{name: texts.column(name) for name in _TEXT.names})
            dealt, rows, changes = batch.filter(batch.column("keys").is_valid()), [], []
            for row, *packed in zip(*(dealt.column(name) for name in ("row", "keys", "counts", "texts"))):
                keys, counts = _unpacked_counts(*(data.as_py() for data in packed[:2]))
                if not row.is_valid:
                    runs.append((keys, counts))
                elif len(keys):
                    if rare is None:
                        none = np.zeros(0, np.int64)
                        rare = RareContexts(model.value, *map(np.concatenate, zip(*runs, (none, none))))
                        runs.clear()
                    rows.append(row.as_py())
                    texts = _unpacked(packed[2].as_py(), np.int16)
                    changes.append(np.bincount(texts, np.repeat(rare.changes(keys), counts)))
            edges = np.cumsum([0] + [len(c) for c in changes]).astype(np.int32)
            values = np.concatenate([np.zeros(0), *changes]).astype(np.float32)
            yield _batch(_ANSWERED, row=pa.array(rows, pa.int64()),
                         changes=pa.ListArray.from_arrays(edges, pa.array(values)))
    return answer


def _added(table: pa.Table) -> pa.Table:
    """Add up what all ranges change in the same texts, one row per text."""
    changes = [values.values.to_numpy() for values in table.column("changes")]
    total = np.zeros(max(map(len, changes)))
    for change in changes:
        total[:len(change)] += change
    return pa.table({"row": table.column("row")[0].as_py() + np.arange(len(total)), "change": total})


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on most documents and score all of them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A
    document is held out of training when the CRC-32 of its id, written as
    text, leaves remainder 2 modulo 7; a null id is trained on.  Returns one
    row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram log10 probability) and ``score`` (the
    suffix tree's log10 probability).  A null text is an empty one.  Without
    training texts every byte is equally unseen and both scores are finite.
    """
    spark = docs.sparkSession
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = docs.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), "text")
    counts = corpus_counts(docs.where(~F.col("held_out")).select("text"))
    automaton = spark.sparkContext.broadcast(fit_automaton(counts))

    words = counts.where(F.col("kind") == _WORDS).select("key", "n")
    distinct, tokens = words.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = words.where(F.col("n") >= max(1, FREQUENT_WORD_SHARE * tokens)) \
        .toPandas().sort_values("key")
    frequent = spark.sparkContext.broadcast(
        (common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    runs = counts.where(F.col("kind") == _RUNS).select("key", "n")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // _RANGE_RUNS))
    dealt = from_arrow_schema(_DEALT)
    answered = stored(
        runs.mapInArrow(_rare_runs(automaton, ranges), dealt)
        .union(docs.mapInArrow(_scorer(automaton, frequent, tokens, distinct, ranges), dealt))
        .repartitionById(ranges, "part").sortWithinPartitions("row")
        .mapInArrow(_answerer(automaton), from_arrow_schema(_ANSWERED)), "suffix-tree-scores")
    scored = answered.where(F.col("n_tokens").isNotNull()).drop("changes")
    seen = F.coalesce("n", F.lit(0))
    rest = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left") \
        .groupBy("row").agg(F.sum(F.log10((seen + 1) / F.lit(float(tokens + distinct + 1)))).alias("more"),
                            F.count("n").alias("found"))
    changes = answered.where(F.col("changes").isNotNull()).select("row", "changes") \
        .groupBy("row").applyInArrow(_added, "row long, change double")
    return scored.join(rest, "row", "left").join(changes, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("change", F.lit(0.0))).alias("score"))


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(corpus_table(spark, root, "documents"))
