"""Pack documents into full training sequences by exact complements.

Texts become token ids, each closed by an end mark; only texts longer than a
sequence are cut.  Which lengths share a sequence is decided on the histogram
of piece lengths, which has at most ``capacity`` entries whatever the corpus:

1. From the longest piece on, the gap that a piece leaves is looked up among
   the lengths, pair sums and triple sums of the pieces still available.  A
   combination that fills the gap exactly is used as often as its lengths
   last.  Where three pieces can't reach, the longest that fits goes in first.
2. Pieces without an exact complement are packed best fit, longest first.

Pieces are then numbered within their length, and the number tells each piece
its sequence and its place there.  No piece is compared with another one.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from courtline.llm.storage import corpus_table, sliced, stored

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


_LONG_TEXT = 100_000


class Encoder:
    """Packed token ids by a byte-level BPE tokenizer file.

    ``tiktoken`` gives the same ids as ``tokenizers`` from the same vocabulary
    in a seventh of the time, but its splitter fails on endless white space, so
    very long texts take the slower way.
    """

    def __init__(self, model: str):
        self.slow = Tokenizer.from_str(model)
        self.slow.encode_special_tokens = True
        special = {token.content for token in self.slow.get_added_tokens_decoder().values()}
        byte = {character: b for b, character in enumerate(byte_characters())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in self.slow.get_vocab().items()
                 if token not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if len(text) > _LONG_TEXT:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(model: str) -> Encoder:
    """The worker's encoder, built once for all its tasks."""
    return Encoder(model)


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text, 0 for a null or empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path).to_str())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value).encode
        for batch in sliced(batches):
            counts = [len(encode(text or "")) // 4 for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                     end_id: int = END_ID) -> DataFrame:
    """Token ids of every whole text and its end mark, cut where they exceed ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``.  Returns per piece ``doc_id``,
    ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids`` (unsigned 32-bit integers, least byte first).  All
    pieces of a document but the first are full.  A null or empty text has the
    end mark alone; strings that look like special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path).to_str())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(shared.value).encode
        for batch in sliced(batches):
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                packed = encode(text or "") + end
                tokens = len(packed) // 4
                cuts = [0, *range(tokens - (tokens - 1) // capacity * capacity, tokens, capacity), tokens]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    ids.append(packed[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


class _Available:
    """Lengths that are left to pack, with an index of their pair sums."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.size = len(counts)
        #: For each sum, how many unordered pairs of available lengths have it.
        self.pairs = np.zeros(2 * self.size, np.int64)
        lengths = np.flatnonzero(counts)
        for i, a in enumerate(lengths):
            self.pairs[a + lengths[i:]] += 1

    def take(self, length: int, pieces: int) -> None:
        """Remove pieces, or put them back if ``pieces`` is negative."""
        before = self.left[length] > 0
        self.left[length] -= pieces
        now = self.left[length] > 0
        if before != now:
            others = np.flatnonzero(self.left)
            partners = np.append(others[others != length], length)
            self.pairs[length + partners] += 1 if now else -1

    def longest(self, most: int) -> int:
        """The longest available length up to ``most``, or 0."""
        found = np.flatnonzero(self.left[:most + 1])
        return int(found[-1]) if len(found) else 0

    def _has(self, lengths: list[int]) -> bool:
        return all(self.left[x] >= n for x, n in Counter(lengths).items())

    def _pair(self, total: int, *others: int) -> list[int]:
        """Two available lengths of this sum, the first one as long as can be."""
        if total < 2 or not self.pairs[total]:
            return []
        first = np.arange(min(total - 1, self.size - 1), (total - 1) // 2, -1)
        for a in first[(self.left[first] > 0) & (self.left[total - first] > 0)].tolist():
            if self._has([a, total - a, *others]):
                return [a, total - a]
        return []

    def exactly(self, gap: int) -> list[int]:
        """One, two or three available lengths that fill the gap, or nothing."""
        if self.left[gap]:
            return [gap]
        if pair := self._pair(gap):
            return pair
        first = np.arange(gap - 2, (gap - 1) // 3, -1) if gap > 2 else np.zeros(0, np.int64)
        for a in first[(self.left[first] > 0) & (self.pairs[gap - first] > 0)].tolist():
            if pair := self._pair(gap - a, a):
                return [a, *pair]
        return []


def exact_fills(counts: np.ndarray, capacity: int) -> tuple[list[tuple[int, list[int]]], np.ndarray]:
    """Full sequences as (copies, lengths), and the counts that are left.

    ``counts[n]`` is the number of pieces of length n.
    """
    available, fills = _Available(counts), []
    length = capacity
    while length := available.longest(length):
        chosen = [length]
        available.take(length, 1)
        gap = capacity - length
        while gap:
            found = available.exactly(gap) or [available.longest(gap)]
            if found == [0]:
                break
            for x in found:
                available.take(x, 1)
            chosen += found
            gap -= sum(found)
        if gap:
            for x in chosen:
                available.take(x, -1)
            length -= 1
            continue
        repeats = Counter(chosen)
        more = min(int(available.left[x]) // n for x, n in repeats.items())
        for x, n in repeats.items():
            available.take(x, more * n)
        fills.append((more + 1, chosen))
    return fills, available.left


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences as (copies, lengths): each piece, longest first, goes where
    the least room is left."""
    by_gap: dict[int, list[tuple[int, list[int]]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[length])
        while pieces:
            gap = min((g for g in by_gap if g >= length), default=None)
            if gap is None:
                # Equal pieces fill one new sequence after the other.
                each = min(capacity // length, pieces)
                copies, lengths, gap = pieces // each, [length] * each, capacity - each * length
                pieces -= copies * each
            else:
                copies, lengths = by_gap[gap].pop()
                used = min(copies, pieces)
                if used < copies:
                    by_gap[gap].append((copies - used, lengths))
                elif not by_gap[gap]:
                    del by_gap[gap]
                copies, lengths, gap = used, [*lengths, length], gap - length
                pieces -= used
            by_gap.setdefault(gap, []).append((copies, lengths))
    return [group for groups in by_gap.values() for group in groups]


def slots(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Rows of length, first and last number of a piece, copies of the sequence,
    first sequence and first offset: the copies take one piece each in turn,
    and then the next one beside it if the length repeats.
    """
    fills, left = exact_fills(counts, capacity)
    rows, numbered, sequence = [], Counter(), 0
    for copies, lengths in [*fills, *best_fit(left, capacity)]:
        offset = 0
        for length, repeats in sorted(Counter(lengths).items(), reverse=True):
            first = numbered[length]
            numbered[length] += copies * repeats
            rows.append((length, first, numbered[length] - 1, copies, sequence, offset))
            offset += length * repeats
        sequence += copies
    return rows


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` to pieces with a ``length``.

    Every length is from 1 to ``capacity``; other columns stay as they are.
    The pieces of a sequence follow each other without gaps from offset 0.
    Equal rows are pieces of their own.  The broadcast table of slots has a few
    rows for each length, however many pieces there are.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered, nth = lengths[order], np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task), pa.int32()), pa.array(nth)],
                [*batch.schema.names, "_task", "_nth"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    rows = stored(pieces.mapInArrow(numbered, f"{schema}, _task int, _nth long"), "packing-pieces")
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("_n").alias("n")).toLocalIterator():
        histogram[row["length"]] = row["n"]
    where = rows.sparkSession.createDataFrame(
        slots(histogram, capacity),
        "length long, _first long, _last long, _copies long, _sequence long, _offset long")
    offsets = tasks.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbers = rows.join(offsets, ["length", "_task"]).withColumn("_number", F.col("_before") + F.col("_nth"))
    turn = F.col("_number") - F.col("_first")
    return numbers.join(F.broadcast(where), (numbers["length"] == where["length"])
                        & F.col("_number").between(F.col("_first"), F.col("_last"))) \
        .select(*[numbers[c] for c in pieces.columns],
                (F.col("_sequence") + turn % F.col("_copies")).alias("sequence_id"),
                (F.col("_offset") + F.expr("(_number - _first) div _copies") * numbers["length"]).alias("offset"))


def sequences(placed: DataFrame) -> DataFrame:
    """The packed token ids: ``sequence_id`` and ``ids`` of each whole sequence.

    ``placed`` needs the ``ids`` of its pieces.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))


def pack_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in full sequences, with a checksum of their ids.

    The folder with the tokenizer is the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenized_pieces(corpus_table(spark, root, "documents"), path)
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
