"""Remove passages that other documents already hold.

Texts are cut into variable chunks where the content says so: a gear rolling
hash runs over the bytes, and a word end is a cut when its hash is the lowest
among the ``RADIUS`` word ends on either side.  An insertion therefore moves
only the cuts next to it, and equal passages fall into equal chunks wherever
they stand.  Chunks are compared by 64-bit digest over the whole corpus; the
document with the smallest id keeps a chunk, and in the others every run of
repeated chunks that covers at least ``MIN_WORDS`` words is removed.  Shorter
runs stay: stock phrases and license lines are no repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import corpus_table, sliced, stored
from courtline.llm.words import to_bytes

RADIUS = 3
MIN_WORDS = 20
_GEAR = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LAST = np.iinfo(np.int64).max


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte, over that byte and the 15 before it."""
    value = _GEAR[data]
    for shift in (1, 2, 4, 8):
        value[shift:] = value[shift:] + (value[:-shift] << np.uint64(shift))
    return value


def cut(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the chunks' edges and the number of words in each."""
    data = np.frombuffer(text, np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if len(starts) == 0:
        return np.array([0, len(data)]), np.array([int(len(data) > 0 and not space.all())])
    order = gear_hash(data)[starts - 1] * np.uint64(0x9E3779B97F4A7C15)
    padded = np.pad(order, RADIUS, constant_values=np.iinfo(np.uint64).max)
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * RADIUS + 1)
    lowest = (order < around[:, :RADIUS].min(1)) & (order <= around[:, RADIUS + 1:].min(1))
    at = np.flatnonzero(lowest)
    words = np.diff(np.concatenate(([0], at + 1, [len(starts) + 1])))
    if space[0]:
        words[0] -= 1
    return np.concatenate(([0], starts[at], [len(data)])), words


def digests(text: bytes, edges: np.ndarray) -> list[int]:
    """Signed 64-bit digest of each chunk without its surrounding space."""
    at = edges.tolist()
    return [xxhash.xxh3_64_intdigest(text[a:b].strip()) - 2**63 for a, b in zip(at, at[1:])]


def remove_chunks(text: bytes, repeated: set[int], min_words: int = MIN_WORDS) -> tuple[bytes, int]:
    """The text without its long runs of ``repeated`` chunks; words removed."""
    edges, words = cut(text)
    flags = np.array([d in repeated for d in digests(text, edges)])
    change = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False]))))
    kept, last, removed = [], 0, 0
    for first, end in zip(change[::2], change[1::2]):
        run = int(words[first:end].sum())
        if run >= min_words:
            kept.append(text[last:edges[first]])
            last, removed = edges[end], removed + run
    return b"".join([*kept, text[last:]]), removed


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        ids, rows = batch.column(0).to_numpy(zero_copy_only=False), []
        for text in batch.column(1).to_pylist():
            data = to_bytes(text)
            rows.append(np.unique(np.array(digests(data, cut(data)[0]), np.int64)) if data
                        else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(r) for r in rows]), pa.int64()),
             pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64))], ["owner", "digest"])


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        texts, removed = [], []
        for text, repeated in zip(batch.column("text").to_pylist(),
                                  batch.column("repeated").to_pylist()):
            if text is None or not repeated:
                texts.append(text)
                removed.append(0)
                continue
            short, words = remove_chunks(to_bytes(text), set(repeated))
            texts.append(short.decode("utf-8", "replace"))
            removed.append(words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
            ["doc", "text", "removed_words"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with passages repeated from other documents removed.

    Needs ``doc_id`` (a whole number) and ``text``.  Returns ``doc``, the input
    row as one struct (so its columns may have any names), ``text``, the text
    that is left, and ``removed_words``.  Null and empty texts stay as they
    are.  Rows with the same id count as one document and keep what they
    share; rows without an id count as one document with the greatest id.
    """
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    chunks = stored(docs.select(owner.alias("owner"), "text")
                    .mapInArrow(_chunks, "owner long, digest long"), "text-chunks")
    shared = chunks.groupBy("digest").agg(F.min("owner").alias("first"), F.max("owner").alias("last")) \
        .where(F.col("first") < F.col("last")).select("digest", "first")
    repeated = chunks.join(shared, "digest").where(F.col("owner") > F.col("first")) \
        .groupBy("owner").agg(F.collect_set("digest").alias("repeated"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "text",
                       owner.alias("owner")).join(repeated, "owner", "left")
    row_type = rows.schema["doc"].dataType.simpleString()
    return rows.select("doc", "text", "repeated").mapInArrow(
        _remover, f"doc {row_type}, text string, removed_words long")


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents with repeated passages removed, and how much went."""
    return remove_repeats(corpus_table(spark, root, "documents")) \
        .select("doc.doc_id", "text", "removed_words", (F.col("removed_words") > 0).alias("changed"))
