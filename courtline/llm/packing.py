"""Pack documents into padded batches with the least padding.

Documents are grouped into length buckets, and every document of a bucket is
padded to the bucket's upper edge.  Dynamic programming over the global
length histogram chooses the edges that minimise padding.  Inside a bucket,
documents of like length form batches of at most ``token_budget`` padded
tokens.  Documents longer than the budget are batches of their own: texts are
never cut.

The histogram has one row for each length that occurs, so its size follows the
longest document, not the corpus.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.complement_packing import TOKENIZER_FILE, token_counts
from courtline.llm.storage import corpus_table, stored

BUCKETS = 16
TOKEN_BUDGET = 16_384
_EXACT = 64


def token_count(text: Column) -> Column:
    """Words of a text and one end mark, the default length of a document."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return (words + 1).cast("long")


def rounded_length(length: Column) -> Column:
    """A document's length in coarse steps, by which documents of like length
    are kept together."""
    step = F.when(length <= _EXACT, F.lit(1)) \
        .otherwise(F.pow(F.lit(2.0), F.floor(F.log2(length / _EXACT)))).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def best_edges(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper edges of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending.  Tokens without padding are the
    same for any choice, so the padded total is minimised.  For a bucket that
    ends at length n, the best one before it is the lowest of many lines at n.
    Their slopes fall with every bucket end, so the lowest line only moves on,
    and one pass over the lengths finds it for all.
    """
    if not lengths:
        return []
    upto, total = [], 0
    for count in counts:
        total += count
        upto.append(total)
    best, choices = [n * u for n, u in zip(lengths, upto)], []
    for _ in range(min(buckets, len(lengths)) - 1):
        lines, least, choice = deque(), list(best), [-1] * len(lengths)
        for j, length in enumerate(lengths):
            while len(lines) > 1 and lines[1][1] - lines[1][0] * length <= lines[0][1] - lines[0][0] * length:
                lines.popleft()
            if lines and (padded := upto[j] * length + lines[0][1] - lines[0][0] * length) < least[j]:
                least[j], choice[j] = padded, lines[0][2]
            slope, start = upto[j], best[j]
            while len(lines) > 1 and (start - lines[-2][1]) * (lines[-1][0] - lines[-2][0]) \
                    <= (lines[-1][1] - lines[-2][1]) * (slope - lines[-2][0]):
                lines.pop()
            lines.append((slope, start, j))
        best = least
        choices.append(choice)
    edges, end = [], len(lengths) - 1
    for choice in reversed(choices):
        edges.append(lengths[end])
        end = choice[end]
        if end < 0:
            return edges[::-1]
    return [lengths[end], *edges[::-1]]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS,
         token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Assign every row of ``docs`` to a batch.

    Needs ``doc_id``, and ``text`` unless ``length`` gives the tokens of a row.
    Returns one row per input row: ``doc_id``, ``n_tokens``, ``padded_tokens``
    (the bucket's edge), ``batch_id`` (counted from 0 in each bucket) and
    ``slot`` in the batch.  Empty and null texts hold only the end mark.  Ties
    in length stand in any order; equal rows get different slots.
    """
    length = token_count(F.col("text")) if length is None else length
    sized = stored(docs.select("doc_id", length.alias("n_tokens"))
                   .withColumns({"rounded": rounded_length(F.col("n_tokens")),
                                 "nr": F.monotonically_increasing_id()}), "packing-lengths")
    histogram = sized.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n")).toPandas() \
        .sort_values("n_tokens")
    edges = best_edges(histogram["n_tokens"].tolist(), histogram["n"].tolist(), buckets)
    edge = F.coalesce(*[F.when(F.col("n_tokens") <= e, F.lit(e)) for e in edges], F.lit(0)).cast("long")

    # Rows are numbered inside small shards; the shards' sizes give their offsets.
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["padded_tokens", "rounded", "shard"]
    placed = sized.withColumns({"padded_tokens": edge,
                                "shard": F.pmod(F.xxhash64("nr"), F.lit(shards))})
    before = Window.partitionBy("padded_tokens").orderBy("rounded", "shard") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) \
        .select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("n_tokens", "nr")) - 1
    rows = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("padded_tokens")))
    at = F.col("offset") + F.col("nth")
    return placed.withColumn("nth", nth).join(offsets, keys).select(
        "doc_id", "n_tokens", "padded_tokens",
        F.floor(at / rows).cast("long").alias("batch_id"), (at % rows).cast("int").alias("slot"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Assign every row of ``docs`` to a batch by its token ids and an end mark.

    The folder with the tokenizer is the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_counts(docs, path), F.col("n_tokens") + 1)


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Batches of all documents."""
    return pack_tokens(corpus_table(spark, root, "documents"))
