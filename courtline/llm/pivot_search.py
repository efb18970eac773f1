"""Approximate nearest neighbours by cosine with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots;
only its ``PREFIX`` nearest pivots count.  Every pivot has an inverted file of
the vectors that hold it in their prefix, with its place there.  Vectors that
see the pivots alike are near each other: the footrule distance, which sums
the differences in place, is added up from the files of the query's own
pivots.  The ``RERANK`` share of a block with the least footrule distance,
ties included, is ranked again by the exact cosine.

The index is cut into blocks of vectors, and each block answers blocks of
queries by itself, so no task holds more than one block of each and no pairs
are written out.  Every block of queries costs a copy of the index, so these
blocks are large, and a task compares ``ASKING_STEP`` queries at a time to keep
its memory small.  The pivots are at most ``PIVOTS`` vectors chosen by a hash
of their id; every vector is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.storage import corpus_table, stored
from courtline.llm.vectors import common_size, matrix, usable

PIVOTS = 256
PREFIX = 64
RERANK = 0.15
NEAREST = 5
INDEX_BLOCK = 8192
QUERY_BLOCK = 4096
ASKING_STEP = 512
FILE_STEP = 2048
QUERY_STEP = 50


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of each pivot in each vector's order, ``PREFIX`` if outside it."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PREFIX]
    places = np.full((len(vectors), len(pivots)), PREFIX, np.int32)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int32)[None, :], 1)
    return places


def footrule_gain(queries: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """How far the footrule distance of two prefixes lies below its maximum.

    Pivots in only one prefix count as standing right after the other one, so
    each shared pivot takes ``2 * (PREFIX - later place)`` off the maximum.  A
    query reads the files of its own pivots, for ``FILE_STEP`` indexed vectors at
    a time, so that the part all queries read stays in the processor's cache.
    """
    gain = np.empty((len(queries), len(indexed)), np.int32)
    queries, files = (PREFIX - queries).astype(np.uint16), (PREFIX - indexed).astype(np.uint16).T
    for start in range(0, len(indexed), FILE_STEP):
        part = np.ascontiguousarray(files[:, start:start + FILE_STEP])
        for row, query in zip(gain[:, start:start + FILE_STEP], queries):
            own = np.flatnonzero(query)
            row[:] = 2 * np.minimum(part[own], query[own, None]).sum(0, dtype=np.uint16)
    return gain


def _searcher(pivots, nearest: int):
    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids, vectors = table.column("id").to_numpy(), matrix(table, "vector")
        lengths = np.sqrt((vectors * vectors).sum(1))
        places = pivot_places(vectors / lengths[:, None], pivots.value)
        rows, asking = np.flatnonzero(~is_query), np.flatnonzero(is_query)
        out = []
        depth = min(len(rows), max(int(np.ceil(RERANK * len(rows))), 16 * nearest))
        for start in range(0, len(asking), ASKING_STEP) if len(rows) else ():
            step = asking[start:start + ASKING_STEP]
            gain = footrule_gain(places[step], places[rows])
            least = np.partition(gain, len(rows) - depth, axis=1)[:, len(rows) - depth]
            for i, q in enumerate(step):
                near = rows[gain[i] >= least[i]]
                near = near[ids[near] != ids[q]]
                cosine = (vectors[near] * vectors[q]).sum(1) / (lengths[near] * lengths[q])
                best = np.lexsort((ids[near], -cosine))[:nearest]
                out += [(ids[q], ids[near[b]], cosine[b]) for b in best]
        query, found, score = map(list, zip(*out)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` vectors found for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine of the original
    vectors; ties go to the smaller id, and a query never finds its own id.
    Vectors that are null or zero, hold null or non-finite components, or
    differ in size from most take no part, nor do rows without an id.  Of rows
    that repeat an id, the one with the smallest vector counts.
    """
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) \
        .withColumn("is_query", F.coalesce(is_query, F.lit(False))) \
        .groupBy(F.col("vec_id").cast("long").alias("id")) \
        .agg(F.min("embedding").alias("vector"), F.max("is_query").alias("is_query"))
    good = stored(good.where(F.size("vector") == common_size(vectors.where(usable(F.col("embedding"))),
                                                              "embedding")), "pivot-search-vectors")
    total, asking = good.agg(F.count("id"), F.count_if("is_query")).first()
    chosen = good.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    pivots = matrix(chosen, "vector")
    pivots /= np.sqrt((pivots * pivots).sum(1))[:, None] if len(pivots) else 1
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    index_blocks, query_blocks = -(-total // INDEX_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    indexed = good.select("id", "vector", F.lit(False).alias("is_query"),
                          own(index_blocks).alias("index_block"), every(query_blocks).alias("query_block"))
    queries = good.where("is_query").select("id", "vector", "is_query",
                                            every(index_blocks).alias("index_block"),
                                            own(query_blocks).alias("query_block"))
    found = indexed.union(queries).groupBy("index_block", "query_block") \
        .applyInArrow(_searcher(shared, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every ``QUERY_STEP``-th embedding among all."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"),
                              F.col("vec_id") % QUERY_STEP == 0)
