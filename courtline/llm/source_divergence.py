"""How far the sources of a language differ in their words.

Every source of a language has a smoothed share of each common term, in whole
billionths.  Two sources differ by a chi-square-like distance, summed over the
language's vocabulary; the terms that a source overuses most explain it.

Comparing all pairs term by term would cost the vocabulary once a pair.  Most
terms have few occurrences, so the same counts recur: terms are reordered until
equal counts stand together, each source's column of counts is run-length
encoded, and a pair is compared once for each stretch in which neither column
changes.  All arithmetic is on whole numbers, so results are exact and don't
depend on how the work is split.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.storage import corpus_table, sliced, stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 10 ** 9
_FLUSH_TERMS = 400_000
_CELLS = 200_000
#: Letters and bytes beyond ASCII stand, A-Z in lower case; all else separates terms.
_TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by ``lang`` and ``source``.

    Each task adds up its own documents first.  Rows are dealt by language and
    term, so later sums over all sources of a term need no further shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> pa.RecordBatch:
            columns = [[], [], [], [], []]
            for (lang, source), (terms, documents) in found.items():
                for column, values in zip(columns, ([lang] * len(terms), [source] * len(terms), terms,
                                                    terms.values(), map(documents.__getitem__, terms))):
                    column.extend(values)
            found.clear()
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["lang", "source", "term", "n", "documents"])

        for batch in sliced(batches):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.translate(_TERM_BYTES).split()
                terms, documents = found[lang, source]
                terms.update(words)
                documents.update(set(words))
            if sum(len(terms) for terms, _ in found.values()) > _FLUSH_TERMS:
                yield flush()
        yield flush()

    return docs.select("lang", "source", F.col("text").cast("binary")) \
        .mapInArrow(run, "lang string, source string, term binary, n long, documents long") \
        .withColumn("term", F.col("term").cast("string")).repartition("lang", "term") \
        .groupBy("lang", "source", "term") \
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: str, total: str) -> Column:
    """The smoothed share of a term in billionths, from 1 up; ``terms`` is the vocabulary's size."""
    return F.expr(f"1 + ({UNIT}BD * ({count} + 2)) div ({total} + 2 * terms)")


def run_length_columns(counts: np.ndarray, terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each column of ``counts`` as ends and values of its runs.

    Row i stands for ``terms[i]`` terms.  Rows are reordered first, with the
    column of the fewest occurrences leading, which leaves the fewest runs.
    """
    order = np.lexsort(counts.T[np.argsort(-counts.sum(0), kind="stable")])
    counts, ends = counts[order], np.cumsum(terms[order])
    runs = []
    for column in counts.T:
        last = np.append(column[1:] != column[:-1], True) if len(column) else np.zeros(0, bool)
        runs.append((ends[last], column[last]))
    return runs


def run_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Distance of two columns of shares, one step for each common stretch."""
    ends = np.union1d(a[0], b[0])
    p, q = a[1][np.searchsorted(a[0], ends)], b[1][np.searchsorted(b[0], ends)]
    return int(((p - q) ** 2 // (p + q) * np.diff(ends, prepend=0)).sum())


def _pair_distances(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every two sources ``a`` and ``b`` of a language."""
    def run(key: tuple, rows: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources.column("source").to_pylist()
        found = pa.concat_arrays(rows.column("counts").chunks) if rows.num_rows else pa.array([], rows.schema.field("counts").type)
        flat = found.flatten()
        counts = np.zeros((rows.num_rows, len(names)), np.int64)
        counts[np.repeat(np.arange(rows.num_rows), found.value_lengths()),
               pc.index_in(flat.field("source"), pa.array(names, pa.string()))] = flat.field("n")
        columns = []
        for (ends, values), total, terms in zip(run_length_columns(counts, rows.column("same").to_numpy()),
                                                sources.column("total").to_pylist(),
                                                sources.column("terms").to_pylist()):
            shares = [1 + UNIT * (n + 2) // (total + 2 * terms) for n in values.tolist()]
            columns.append((ends, np.array(shares, np.int64)))
        pairs = [(names[i], names[j], run_distance(columns[i], columns[j]))
                 for i, j in combinations(range(len(names)), 2)]
        a, b, value = zip(*pairs) if pairs else ([], [], [])
        return pa.table({"lang": pa.array([key[0].as_py()] * len(pairs), pa.string()), "a": pa.array(a, pa.string()),
                         "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})

    langs = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.max("terms") * F.count(F.lit(1)) / _CELLS))
                                       .alias("chunks"))
    rows = vocabulary.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("same")).join(langs, "lang") \
        .withColumn("chunk", F.pmod(F.xxhash64("counts"), "chunks")).drop("chunks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    sources = groups.join(langs, "lang").withColumn("chunk", every).drop("chunks")
    return rows.groupBy("lang", "chunk").cogroup(sources.groupBy("lang", "chunk")) \
        .applyInArrow(run, "lang string, a string, b string, value long") \
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms behind them.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as ''.  The
    vocabulary of a language are the terms in at least ``least_documents`` of
    its documents.  Part ``pair`` has for each source all others of the
    language; part ``term`` has the ``top_terms`` that the source uses more
    than the language does.  Both are ranked by ``value``, the largest first,
    and then by ``item``.  Sources without terms take part with no counts;
    repeated rows are documents of their own; no rows give no result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vocabulary = stored(
        term_counts(docs).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("in_lang"),
             F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("documents") >= least_documents).drop("documents"), "divergence-vocabulary")
    counts = vocabulary.select("lang", "term", "in_lang", F.inline("counts"))
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = stored(
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0), "divergence-sources")

    pairs = _pair_distances(vocabulary, groups)
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("of"), "value") \
        .select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value")
    p, q = F.col("p"), F.col("q")
    terms = counts.join(groups, ["lang", "source"]) \
        .withColumns({"p": share("n", "total"), "q": share("in_lang", "lang_total")}).where(p > q) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def compare_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Word divergence of all documents' sources."""
    return source_divergence(corpus_table(spark, root, "documents"))
