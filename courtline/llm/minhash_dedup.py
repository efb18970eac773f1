"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of five-word shingles and ``HASHES`` minima over
   it.  Equal sets share a 64-bit key and are one node from here on.
2. Bands of minima are bucket keys.  Each member of a bucket is paired with
   the bucket's smallest node only, so a bucket of any size gives few pairs.
3. The low ``BITS`` bits of the minima, packed into words, estimate the
   similarity of these pairs by bit counts, corrected for chance agreement.
   Pairs above the loose ``CANDIDATE`` level chain nodes into groups: two
   texts that are near duplicates of each other are alike to their bucket's
   smallest node as well, and so meet in one group.
4. Inside a group, links are decided on the full shingle sets.  Small groups
   are compared whole.  A large group is first compared with its smallest
   node; only what is not linked to that one is compared with the rest, in
   blocks.  Each block reports a spanning forest, never all its pairs.
5. Linked documents form components; the smallest id of each is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.storage import corpus_table, sliced, stored
from courtline.llm.words import WordHashes, shingle_set, split_words

SIMILARITY_PERCENT = 85
BANDS, ROWS = 24, 5
HASHES, BITS = 128, 4
CANDIDATE = 0.5
BLOCK = 512
_COLUMNS = 4096
_FACTORS = np.random.default_rng(11).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _COLUMNS):
        part = shingles[start:start + _COLUMNS]
        least = np.minimum(least, (_FACTORS[:, None] * part[None, :]).min(1))
    return least


def pack_low_bits(values: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minimum, 64 / ``BITS`` of them to a word."""
    low = ((values >> np.uint64(8)) & np.uint64(2**BITS - 1)).reshape(-1, 64 // BITS)
    return (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(1, np.uint64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures, free of chance agreement."""
    ones = sum(1 << i for i in range(0, 64, BITS))
    ones = ones - 2**64 if ones >= 2**63 else ones
    differing = []
    for word in range(HASHES * BITS // 64):
        x = a[word].bitwiseXOR(b[word])
        any_bit = x
        for shift in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing.append(F.bit_count(any_bit.bitwiseAND(F.lit(ones))))
    agreeing = 1 - sum(differing[1:], differing[0]) / HASHES
    return (agreeing - 2.0**-BITS) / (1 - 2.0**-BITS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in sliced(batches):
        sizes, nodes, bands, packed = [], [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(hashes.of(split_words(text)))
            sizes.append(len(shingles))
            if len(shingles) == 0:
                nodes.append(None)
                bands.append(None)
                packed.append(None)
                continue
            least = minima(shingles)
            nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63)
            bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed) - 2**63
                          for seed, row in enumerate(least[:BANDS * ROWS].reshape(BANDS, ROWS))])
            packed.append(pack_low_bits(least).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(packed, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "node", "bands", "packed"])


def linked_labels(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """Position of the first set that each set reaches by links.

    Only pairs of a ``left`` and a ``right`` set are compared, on exact sizes
    of intersection and union.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    dense = np.cumsum(count > 1) - 1
    owner, column = owner[shared], dense[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        member = np.zeros((len(sets), _COLUMNS), np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        common += member[left] @ member[right].T
    common = common.astype(np.int64)
    union = sizes[left][:, None] + sizes[right][None, :] - common
    links = np.zeros((len(sets), len(sets)), bool)
    links[np.ix_(left, right)] = 100 * common >= percent * union
    links |= links.T
    np.fill_diagonal(links, True)
    labels = np.arange(len(sets))
    while True:
        least = np.where(links, labels[None, :], len(sets)).min(1)
        if (least == labels).all():
            return labels
        labels = least


def _link(table: pa.Table, percent: int) -> pa.Table:
    """Spanning forest of the links among the texts of each group in a cell."""
    hashes, a, b = WordHashes(), [], []
    rows = table.select(["component", "node", "side", "text"]).to_pandas() \
        .drop_duplicates(["component", "node", "side"]).sort_values(["component", "node"])
    for _, group in rows.groupby("component", sort=False):
        side = group["side"].to_numpy()
        sets = [shingle_set(hashes.of(split_words(t))) for t in group["text"]]
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        node = group["node"].to_numpy()
        labels = linked_labels(sets, left, right, percent)
        for i in np.flatnonzero(labels != np.arange(len(labels))):
            a.append(node[i])
            b.append(node[labels[i]])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Run ``_link`` for each ``cell`` and ``part``; side 1 meets side 2, and 0 meets all."""
    return rows.groupBy("cell", "part").applyInArrow(
        lambda table: _link(table, percent), "a long, b long")


def _confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links among ``members``: component, node, text, size of the component."""
    total = members.count()
    small = members.where(F.col("size") <= BLOCK).select(
        F.pmod(F.xxhash64("component"), F.lit(max(1, total // 256))).alias("cell"),
        F.lit(0).cast("long").alias("part"), "component", "node", F.lit(0).alias("side"), "text")
    links = stored(_compare(small, percent), "near-duplicate-links")
    large = members.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return links

    def blocks(size: Column) -> Column:
        return F.ceil(size / BLOCK).cast("long")

    def columns(cell: Column, part: Column, side: int) -> list[Column]:
        return [cell.alias("cell"), part.alias("part"), F.col("component"), F.col("node"),
                F.lit(side).alias("side"), F.col("text")]

    every = F.sequence(F.lit(0).cast("long"), blocks(F.col("size")) - 1)
    own = F.pmod(F.xxhash64("node"), blocks(F.col("size")))
    centre = large.where(F.col("node") == F.col("component")).withColumn("block", F.explode(every))
    others = large.where(F.col("node") != F.col("component"))
    to_centre = stored(_compare(
        centre.select(*columns(F.col("component"), F.col("block"), 1))
        .union(others.select(*columns(F.col("component"), own, 2))), percent), "near-duplicate-links")
    apart = others.join(to_centre.select(F.greatest("a", "b").alias("node")), "node", "left_anti")
    apart = stored(apart.join(apart.groupBy("component").agg(F.count(F.lit(1)).alias("apart")),
                              "component"), "near-duplicate-rest")
    counts = apart.select("component", "apart").distinct()
    own_apart = F.pmod(F.xxhash64("node"), blocks(F.col("apart")))
    grid = apart.withColumn("block", F.explode(every)).select(
        *columns(F.col("component"), own_apart * 2**31 + F.col("block"), 1)).union(
        large.join(counts, "component")
        .withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), blocks(F.col("apart")) - 1)))
        .select(*columns(F.col("component"), F.col("row") * 2**31 + own, 2)))
    return links.union(to_centre).union(stored(_compare(grid, percent), "near-duplicate-links"))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The component of near duplicates that each row of ``docs`` belongs to.

    Texts are near duplicates when they share ``percent`` of their shingles or more.
    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the component), ``kept`` (whether that is the row's own id) and
    ``text_hash`` (``xxhash64`` of the text).  Texts without words are linked
    with nothing and kept.  Rows that repeat an id are separate documents; a
    null id is never a component's id unless no row of it has one.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = stored(docs.mapInArrow(
        _sketch, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>, "
        "packed array<long>"), "near-duplicate-sketches")
    words = sketches.where("node is not null")

    bands = words.select("node", F.explode("bands").alias("bucket"))
    first = bands.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")) \
        .where("hub < last").select("bucket", "hub")
    pairs = bands.join(first, "bucket").where("node <> hub").select("node", "hub").distinct()
    packed = words.groupBy("node").agg(F.first("packed").alias("packed"))
    alike = pairs.join(packed, "node") \
        .join(packed.select(F.col("node").alias("hub"), F.col("packed").alias("hub_packed")), "hub") \
        .where(estimated_similarity(F.col("packed"), F.col("hub_packed")) >= CANDIDATE)
    groups = connected_components(alike.select(F.col("node").alias("a"), F.col("hub").alias("b")))

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    chosen = words.join(groups, "node").groupBy("node", "component") \
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).join(sizes, "component") \
        .select("component", "node", "size", "row.doc_id", "row.text_hash")
    texts, same = docs.alias("d"), chosen.alias("c")
    members = stored(texts.join(same, F.col("d.text_hash").eqNullSafe(F.col("c.text_hash"))
                                & F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
                     .select("component", "node", "size", "text"), "near-duplicate-texts")
    components = connected_components(_confirmed_links(members, percent))

    rows = sketches.select("doc_id", "text_hash", "n_shingles", "node").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("component is not null").groupBy("component") \
        .agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"), "text_hash")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(corpus_table(spark, root, "documents"))
