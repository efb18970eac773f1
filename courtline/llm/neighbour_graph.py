"""Near-duplicate vectors by NN-descent.

1. Equal vectors with one label are one node that counts its rows.
2. Every node starts with a neighbour list from several random-projection
   blocks, in which vectors with the same signs are compared.  Near copies have
   the same signs, so crowded blocks are cut along a line of their own first.
3. NN-descent refines the lists: each node meets its neighbours' neighbours
   and keeps the nearest, until a round changes nothing.  Neighbours under
   the ``REACH`` cosine are left out, since they cannot lead to a link.
4. A list is saturated when all its entries are links, and may then hide links
   with other groups.  Nodes with such lists look for links outside their own
   connected group, and groups merge, until no list is saturated any more.
5. An audit compares sampled nodes with all others.  When it finds links between
   groups, all nodes meet again in new blocks, and another sample is audited.
6. Links are counted over whole groups: a group is compared in blocks, which
   report counts and a spanning forest, not pairs.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.storage import corpus_table, stored
from courtline.llm.vectors import matrix, usable
from courtline.llm.words import mix

LINK = 0.98
REACH = 0.93
LIST = 8
TREES = 10
LEAF = 512
CUTS = 16
BLOCK = 2048
MAX_ROUNDS = 8
AUDITED = 256
_LOG = logging.getLogger(__name__)


def _unit(table: pa.Table) -> np.ndarray:
    vectors = matrix(table, "vector")
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _signs(size: int, bits: int, tree: int) -> np.ndarray:
    return np.random.default_rng([size, tree]).standard_normal((size, max(bits, 1)))


def _planter(leaves: dict[int, int], grove: int):
    """Give each vector its leaf in every tree of one grove, and its place on the tree's line."""
    def plant(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            nodes, sizes = table.column("node").to_numpy(), table.column("size").to_numpy()
            codes, lines = [None] * len(sizes), [None] * len(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors, bits = _unit(table.take(rows)), leaves[int(size)]
                trees = range(TREES if bits else 1)
                code, line = np.zeros((len(rows), len(trees)), np.int64), np.zeros((len(rows), len(trees)))
                for tree in trees:
                    places = vectors @ _signs(size, bits + 1, grove * TREES + tree)
                    code[:, tree] = ((places[:, :bits] > 0) * (1 << np.arange(bits))).sum(1) * TREES + tree
                    # Vectors of one direction share a place, which must not keep them together.
                    apart = mix(nodes[rows].view(np.uint64) + np.uint64(grove * TREES + tree)) / 2.0**64
                    line[:, tree] = places[:, bits] + 1e-9 * apart
                for row, c, at in zip(rows, code, line):
                    codes[row], lines[row] = c, at
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.list_(pa.int64())), pa.array(lines, pa.list_(pa.float64()))],
                [*batch.schema.names, "leaf", "line"])
    return plant


def _seats(nodes: DataFrame, leaves: dict[int, int], grove: int) -> DataFrame:
    """The leaves of each node, none with more than twice ``LEAF`` nodes.

    Larger leaves are cut into ranges along their line until all are small.
    Every tree has another line, so neighbours that one cut parts meet elsewhere.
    """
    planted = nodes.select("node", "label", "size", "vector").mapInArrow(
        _planter(leaves, grove), f"node long, label {nodes.schema['label'].dataType.simpleString()}, size int, "
        f"vector {nodes.schema['vector'].dataType.simpleString()}, leaf array<long>, line array<double>")
    seats = stored(planted.select("node", "label", "size", F.inline(F.arrays_zip("leaf", "line"))), "neighbour-seats")
    leaf = ["label", "size", "leaf"]
    while True:
        crowded = stored(seats.groupBy(*leaf).agg(
            F.count("node").alias("n"), F.percentile_approx("line", [i / CUTS for i in range(1, CUTS)]).alias("cuts"))
            .where(F.col("n") > 2 * LEAF), "neighbour-crowded-leaves")
        if crowded.isEmpty():
            return seats
        before = F.size(F.filter("cuts", lambda cut: cut < F.col("line")))
        part = F.floor(before * F.least(F.lit(CUTS), F.ceil(F.col("n") / LEAF)) / CUTS)
        seats = stored(seats.join(crowded, leaf, "left").select(
            "node", "label", "size", F.when(F.col("n").isNull(), F.col("leaf"))
            .otherwise(F.xxhash64("leaf", part)).alias("leaf"), "line"), "neighbour-seats")


def _leaf_lists(least: float):
    """The nearest few of each vector in one leaf.

    Only vectors of other groups with a cosine of ``least`` or more count.
    """
    def lists(table: pa.Table) -> pa.Table:
        nodes, groups = table.column("node").to_numpy(), table.column("group").to_numpy()
        vectors = _unit(table)
        cosine = vectors @ vectors.T
        cosine[groups[:, None] == groups[None, :]] = -1
        near = np.argsort(-cosine, axis=1, kind="stable")[:, :LIST]
        value = np.take_along_axis(cosine, near, 1)
        row, column = np.nonzero(value >= least)
        return pa.table({"a": nodes[row], "b": nodes[near[row, column]], "cosine": value[row, column]})
    return lists


def _met(nodes: DataFrame, leaves: dict[int, int], grove: int, least: float) -> DataFrame:
    """Lists of the nearest nodes of other groups among those that share a leaf."""
    return _nearest(_seats(nodes, leaves, grove).join(nodes.select("node", "group", "vector"), "node")
                    .groupBy("label", "size", "leaf")
                    .applyInArrow(_leaf_lists(least), "a long, b long, cosine double"))


def _cosine(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        product = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(product, F.lit(0.0), lambda total, p: total + p)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _refined(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round: compare neighbours' neighbours and keep the nearest."""
    both = lists.select("a", "b").union(lists.select("b", "a")).toDF("a", "b").distinct()
    step = lists.select(F.col("a").alias("b"), F.col("b").alias("c"))
    met = both.join(step, "b").where("a <> c").select("a", F.col("c").alias("b")).distinct() \
        .join(lists.select("a", "b"), ["a", "b"], "left_anti")
    vectors = nodes.select("node", "vector")
    judged = met.join(vectors.toDF("a", "va"), "a").join(vectors.toDF("b", "vb"), "b") \
        .select("a", "b", _cosine(F.col("va"), F.col("vb")).alias("cosine")).where(F.col("cosine") >= REACH)
    return _nearest(lists.union(judged))


def _nearest(lists: DataFrame) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    pairs = lists.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return stored(pairs.withColumn("place", place).where(F.col("place") <= LIST).drop("place"),
                  "neighbour-lists")


def _audit(nodes: DataFrame, nth: int) -> DataFrame:
    """Compare some nodes with all: how many links they have and how many leave their group.

    Rows have ``a``, ``b``, ``links`` and ``missed``; each missed group gives a pair
    of different nodes, and the counts stand in rows that pair a node with itself.
    """
    rows = nodes.select(F.xxhash64("label", "size").alias("kind"), "node", "group", "vector")
    sample = rows.orderBy(F.xxhash64("node", F.lit(nth)), "node").limit(AUDITED).toArrow()
    kinds = sample.column("kind").to_numpy()
    chosen = {kind: sample.take(np.flatnonzero(kinds == kind)) for kind in np.unique(kinds)}
    shared = nodes.sparkSession.sparkContext.broadcast(
        {kind: (part.column("node").to_numpy(), part.column("group").to_numpy(), _unit(part))
         for kind, part in chosen.items()})

    def compare(batches):
        for batch in batches:
            table, out = pa.Table.from_batches([batch]), [np.zeros((0, 4), np.int64)]
            kind = table.column("kind").to_numpy()
            for key in shared.value.keys() & set(kind.tolist()):
                mine, own, vectors = shared.value[key]
                part = table.take(np.flatnonzero(kind == key))
                node, group = part.column("node").to_numpy(), part.column("group").to_numpy()
                links = (vectors @ _unit(part).T >= LINK) & (mine[:, None] != node[None, :])
                missed = links & (own[:, None] != group[None, :])
                out.append(np.column_stack([mine, mine, links.sum(1), missed.sum(1)]))
                for row in np.flatnonzero(missed.any(1)):
                    other = node[missed[row]][np.unique(group[missed[row]], return_index=True)[1]]
                    out.append(np.column_stack([np.full(len(other), mine[row]), other,
                                                np.zeros((len(other), 2), np.int64)]))
            done = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in done.T], ["a", "b", "links", "missed"])
    return stored(rows.mapInArrow(compare, "a long, b long, links long, missed long"), "neighbour-audit")


def _connected_groups(lists: DataFrame, nodes: DataFrame, leaves: dict[int, int]) -> DataFrame:
    """Groups of nodes that no link leaves: ``node`` and ``component``."""
    groups, newest, grove = connected_components(lists), lists, 0
    while True:
        grouped = nodes.join(groups, "node", "left") \
            .withColumn("group", F.coalesce("component", "node")).drop("component")
        saturated = newest.groupBy("a").agg(F.count("b").alias("n"), F.min("cosine").alias("last")) \
            .where((F.col("n") == LIST) & (F.col("last") >= LINK)).select(F.col("a").alias("node"))
        if not saturated.isEmpty():
            newest = _met(grouped.join(saturated, "node", "left_semi"), leaves, grove, LINK)
            found = newest.select("a", "b")
        else:
            audit = _audit(grouped, grove)
            links, missed = audit.agg(F.sum("links"), F.sum("missed")).first()
            _LOG.info("%s of %s links of sampled vectors lay between groups", missed or 0, links or 0)
            if not missed:
                return groups
            grove += 1
            newest = _met(grouped, leaves, grove, LINK)
            found = newest.select("a", "b").union(audit.where("a <> b").select("a", "b"))
        if not found.isEmpty():
            groups = connected_components(groups.toDF("a", "b").union(found))


def _least_reachable(tied: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple:
    """Smallest node that each left and each right node reaches inside a block."""
    last = np.iinfo(np.int64).max
    while True:
        from_right = np.minimum(left, np.where(tied, right[None, :], last).min(1))
        from_left = np.minimum(right, np.where(tied, from_right[:, None], last).min(0))
        if (from_right == left).all() and (from_left == right).all():
            return left, right
        left, right = from_right, from_left


def _count_links(table: pa.Table) -> pa.Table:
    """Links of one pair of blocks of each group: rows linked with and least node."""
    groups, side = table.column("component").to_numpy(), table.column("side").to_numpy()
    nodes, rows = table.column("node").to_numpy(), table.column("rows").to_numpy()
    out = [np.zeros((0, 3), np.int64)]
    order = np.argsort(groups, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        left, right = at[side[at] == 1], at[side[at] == 2]
        if len(left) == 0 or len(right) == 0:
            continue
        same = nodes[left][:, None] == nodes[right][None, :]
        links = (_unit(table.take(left)) @ _unit(table.take(right)).T >= LINK) & ~same
        least = _least_reachable(links | same, nodes[left], nodes[right])
        out.append(np.column_stack([nodes[left], links @ rows[right], least[0]]))
        out.append(np.column_stack([nodes[right], np.zeros(len(right), np.int64), least[1]]))
    done = np.concatenate(out)
    return pa.table({"node": done[:, 0], "links": done[:, 1], "other": done[:, 2]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links of cosine ``LINK`` or more between vectors with the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row
    per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is
    the row's own id).  Null labels, vectors that are null or zero, and vectors
    with null or non-finite components link with nothing; only vectors of equal
    size are compared.  Rows that repeat an id are separate vectors.
    """
    part = usable(F.col("embedding")) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label", F.when(
        part, F.xxhash64("label", "embedding")).alias("node"))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("vector"),
        F.count(F.lit(1)).alias("rows")).withColumn("size", F.size("vector")), "neighbour-nodes")

    counts = nodes.groupBy("size", "label").count().groupBy("size").agg(F.max("count").alias("n")).collect()
    leaves = {r["size"]: max(0, int(np.ceil(np.log2(r["n"] / LEAF)))) for r in counts}
    lists = _met(nodes.withColumn("group", F.col("node")), leaves, 0, REACH)
    total = F.sum(F.round(F.col("cosine"), 9).cast("decimal(38,9)"))
    before = lists.agg(F.count("a"), total).first()
    for _ in range(MAX_ROUNDS):
        lists = _refined(lists, nodes)
        now = lists.agg(F.count("a"), total).first()
        if now == before:
            break
        before = now

    groups = _connected_groups(lists, nodes, leaves)
    sized = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component") \
        .join(nodes.select("node", "vector", "rows"), "node")
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    own, every = F.pmod(F.xxhash64("node"), blocks), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    shard = F.when(F.col("n") > BLOCK, F.col("component")) \
        .otherwise(F.pmod(F.xxhash64("component"), F.lit(max(1, sum(r["n"] for r in counts) // 64))))
    sides = [sized.withColumns({"shard": shard, "own": own}).select(
        "shard", "component", "node", "vector", "rows", F.lit(side).alias("side"),
        *[(F.col("own") if name == mine else every).alias(name) for name in ("row", "column")])
        for side, mine in ((1, "row"), (2, "column"))]
    counted = stored(sides[0].union(sides[1]).groupBy("shard", "row", "column").applyInArrow(
        _count_links, "node long, links long, other long"), "neighbour-links")
    components = connected_components(counted.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    summary = stored(nodes.select("node", "rows").join(links, "node", "left").join(components, "node", "left")
                     .select("node", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("links"),
                             F.coalesce("component", "node").alias("component")), "neighbour-summary")
    judged = rows.select("vec_id", "node").join(summary, "node", "left")
    least = judged.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component_id = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return judged.join(least, "component", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component_id.cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all embeddings."""
    return near_duplicate_vectors(corpus_table(spark, root, "embeddings"))
