"""A Merkle manifest of a dataset, and checks of single documents against it.

Every document is a leaf.  The leaves of a source, by ascending id, are hashed
in runs of three until one node is left, and so are the sources' nodes.  A
parent keeps a copy of its hash state before each child.  To see what a changed
child does to the root, the state before it goes on with the new digest and the
siblings to its right; those to the left are never hashed again.

Trees are built in blocks of ``3 ** HEIGHT`` neighbouring nodes.  Each block is
one small group, and its root is a node of the next, far smaller table.  On the
way back every block gets the runs above it, so a document is checked inside
its block and no task holds a whole source.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.storage import corpus_table, stored

FAN_OUT = 3
HEIGHT = 6
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_WIDTH = FAN_OUT ** HEIGHT
_PATH = "array<struct<slot:int,run:array<string>>>"


class Parent:
    """A node that keeps the hash state before each of its children."""

    def __init__(self, children: list[bytes]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in this slot."""
        state = self.states[slot].copy()
        state.update(b"".join([child, *self.children[slot + 1:]]))
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1:])


def parents(nodes: list[bytes], reach: int) -> list[list[Parent]]:
    """The levels above a block's nodes, until one node stands for ``reach`` of them.

    The last block of a tree may hold fewer nodes, and rises as far as the others.
    """
    levels, width = [], 1
    while width < reach:
        levels.append([Parent(nodes[i:i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)])
        nodes, width = [p.digest for p in levels[-1]], width * FAN_OUT
    return levels


def field(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(values: list[Column]) -> Column:
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``position`` in its ``tree`` and the tree's ``size`` to every node.

    Nodes are sorted by range, so one large tree spreads over many tasks; the
    numbers of nodes in each task give the offsets.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("_nr", F.monotonically_increasing_id())
                  .withColumn("_task", F.shiftright("_nr", 33)), "manifest-order")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("tree", "_task").agg(F.min("_nr").alias("_least"), F.count(F.lit(1)).alias("_n")) \
        .select("tree", "_task", F.sum("_n").over(tree).alias("size"),
                (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_least")).alias("_shift"))
    return rows.join(tasks, ["tree", "_task"]) \
        .withColumn("position", F.col("_nr") + F.col("_shift")).drop("_nr", "_task", "_shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns({"block": F.floor(F.col("position") / _WIDTH),
                              "blocks": F.ceil(F.col("size") / _WIDTH),
                              "reach": F.least("size", F.lit(_WIDTH))})


def _ordered(table: pa.Table) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    """A block's rows in order, their digests and the levels above them."""
    table = table.sort_by("position")
    digests = table.column("digest").cast(pa.binary()).to_pylist()
    return table, digests, parents(digests, table.column("reach")[0].as_py())


def _raised(nodes: DataFrame) -> DataFrame:
    """One node for each block: the root of its part of the tree."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, digests, levels = _ordered(table)
        top = levels[-1][0].digest if levels else digests[0]
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()],
                         "size": [table.column("blocks")[0].as_py()], "digest": [top.decode()]})

    return _in_blocks(nodes.select("tree", "position", "size", "digest")).groupBy("tree", "block") \
        .applyInArrow(run, "tree string, position long, size long, digest string")


def _tables(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, their blocks, the blocks' blocks and so on up to the roots."""
    tables = [nodes, stored(_raised(nodes), "manifest-blocks")]
    while not tables[-1].where("size > 1").isEmpty():
        tables.append(stored(_raised(tables[-1]), "manifest-blocks"))
    return tables


def _lowered(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``path`` of every node: the runs that it and its parents stand in.

    ``above`` has the paths of the nodes' blocks.
    """
    def run(key: tuple, table: pa.Table, blocks: pa.Table) -> pa.Table:
        table, digests, levels = _ordered(table)
        upper, paths = blocks.column("path")[0].as_py(), []
        for at in range(len(digests)):
            path = []
            for level in levels:
                at, slot = divmod(at, FAN_OUT)
                path.append({"slot": slot, "run": [c.decode() for c in level[at].children]})
            paths.append(path + upper)
        kind = blocks.schema.field("path").type
        return pa.table([table.column("tree"), table.column("position"), pa.array(paths, kind)],
                        ["tree", "position", "path"])

    return _with_blocks(nodes, above).applyInArrow(run, f"tree string, position long, path {_PATH}")


def _with_blocks(nodes: DataFrame, above: DataFrame):
    return _in_blocks(nodes).groupBy("tree", "block") \
        .cogroup(above.withColumnRenamed("position", "block").groupBy("tree", "block"))


def _paths(tables: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Paths of the second table's nodes, from those of the last one's."""
    for nodes in tables[-2:0:-1]:
        roots = stored(_lowered(nodes, roots), "manifest-paths")
    return roots


def _checked(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Proof and recomputed root of every leaf, block by block."""
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def run(key: tuple, table: pa.Table, blocks: pa.Table) -> pa.Table:
        table, digests, levels = _ordered(table)
        found = table.column("found").cast(pa.binary()).to_pylist()
        upper = [(step["slot"], Parent([c.encode() for c in step["run"]])) for step in blocks.column("path")[0].as_py()]
        # Siblings from each node up to the root, from the block's root down.
        beside = [b"".join(parent.siblings(slot) for slot, parent in upper)]
        for level in reversed(levels):
            beside = [parent.siblings(slot) + beside[at]
                      for at, parent in enumerate(level) for slot in range(len(parent.children))]
        folded = []
        for at, node in enumerate(found):
            for level in levels:
                at, slot = divmod(at, FAN_OUT)
                node = level[at].fold(slot, node)
            for slot, parent in upper:
                node = parent.fold(slot, node)
            folded.append(node.decode())
        top = upper[-1][1].digest if upper else levels[-1][0].digest if levels else digests[0]
        rows = len(digests)
        return pa.table([table.column("doc_id"), table.column("digest"),
                         pa.array([blocks.column("subroot")[0].as_py()] * rows, pa.string()),
                         pa.array([top.decode()] * rows, pa.string()),
                         pa.array([sha256(b).hexdigest() for b in beside], pa.string()),
                         pa.array(folded, pa.string())], names)

    kind = leaves.schema["doc_id"].dataType.simpleString()
    return _with_blocks(leaves, above).applyInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{n} string" for n in names[1:]))


def check_documents(docs: DataFrame, found_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check another copy's texts against it.

    ``docs`` needs the columns ``COLUMNS``; ``found_text`` is each document's
    text as the other copy holds it.  Returns per row ``doc_id``, ``leaf``,
    its source's ``subroot``, the ``root``, ``proof_sha256`` (the digest of all
    siblings from the leaf to the root), ``folded_root`` (the root if this
    document alone were as found) and ``verified``, whether it is the root.

    Null values have a mark of their own, so they differ from empty ones.
    Documents without a source form the first tree.  Null ids stand first, and
    rows of one id are ordered by their digests.  No rows give no manifest.
    """
    values = {c: F.col(c) for c in COLUMNS}
    leaves = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        digest([*values.values()]).alias("digest"),
        digest([*(values | {"text": found_text}).values()]).alias("found")), "manifest-leaves")
    sources = _tables(stored(_ranked(leaves, "doc_id", "digest"), "manifest-leaves"))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    top = _tables(stored(_ranked(subroots, "source"), "manifest-sources"))
    paths = _lowered(top[0], _paths(top, top[-1].select("tree", "position", F.array().cast(_PATH).alias("path"))))
    roots = top[0].join(paths, ["tree", "position"]).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
        F.col("digest").alias("subroot"))
    above = _paths(sources, roots.drop("subroot")).join(roots.select("tree", "subroot"), "tree")
    return _checked(sources[0], above).withColumn("verified", F.col("folded_root") == F.col("root"))


def check_line_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy that has lost the
    line breaks of every document whose id has an even checksum."""
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return check_documents(corpus_table(spark, root, "documents"), found)
