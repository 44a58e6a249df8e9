"""A Merkle manifest of a dataset, as an append log of tree nodes.

Every row is a leaf: the SHA-256 of its columns.  The leaves of a group (by
default a source) form a tree in which 16 consecutive nodes are hashed into one
until a single node, the group's subroot, remains.  The subroots of all groups
form the top tree, whose last node is the root.

Each tree has a log with its nodes in the order in which they are completed
(postorder: a parent follows its last child).  A node's place in the log follows
from its level, its index there and the number of leaves alone, see
``log_position``.  Builders can therefore write aligned runs of 16^3 nodes
independently of each other, and a proof finds the siblings it needs by their
places, without searching the log.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimlake.llm.common import Workspace, packed
from claimlake.operators.ranking import with_row_number

# A builder hashes runs of 16 nodes on three levels, so it holds at most 4,096 digests.
BITS = 4
BUILDER_LEVELS = 3
# 16^12 leaves per tree is more than any table has rows.
MOST_LEVELS = 12
# The tree over all groups' subroots; groups are numbered from 0.
TOP_TREE = -1

NODES = "tree long, level int, block long, position long, digest string, last boolean"
PROOF_COLUMNS = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over all values, each written as ``-`` when NULL, else as its
    length in bytes, a colon and the value, so that no two rows read the same."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]).cast("binary"), 256)


def joined_digest(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def log_position(level, index, size, least=min):
    """Place in its tree's log of the node ``index`` on ``level``.

    Let e be the leaves up to and including the node's last one.  Before the
    node come, on every level k, the nodes that end before leaf e,
    (e - 1) >> 4k of them, and the ``level`` nodes below it that end with it.
    Takes numbers, or columns with ``least=F.least``."""
    shift = F.shiftright if least is F.least else (lambda value, bits: value >> bits)
    before_last = least((index + 1) * (1 << BITS * level), size) - 1
    return sum((shift(before_last, BITS * k) for k in range(1, MOST_LEVELS)), before_last + level)


def _build(level: int, nodes: pa.Table) -> pa.Table:
    """The nodes that one builder adds above a run of nodes on ``level``, in
    completion order.  The lowest builders also write the leaves."""
    nodes = nodes.sort_by("index")
    tree, size, index = (nodes[name][0].as_py() for name in ["tree", "size", "index"])
    block = index >> BITS * BUILDER_LEVELS
    digests = nodes["digest"].to_pylist()
    written = []
    for step in range(BUILDER_LEVELS + 1):
        if step:
            if size <= 1 << BITS * (level + step - 1):
                break  # the level below already was the tree's root
            digests = [joined_digest("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
            index >>= BITS
        if step or not level:
            root = size <= 1 << BITS * (level + step)
            written += [(tree, level + step, block, log_position(level + step, index + i, size), digest, root)
                        for i, digest in enumerate(digests)]
    written.sort(key=lambda node: node[3])
    names = ["tree", "level", "block", "position", "digest", "last"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*written) if written else [[]] * 6, types)],
                    names=names)


def append_log(work: Workspace, leaves: DataFrame, largest: int) -> DataFrame:
    """The logs of all trees whose ``leaves`` (tree, size, index, digest) are
    given; ``largest`` is the size of the largest tree."""
    level, log, nodes = 0, None, leaves.select("tree", "size", "index", "digest")
    def builder(lowest: int):
        def build(run: pa.Table) -> pa.Table:
            return _build(lowest, run)
        return build

    while log is None or largest > 1 << BITS * level:
        builders = nodes.groupBy("tree", F.shiftright("index", BITS * BUILDER_LEVELS).alias("__block"))
        built = work.store(builders.applyInArrow(builder(level), NODES))
        log = built if log is None else log.unionByName(built)
        level += BUILDER_LEVELS
        if largest > 1 << BITS * level:
            # A builder's uppermost node has the builder's own number as its index.
            sizes = leaves.select("tree", "size").where(F.col("index") == 0)
            nodes = built.where((F.col("level") == level) & ~F.col("last")).withColumnRenamed(
                "block", "index").join(sizes, "tree").select("tree", "size", "index", "digest")
    return log


def _place(tree: Column, size: Column, level: int, own: Column, step: int) -> Callable[[Column], Column]:
    return lambda sibling: F.struct(
        F.lit(step).alias("step"), (sibling < own).alias("left"), tree.alias("tree"),
        log_position(level, sibling, size, F.least).alias("position"))


def _path(tree: Column, index: Column, size: Column, lowest: int, first_step: int) -> Column:
    """Log places of all siblings on the way from a node on level ``lowest`` to
    its tree's root, as ``{step, index, own, tree, position}``."""
    found = []
    for level in range(lowest, MOST_LEVELS):
        own = F.shiftright(index, BITS * (level - lowest))
        run = own - F.pmod(own, F.lit(16))
        end = F.least(run + 15, F.shiftright(size - 1, BITS * level))

        others = F.array_except(F.sequence(run, end), F.array(own))
        found.append(F.when(size > F.lit(1 << BITS * level), F.transform(
            others, _place(tree, size, level, own, first_step + level))))
    return F.flatten(F.filter(F.array(*found), lambda places: places.isNotNull()))


# Steps under which a block's subroot and the root are looked up.
_SUBROOT, _ROOT = -2, -1


def _last(step: int, tree: Column, size: Column) -> Column:
    """Where to find a tree's root: the last entry of its log."""
    end = sum((F.shiftright(size - 1, BITS * k) + F.when(size > F.lit(1 << BITS * (k - 1)), 1).otherwise(0)
               for k in range(1, MOST_LEVELS)), size - 1)
    return F.struct(F.lit(step).alias("step"), F.lit(False).alias("left"), tree.alias("tree"), end.alias("position"))


def _sides(digests: list[str]) -> list[tuple[str, str]]:
    """For each node of a run: its left and its right siblings, joined."""
    return [("".join(digests[:i]), "".join(digests[i + 1:])) for i in range(len(digests))]


def _prove(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    """Proofs for the leaves of one builder's run from the log entries of that
    run and of all siblings above it."""
    rows = rows.sort_by("index")
    size, first = rows["size"][0].as_py(), rows["index"][0].as_py()
    own, above = {}, defaultdict(lambda: ["", ""])
    for step, left, position, digest in sorted(zip(*(nodes[name].to_pylist()
                                                     for name in ["step", "left", "position", "digest"])),
                                               key=lambda node: (node[0] is not None, node[0], node[2])):
        if step is None:
            own[position] = digest
        else:
            above[step][not left] += digest
    subroot, root = above.pop(_SUBROOT)[1], above.pop(_ROOT)[1]
    upper = [tuple(above[step]) for step in sorted(above)]
    levels, count = [], rows.num_rows
    for level in range(BUILDER_LEVELS):
        if size <= 1 << BITS * level:
            break
        start = first >> BITS * level
        digests = [own[log_position(level, start + i, size)] for i in range(count)]
        levels.append([side for i in range(0, count, 16) for side in _sides(digests[i:i + 16])])
        count = (count + 15) // 16
    upper_text = "".join(left + right for left, right in upper)
    proofs, folded = [], []
    for i, digest in enumerate(rows["received"].to_pylist()):
        lower = [sides[i >> BITS * level] for level, sides in enumerate(levels)]
        proofs.append(joined_digest("".join(left + right for left, right in lower) + upper_text))
        for left, right in lower + upper:
            digest = joined_digest(left + digest + right)
        folded.append(digest)
    same = [pa.array([value] * rows.num_rows, pa.string()) for value in (subroot, root)]
    return pa.table([rows["document"], rows["leaf"], *same, pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                    names=["document", *PROOF_COLUMNS])


def prove_rows(docs: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id",
               received: dict[str, str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy against it.

    ``columns`` are hashed into a row's leaf.  ``received`` names, for columns
    that were sent elsewhere and came back, the column with the value that came
    back.  Returns one row per row: ``document`` (struct of the ``carry``
    columns, all by default), ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (SHA-256 of the siblings' digests from the leaf up to the root, left to
    right), ``folded_root`` (the root recomputed from the received row and those
    siblings) and ``verified``, whether it equals ``root``.

    NULLs hash as such; a NULL group comes first, groups are in byte order.
    Equal ``order`` values are put in the order of their leaves, and repeated
    rows are leaves of their own.  A table without rows gives none.  A group of
    any size is spread over builders that hold at most 4,096 digests.
    """
    work = Workspace(docs.sparkSession, "manifest")
    came_back = received or {}
    sent = [F.col(f"`{name}`") for name in columns]
    back = [F.col(f"`{came_back.get(name, name)}`") for name in columns]
    hashed = work.store(docs.select(
        packed(docs.columns if carry is None else carry).alias("document"), F.col(f"`{group}`").alias("group"),
        F.col(f"`{order}`").alias("order"), row_digest(sent).alias("leaf"), row_digest(back).alias("received")))
    groups = with_row_number(hashed.groupBy("group").agg(F.count(F.lit(1)).alias("size")),
                             [F.col("group").asc_nulls_first()], "tree")
    groups = work.store(groups.withColumn("tree", F.col("tree") - 1))
    trees, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    named = groups.withColumnRenamed("group", "__group")
    numbered = with_row_number(hashed, [F.col("order").asc_nulls_first(), F.col("leaf")], "index", ["group"])
    leaves = work.store(numbered.join(named, F.col("group").eqNullSafe(F.col("__group"))).select(
        "document", "leaf", "received", "tree", "size", (F.col("index") - 1).alias("index")))

    log = append_log(work, leaves.withColumnRenamed("leaf", "digest"), largest)
    subroots = log.where("last").select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"),
                                        F.col("tree").alias("index"), "digest")
    log = log.unionByName(append_log(work, subroots, trees))

    block = F.shiftright("index", BITS * BUILDER_LEVELS)
    tree, size, top, all_trees = F.col("tree"), F.col("size"), F.lit(TOP_TREE).cast("long"), F.lit(trees).cast("long")
    above = leaves.where(F.pmod("index", F.lit(1 << BITS * BUILDER_LEVELS)) == 0).select(
        tree.alias("__tree"), block.alias("__block"), F.inline(F.concat(
            _path(tree, block, size, BUILDER_LEVELS, 0), _path(top, tree, all_trees, 0, MOST_LEVELS),
            F.array(_last(_SUBROOT, tree, size), _last(_ROOT, top, all_trees)))))
    upper = log.where((F.col("level") >= BUILDER_LEVELS) | F.col("last") | (F.col("tree") == TOP_TREE))
    fetched = above.join(upper, ["tree", "position"]).select("__tree", "__block", "step", "left", "position", "digest")
    within = log.where((F.col("level") < BUILDER_LEVELS) & (F.col("tree") != TOP_TREE)).select(
        F.col("tree").alias("__tree"), F.col("block").alias("__block"), F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("boolean").alias("left"), "position", "digest")
    schema = StructType([hashed.schema["document"], *[StructField(name, StringType()) for name in PROOF_COLUMNS]])
    proofs = (leaves.groupBy(tree.alias("__tree"), block.alias("__block"))
              .cogroup(within.unionByName(fetched).groupBy("__tree", "__block"))
              .applyInArrow(_prove, schema))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
