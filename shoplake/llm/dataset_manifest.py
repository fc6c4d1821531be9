"""A Merkle manifest of a dataset, and checks of received rows against it.

Every row is a leaf. The leaves of a group, such as a source, form a tree in which
each parent hashes a run of neighbours; the groups' tops form another tree above
them. A row is proved by the siblings on its way to the root.

A parent keeps a copy of its hash state from before each of its children. To check a
changed child, the copy from before its slot goes on with the new digest and the
siblings right of it; what stands left is never hashed again.

Trees are built in blocks of a few hundred neighbours, one small group of rows each,
then from the blocks' tops, and so on. No task sees a whole source.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import checkpoint_root

RUN = 3
PROOF = "array<struct<left: string, right: string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over all values, each ``-`` if null, else its length in bytes, a colon and itself."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)).cast("binary"), 256)


class Runs:
    """The parents above neighbouring nodes, up to one top or for ``levels``, each with its states before its children."""

    def __init__(self, digests: list[bytes], levels: int | None = None):
        self.rows, self.states = [digests], []
        while len(self.rows[-1]) > 1 if levels is None else len(self.states) < levels:
            states, parents = [], []
            for at in range(0, len(self.rows[-1]), RUN):
                state = hashlib.sha256()
                for child in self.rows[-1][at : at + RUN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.rows.append(parents)

    @property
    def top(self) -> str:
        return self.rows[-1][0].decode()

    def siblings(self, at: int) -> list[dict[str, str]]:
        """What stands left and right of a node in its run, level by level."""
        found = []
        for row in self.rows[:-1]:
            begin = at - at % RUN
            found.append({"left": b"".join(row[begin:at]).decode(), "right": b"".join(row[at + 1 : begin + RUN]).decode()})
            at //= RUN
        return found

    def fold(self, at: int, digest: bytes) -> bytes:
        """The top if the node at ``at`` had another digest."""
        for row, states in zip(self.rows, self.states, strict=False):
            digest = resumed(states[at], digest, b"".join(row[at + 1 : at - at % RUN + RUN]))
            at //= RUN
        return digest


def resumed(state: hashlib._Hash, digest: bytes, right: bytes) -> bytes:
    """The parent's digest from its state before a child, the child and what stands right of it."""
    state = state.copy()
    state.update(digest)
    state.update(right)
    return state.hexdigest().encode()


def runs_of(block: pa.Table, levels: int) -> tuple[pa.Table, Runs]:
    """The block in order, and its parents: ``levels`` of them, or up to the top if it is the whole tree."""
    block = block.sort_by("place")
    whole = not block.num_rows or block["size"][0].as_py() <= RUN**levels
    return block, Runs([d.encode() for d in block["digest"].to_pylist()], None if whole else levels)


def placed(nodes: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Adds each node's ``place`` in its ``tree`` (from 0), the tree's ``size``, and the ``block`` of ``3 ** levels`` it belongs to.

    Nodes are sorted over all tasks; a tree may span many of them. A task's first
    place follows from the counts of the tasks before it.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = nodes.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
    ordered = ranges.withColumns({"task": F.spark_partition_id(), "nth": F.monotonically_increasing_id()}).checkpoint()
    parts = ordered.groupBy("tree", "task").agg(F.min("nth").alias("first"), F.count("*").alias("count"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree", "task", (F.coalesce(F.sum("count").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("size")
    )
    joined = ordered.join(starts, ["tree", "task"]).withColumn("place", F.col("nth") + F.col("shift"))
    return joined.withColumn("block", F.floor(F.col("place") / RUN**levels)).drop("task", "nth", "shift")


def tops_of_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of neighbours; a tree of one block becomes its top."""

    def top(block: pa.Table) -> pa.Table:
        _, runs = runs_of(block, levels)
        tree, size, number = (block[c][0].as_py() for c in ("tree", "size", "block"))
        size = -(-size // RUN**levels)
        return pa.table({"tree": [tree], "place": [number], "size": [size], "block": [number // RUN**levels], "digest": [runs.top]})

    short = nodes.select("tree", "place", "size", "block", "digest")
    return short.groupBy("tree", "block").applyInArrow(top, "tree string, place long, size long, block long, digest string").checkpoint()


def with_proofs(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Adds each node's ``proof`` up to the root, given the proofs of the blocks' tops, and their ``subroot``.

    Nodes with a ``received`` digest also get ``folded_root``, the root that it would lead to.
    """
    checks = "received" in nodes.columns

    def prove(block: pa.Table, top: pa.Table) -> pa.Table:
        block, runs = runs_of(block, levels)
        higher = top["proof"][0].as_py() if top.num_rows else []
        block = block.append_column("proof", pa.array([runs.siblings(n) + higher for n in range(block.num_rows)], top["proof"].type))
        block = block.append_column("subroot", pa.array([top["subroot"][0].as_py()] * block.num_rows, pa.string()))
        if checks:
            states = [(hashlib.sha256(level["left"].encode()), level["right"].encode()) for level in higher]
            folded = []
            for n, digest in enumerate(block["received"].to_pylist()):
                digest = runs.fold(n, digest.encode())
                for state, right in states:
                    digest = resumed(state, digest, right)
                folded.append(digest.decode())
            block = block.append_column("folded_root", pa.array(folded, pa.string()))
        return block

    added = T.StructType.fromDDL(f"proof {PROOF}, subroot string" + ", folded_root string" * checks)
    tops = above.select("tree", "place", "subroot", "proof").groupBy("tree", "place")
    return nodes.groupBy("tree", "block").cogroup(tops).applyInArrow(prove, T.StructType(nodes.schema.fields + added.fields))


def tower(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, and so on until each tree has one."""
    size, storeys = nodes.agg(F.max("size")).first()[0] or 0, [nodes, tops_of_blocks(nodes, levels)]
    while (size := math.ceil(size / RUN**levels)) > 1:
        storeys.append(tops_of_blocks(storeys[-1], levels))
    return storeys


def prove_down(storeys: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes with their proofs, given those of the trees' tops."""
    for nodes in reversed(storeys[:-1]):
        proofs = with_proofs(nodes, proofs, levels)
    return proofs


def check_against_manifest(
    docs: DataFrame,
    *,
    received: dict[str, Column] | None = None,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    group: str = "source",
    levels: int = 6,
) -> DataFrame:
    """The manifest of all rows, and whether each row as ``received`` leads to the same root.

    ``received`` gives the columns that arrived otherwise than in ``docs``, which
    other rows' proofs don't depend on. A leaf hashes ``fields``. The leaves of a
    ``group`` stand in order of ``key``, those without first, equal keys in order of
    their digests; groups stand in order of their names as bytes, null first. Tasks
    work on blocks of ``3 ** levels`` neighbours, which changes no result.

    Returns ``key``, leaf, subroot (its group's top), root, proof (what stands left and
    right on each level upwards), folded_root (from the received row) and verified.
    Repeated rows are leaves of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    changed = [(received or {}).get(f, F.col(f)) for f in fields]
    # A mark before the name tells a missing group from an empty name and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(F.col(key).alias("key"), tree.alias("tree"), row_digest([F.col(f) for f in fields]).alias("digest"), row_digest(changed).alias("received"))
    lower = tower(placed(leaves.checkpoint(), ["key", "digest"], levels), levels)
    names = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = tower(placed(names, ["name"], levels), levels)
    top = upper[-1].select("tree", "place", "digest").first()
    root = F.lit(top["digest"] if top else None).cast("string")
    start = F.array().cast(PROOF)
    subroots = prove_down(upper, upper[-1].withColumns({"proof": start, "subroot": F.lit(None).cast("string")}), levels)
    proofs = subroots.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    proved = prove_down(lower, proofs, levels)
    return proved.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
