"""Merkle manifest of a document table: one root digest, and a proof for every row.

Rows are numbered in their group by id and appended in order to hash trees of eight branches.
A task streams one aligned block of 4,096 rows: each appended node takes the siblings that
stand already as its first, partial witness, and every later sibling extends the witnesses of
those before it. The blocks' roots are appended in the same way to the tree above, and the
groups' roots to a last one, so no task holds more than one block.

A digest is a SHA-256 of text; inner nodes hash their children's digests as lower-case hex.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.session import small, written

BRANCHES = 8


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; "-" for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def joined_digest(digests: bytes) -> bytes:
    """Digest of the node over children whose binary digests follow each other."""
    return sha256(digests.hex().encode()).digest()


class _Node:
    """A node of an open tree with the digests of its siblings so far."""

    __slots__ = ("digest", "siblings", "parent")

    def __init__(self, digest: bytes, siblings: bytes = b""):
        self.digest, self.siblings, self.parent = digest, siblings, None


def append_witnesses(digests: list[bytes], height: int) -> tuple[bytes, list[bytes]]:
    """Root of a tree of ``height`` levels over ``digests``, and each one's witness: the siblings
    on its way to the root, level by level."""
    runs: list[list[_Node]] = [[] for _ in range(height + 1)]

    def append(level: int, node: _Node) -> None:
        run = runs[level]
        node.siblings = b"".join([n.digest for n in run])
        for other in run:
            other.siblings += node.digest
        run.append(node)
        if len(run) == BRANCHES and level < height:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        above = _Node(joined_digest(b"".join([n.digest for n in run])))
        for node in run:
            node.parent = above
        append(level + 1, above)

    leaves = [_Node(digest) for digest in digests]
    for leaf in leaves:
        append(0, leaf)
    for level in range(height):
        if runs[level]:
            close(level)
    witnesses = []
    for node in leaves:
        parts = []
        while node.parent:
            parts.append(node.siblings)
            node = node.parent
        witnesses.append(b"".join(parts))
    return runs[height][0].digest, witnesses


def levels_of(size: int) -> int:
    """Levels of a tree over ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // BRANCHES), levels + 1
    return levels


def fold(digest: bytes, at: int, size: int, witness: bytes) -> tuple[bytes, bytes]:
    """Root of the tree of ``size`` leaves in which ``digest`` stands at ``at``, and what is left
    of ``witness`` for the tree above."""
    while size > 1:
        place, count = at % BRANCHES, min(BRANCHES, size - at // BRANCHES * BRANCHES)
        before, used = place * 32, (count - 1) * 32
        digest = joined_digest(witness[:before] + digest + witness[before:used])
        witness = witness[used:]
        at, size = at // BRANCHES, -(-size // BRANCHES)
    return digest, witness


def _block_appender(levels: int):
    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        height = min(levels, levels_of(block["size"][0].as_py()))
        top, witnesses = append_witnesses(block["digest"].to_pylist(), height)
        tops = [None] * (len(block) - 1) + [top]
        return block.append_column("witness", pa.array(witnesses, pa.binary())).append_column("top", pa.array(tops, pa.binary()))

    return append


def _numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in their tree, from 0, and the tree's ``size``.

    Rows are sorted across tasks; a tree that spans many takes its places from the tasks' counts."""
    dealt = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    dealt = written(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seen")), "ordered")
    parts = dealt.groupBy("part", F.col(tree).alias("own")).agg(F.min("seen").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("own")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "own", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    parts = parts.withColumnRenamed("part", "of")
    placed = dealt.join(parts, (F.col("part") == F.col("of")) & F.col(tree).eqNullSafe(F.col("own")))
    return placed.withColumn("at", F.col("seen") + F.col("shift")).drop("part", "of", "own", "seen", "shift")


def _with_witnesses(nodes: DataFrame, tree: str, levels: int) -> DataFrame:
    """``nodes`` (tree, at, size, digest and others) with ``witness``, all siblings up to their
    tree's root, and ``top``, that root."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    rows = BRANCHES**levels
    block = F.floor(F.col("at") / rows).cast("long")
    appended = nodes.groupBy(tree, block).applyInArrow(_block_appender(levels), f"{columns}, witness binary, top binary")
    blocks = written(appended, "witnesses")
    size = F.ceil(F.col("size") / rows).cast("long")
    tops = blocks.filter("top is not null").select(tree, block.alias("at"), size.alias("size"), F.col("top").alias("digest"))
    if tops.filter("size > 1").isEmpty():
        above = tops.select("*", F.lit(b"").alias("witness"), F.col("digest").alias("top"))
    else:
        above = _with_witnesses(tops, tree, levels)
    above = above.select(F.col(tree).alias("_tree"), F.col("at").alias("_block"), F.col("witness").alias("_above"), F.col("top").alias("_top"))
    joined = blocks.drop("top").join(above, F.col(tree).eqNullSafe(F.col("_tree")) & (block == F.col("_block")))
    return joined.withColumn("witness", F.concat("witness", "_above")).withColumnRenamed("_top", "top").drop("_tree", "_block", "_above")


def merkle_manifest(
    docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", claimed: Column | None = None, levels: int = 4
) -> DataFrame:
    """One row per document: its id, the digest ``leaf`` of ``columns``, and its way to the root.

    ``at`` and ``size`` place it in its group's tree, whose root is ``subroot``; ``group_at`` and
    ``groups`` place that one below ``root``. ``witness`` holds the binary digests of all siblings
    on the way. Groups are ordered by their text's bytes, null first; rows by id, null first, and
    rows of one id by digest, so the root does not depend on the order of ``docs``. A change of one
    row changes the root. An empty table has no rows and no root. ``claimed``, an expression over
    ``docs``, is carried along for ``folded_roots``. A task builds ``levels`` levels of a tree.
    """
    claim = F.lit(None).cast("string") if claimed is None else claimed
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("tree"), F.unhex(record_digest(*[F.col(c) for c in columns])).alias("digest"), F.unhex(claim).alias("claimed")
    )
    leaves = _with_witnesses(_numbered(written(rows, "leaves"), "tree", "id", "digest"), "tree", levels)
    leaves = leaves.withColumnRenamed("top", "subroot")

    roots = leaves.filter("at = 0").select(F.lit(0).alias("all"), F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    tops = _with_witnesses(_numbered(written(roots, "subroots"), "all", "group"), "all", levels)
    tops = tops.select("group", F.col("at").alias("group_at"), F.col("size").alias("groups"), F.col("witness").alias("_above"), F.col("top").alias("root"))
    # Sent to all tasks unless there are very many groups: one group may hold most rows.
    found = leaves.join(small(written(tops, "groups")), F.col("tree").eqNullSafe(F.col("group")))
    return found.select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "claimed", "at", "size", "subroot", "group_at", "groups", "root", F.concat("witness", "_above").alias("witness")
    )


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = []
        for leaf, at, size, group_at, groups, witness in zip(*[batch[c].to_pylist() for c in ("start", "at", "size", "group_at", "groups", "witness")]):
            subroot, above = fold(leaf, at, size, witness)
            roots.append(fold(subroot, group_at, groups, above)[0])
        yield batch.drop_columns(["start"]).append_column("folded_root", pa.array(roots, pa.binary()))


def folded_roots(manifest: DataFrame) -> DataFrame:
    """``manifest`` with ``folded_root``: the root that each row's ``claimed`` digest (``leaf``
    where it is null) gives with the witness. It equals ``root`` if the row is unchanged."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema)
    start = manifest.withColumn("start", F.coalesce("claimed", "leaf"))
    return start.mapInArrow(_fold_batches, f"{columns}, folded_root binary")
