"""Index arithmetic on coordinate arrays: linear indices, block keys and grids.

Linear order is axis 0 fastest: ``c0 + n0 * (c1 + n1 * (c2 + ...))``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


VOXELS_PER_PARTITION = 1 << 22


def linear_index(c: str = "c", dims: str = "dims") -> Column:
    """Linear index of coordinate array ``c`` in a volume of size ``dims``."""
    return F.expr(
        f"aggregate(reverse(sequence(0, size({c}) - 1)), 0L, (acc, i) -> acc * {dims}[i] + {c}[i])"
    )


def linear_index_fixed(rank: int, c: str = "c", dims: str = "dims") -> Column:
    """``linear_index`` for a known rank, as plain arithmetic (no lambda functions, so
    it stays inside generated code)."""
    cc, dd = F.col(c), F.col(dims)
    expr = cc[rank - 1]
    for i in range(rank - 2, -1, -1):
        expr = expr * dd[i] + cc[i]
    return expr.cast("long")


def by_rank(ranks: list[int], build: Callable[[int], Column], dtype: str, c: str = "c") -> Column:
    """``build(rank)`` for the rank of coordinate array ``c``, as one CASE over the ranks present
    (plain expressions per rank stay inside generated code, unlike lambda functions)."""
    expr = None
    for r in ranks:
        expr = F.when(F.size(c) == r, build(r)) if expr is None else expr.when(F.size(c) == r, build(r))
    return expr if expr is not None else F.lit(None).cast(dtype)


def unravel(k: str, shape: str, origin: str | None = None) -> Column:
    """Coordinates of linear index ``k`` in an array of ``shape`` (plus ``origin``)."""
    base = (
        f"transform(sequence(0, size({shape}) - 1), i -> "
        f"(({k} div aggregate(slice({shape}, 1, i), 1L, (a, x) -> a * x)) % {shape}[i])"
    )
    if origin is not None:
        base += f" + {origin}[i]"
    return F.expr(base + ")")


def block_key(c: str = "c", block_size: str = "block_size") -> Column:
    return F.expr(f"transform(sequence(0, size({c}) - 1), i -> {c}[i] div {block_size}[i])")


def block_shape(grid: str = "grid", block_size: str = "block_size", dims: str = "dims") -> Column:
    """Cropped extent of a block as array<int>."""
    return F.expr(
        f"transform(sequence(0, size({grid}) - 1), "
        f"i -> cast(least({block_size}[i], {dims}[i] - {grid}[i] * {block_size}[i]) as int))"
    )


def grid_blocks(desc: DataFrame) -> DataFrame:
    """Every block position of every dataset's grid: (dataset_id, grid, origin, shape).

    Positions are generated per dataset from its grid size, then spread over tasks so
    that later per-block work is distributed."""
    n_blocks = F.expr("aggregate(grid_dims, 1L, (a, x) -> a * x)")
    # Cropping and rechunking change the sizes, so the grid is computed here.
    blocks_per_axis = F.expr("transform(sequence(0, size(dims) - 1), i -> (dims[i] + block_size[i] - 1) div block_size[i])")
    pos = desc.withColumn("grid_dims", blocks_per_axis).select(
        "dataset_id", "dims", "block_size", "grid_dims",
        F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("k"),
    )
    pos = pos.withColumn("grid", unravel("k", "grid_dims"))
    # The block list is tiny but each block expands into many voxels downstream, so the
    # partition count follows the voxels the grid covers (one small aggregate over the
    # descriptors), not the size of the block list; an explicit count is kept as is.
    total = desc.agg(F.sum(F.aggregate("dims", F.lit(1).cast("long"), lambda a, x: a * x))).first()[0] or 0
    parallelism = desc.sparkSession.sparkContext.defaultParallelism
    n_parts = int(max(parallelism, -(-total // VOXELS_PER_PARTITION)))
    return pos.select(
        "dataset_id", "grid",
        F.expr("transform(sequence(0, size(grid) - 1), i -> grid[i] * block_size[i])").alias("origin"),
        block_shape().alias("shape"),
    ).repartition(n_parts, "dataset_id", "grid")


def dense_voxels(blocks: DataFrame, ranks: list[int] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every voxel coordinate of the given blocks (dataset_id, grid, origin, shape),
    carrying the block columns named in ``keep``.

    A block becomes its lines along axis 0 first, and every line its voxels, so only one
    coordinate is computed per voxel; plain columns for each axis stay inside generated code.
    ``ranks`` are collected from the blocks when not given.  Spark estimates an explode's
    output at its input's size, so per-block values should ride along in ``keep``
    rather than be joined on afterwards (a join could otherwise broadcast the
    expanded side)."""
    if ranks is None:
        ranks = sorted(r[0] for r in blocks.select(F.size("shape")).distinct().collect())
    if not ranks:
        return blocks.select("dataset_id", "grid", F.lit(None).cast("array<bigint>").alias("c"), *keep)

    def of(name: str, axis: int) -> Column:
        return F.get(F.col(name), F.lit(axis)).cast("long")

    n_lines = F.expr("aggregate(slice(shape, 2, size(shape)), 1L, (a, x) -> a * x)")
    lines = blocks.select(
        "dataset_id", "grid", "origin", "shape", *keep, F.explode(F.sequence(F.lit(0).cast("long"), n_lines - 1)).alias("line"))
    others, stride = [], F.lit(1).cast("long")
    for i in range(1, max(ranks)):
        others.append((F.floor(F.col("line") / stride) % of("shape", i) + of("origin", i)).alias(f"c{i}"))
        stride = stride * of("shape", i)
    along = F.explode(F.sequence(of("origin", 0), of("origin", 0) + of("shape", 0) - 1))
    lines = lines.select("dataset_id", "grid", *keep, "origin", "shape", F.size("shape").alias("rank"), *others)
    df = lines.select("dataset_id", "grid", *keep, "rank", *[f"c{i}" for i in range(1, max(ranks))], along.alias("c0"))
    coords = [F.array(*[F.col(f"c{i}") for i in range(r)]) for r in ranks]
    c = coords[0] if len(ranks) == 1 else F.coalesce(*[F.when(F.col("rank") == r, a) for r, a in zip(ranks, coords)])
    return df.select("dataset_id", "grid", c.alias("c"), *keep)
