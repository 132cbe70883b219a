"""The block write log: validation, current blocks and decoding to voxel rows.

``blocks`` is an append log of block writes.  A write is *valid* when its dataset is
block-stored, its grid position lies inside the dataset's grid and its file decodes
to the block's cropped extent.  The *current* block of a position is its latest valid
write; identical repeated rows count once and rows may arrive in any order.

Decoding is the only Python step: payloads are decompressed in Arrow batches inside
tasks; everything else (grid checks, ranking, joins) is plain Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from voxelframe.sources.catalog import descriptors
from voxelframe.sources.codecs import BlockError, decode_block, nonzero_mask

VOXEL_SCHEMA = "dataset_id long, c array<long>, v double, iv long"


def _in_grid() -> F.Column:
    return F.expr(
        "size(grid) = size(dims) AND forall(sequence(0, size(grid) - 1), "
        "i -> grid[i] >= 0 AND grid[i] < (dims[i] + block_size[i] - 1) div block_size[i])"
    )


def _extent() -> F.Column:
    return F.expr(
        "transform(sequence(0, size(grid) - 1), "
        "i -> cast(least(block_size[i], dims[i] - grid[i] * block_size[i]) as int))"
    )


@pandas_udf(T.StructType([T.StructField("valid", T.BooleanType()), T.StructField("nonzero", T.LongType())]))
def _check_blocks(data: pd.Series, codec: pd.Series, dtype: pd.Series, shape: pd.Series) -> pd.DataFrame:
    valid = np.zeros(len(data), dtype=bool)
    nonzero = np.zeros(len(data), dtype=np.int64)
    for i, (d, c, t, s) in enumerate(zip(data, codec, dtype, shape)):
        if s is None or d is None or c is None:
            continue
        try:
            values = decode_block(d, c, t, s)
        except BlockError:
            continue
        valid[i] = True
        nonzero[i] = int(np.count_nonzero(nonzero_mask(values)))
    return pd.DataFrame({"valid": valid, "nonzero": nonzero})


def annotated_log(datasets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every blocks row with its descriptor, grid check, extent and decode result.

    Columns: dataset_id, grid, written_at, data, data_hash, n_bytes, known, in_grid,
    shape, valid, nonzero, data_type, compression, dims, block_size.
    """
    desc = descriptors(datasets).filter(F.col("storage") == "blocks").select(
        "dataset_id", "data_type", "compression", "dims", "block_size"
    ).withColumn("known", F.lit(True))
    log = blocks.join(desc, "dataset_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    in_grid = F.col("known") & F.coalesce(_in_grid(), F.lit(False))
    log = log.withColumn("in_grid", in_grid).withColumn(
        "shape", F.when(F.col("in_grid"), _extent())
    )
    checked = _check_blocks(F.col("data"), F.col("compression"), F.col("data_type"), F.col("shape"))
    return log.select(
        "dataset_id", "grid", "written_at", "data",
        F.xxhash64("data").alias("data_hash"),
        F.length("data").cast("long").alias("n_bytes"),
        "known", "in_grid", "shape",
        checked["valid"].alias("valid"), checked["nonzero"].alias("nonzero"),
        "data_type", "compression", "dims", "block_size",
    )


def current_blocks(datasets: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per (dataset_id, grid) with a valid write: the latest one.

    Ties in ``written_at`` (identical retried rows) are broken by the data hash so the
    choice is deterministic."""
    # The first two checks need no payload: Spark makes them before it decodes any.
    log = annotated_log(datasets, blocks).filter(F.col("known") & F.col("in_grid")).filter(F.col("valid"))
    w = Window.partitionBy("dataset_id", "grid").orderBy(F.desc("written_at"), F.desc("data_hash"))
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    target = 1 << 20
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None, int]] = []
    pending = 0

    def flush():
        ids = np.concatenate([p[0] for p in parts])
        coords = np.concatenate([p[1].reshape(-1) for p in parts])
        ranks = np.concatenate([np.full(len(p[0]), p[4], dtype=np.int32) for p in parts])
        offsets = np.zeros(len(ids) + 1, dtype=np.int32)
        np.cumsum(ranks, out=offsets[1:])
        v = np.concatenate([p[2] for p in parts])
        iv_parts = [p[3] if p[3] is not None else np.zeros(len(p[0]), np.int64) for p in parts]
        iv_mask = np.concatenate([np.full(len(p[0]), p[3] is None) for p in parts])
        iv = pa.array(np.concatenate(iv_parts), mask=iv_mask, type=pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(coords, pa.int64())),
             pa.array(v, pa.float64()), iv],
            names=["dataset_id", "c", "v", "iv"],
        )

    for batch in batches:
        cols = batch.to_pydict()
        for ds, grid, bs, shape, data, codec, dtype in zip(
            cols["dataset_id"], cols["grid"], cols["block_size"], cols["shape"], cols["data"],
            cols["compression"], cols["data_type"],
        ):
            values = decode_block(data, codec, dtype, shape)
            idx = np.flatnonzero(nonzero_mask(values))
            if idx.size == 0:
                continue
            rank = len(shape)
            coords = np.empty((idx.size, rank), dtype=np.int64)
            stride = 1
            for d in range(rank):
                coords[:, d] = (idx // stride) % shape[d] + int(grid[d]) * int(bs[d])
                stride *= int(shape[d])
            vals = values[idx].astype(values.dtype.newbyteorder("="))
            v = vals.astype(np.float64)
            if vals.dtype.kind == "u" and vals.dtype.itemsize == 8:
                iv = vals.view(np.int64)  # uint64 keeps its bit pattern
            elif vals.dtype.kind in "iu":
                iv = vals.astype(np.int64)
            else:
                iv = None
            parts.append((np.full(idx.size, ds, dtype=np.int64), coords, v, iv, rank))
            pending += idx.size
            if pending >= target:
                yield flush()
                parts, pending = [], 0
    if parts:
        yield flush()


def explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Decode block rows (dataset_id, grid, block_size, shape, data, compression,
    data_type) into one voxel row per non-zero value (NaN counts as non-zero)."""
    cols = blocks_df.select("dataset_id", "grid", "block_size", "shape", "data", "compression", "data_type")
    return cols.mapInArrow(_explode_batches, VOXEL_SCHEMA)


def block_voxels(datasets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Non-zero voxels of every block-stored dataset, from its current blocks."""
    return explode_blocks(current_blocks(datasets, blocks))


def latest_blocks(datasets: DataFrame, blocks: DataFrame) -> DataFrame:
    """The current-block table: per position the latest valid write, the number of
    distinct writes there (invalid ones included), whether it is all zero and its size."""
    log = annotated_log(datasets, blocks).filter(F.col("known") & F.col("in_grid"))
    writes = log.groupBy("dataset_id", "grid").agg(
        F.count_distinct("written_at", "data_hash", "n_bytes").alias("n_writes")
    )
    w = Window.partitionBy("dataset_id", "grid").orderBy(F.desc("written_at"), F.desc("data_hash"))
    cur = (
        log.filter(F.col("valid"))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("dataset_id", "grid", "written_at", (F.col("nonzero") == 0).alias("all_zero"), "n_bytes")
    )
    return cur.join(writes, ["dataset_id", "grid"]).select(
        "dataset_id", "grid", "written_at", "n_writes", "all_zero", "n_bytes"
    )


def quarantine_blocks(datasets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct block writes that can never be current, with the first failing check."""
    log = annotated_log(datasets, blocks).filter(~F.col("valid"))
    reason = (
        F.when(~F.col("known"), "unknown_dataset")
        .when(~F.col("in_grid"), "outside_grid")
        .otherwise("undecodable")
    )
    return log.groupBy("dataset_id", "grid", "written_at", "data_hash", "n_bytes").agg(
        F.first(reason).alias("reason"), F.count(F.lit(1)).alias("n_rows")
    ).select("dataset_id", "grid", "written_at", "reason", "n_rows", "n_bytes")
