"""Value conversions, masks and re-layout of whole volumes.

* ``rescale`` clamps and maps linearly to another type's range; when the mapping
  moves 0 (``int16`` → ``uint8`` sends 0 to 128) the absent voxels are densified
  block by block so every voxel of the grid gets its value.
* ``threshold`` keeps the foreground (``v >= t``; ``v > 0`` when ``t`` is 0 or none),
  NaN never being foreground.
* ``crop`` restricts to an inclusive box and moves the origin to its corner.
* ``narrow_check`` decides the image type of a dataset and counts values that do not
  fit it; ``fill_missing`` gives absent blocks a fill value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.functions.dtypes import DTYPES, iv_from_double, range_hi, range_lo, store_as
from voxelframe.functions.grid import block_key, dense_voxels, grid_blocks
from voxelframe.sources.codecs import block_extent
from voxelframe.volume import Volumes


def linear_map(v: Column, a: Column, b: Column, p: Column, q: Column) -> Column:
    """Clamp to [a, b] and map linearly to [p, q]: ``v <= a`` gives p, else ``v >= b``
    gives q, else ``(v - a) / (b - a) * (q - p) + p``."""
    return F.when(v <= a, p).when(v >= b, q).otherwise((v - a) / (b - a) * (q - p) + p)


def _converted(v: Column, in_type: Column, out_type: str, lo: Column, hi: Column) -> Column:
    p = F.lit(float(DTYPES[out_type].lo))
    q = F.lit(float(DTYPES[out_type].hi))
    mapped = linear_map(v, lo, hi, p, q)
    # NaN compares greater than everything in Spark; it maps to 0 like the clamp of Java.
    mapped = F.when(F.isnan(v), F.lit(0.0)).otherwise(mapped)
    stored = store_as(mapped, F.lit(out_type))
    # The range is ignored when the type does not change: values pass unchanged.
    return F.when(in_type == out_type, v).otherwise(stored)


def _block_filler(meta: dict[int, dict]):
    """Gives every voxel of a block a value: its own, or its dataset's value for absent ones."""

    def fill(block: pa.Table) -> pa.Table:
        ds, grid = block["dataset_id"][0].as_py(), block["grid"][0].as_py()
        m = meta[ds]
        shape, origin = block_extent(grid, m["block_size"], m["dims"]), np.multiply(grid, m["block_size"])
        values = np.full(shape, m["z0"], order="F")
        stored = block.filter(block["c"].is_valid())
        coords = stored["c"].combine_chunks().flatten().to_numpy().reshape(-1, len(shape)) - origin
        values[tuple(coords.T)] = stored["v"].to_numpy()
        found = np.argwhere(values != 0)
        ends = pa.array(np.arange(0, found.size + 1, len(shape), dtype=np.int32))
        where = pa.ListArray.from_arrays(ends, pa.array((found + origin).ravel()))
        return pa.Table.from_arrays([pa.array(np.full(len(found), ds)), where, pa.array(values[tuple(found.T)])], ["dataset_id", "c", "v"])

    return fill


def rescale(vols: Volumes, out_type: str, value_range: tuple[float | Column, float | Column] | None = None) -> Volumes:
    """Convert every voxel (absent ones as 0) to ``out_type``.

    ``value_range`` is the input range, as numbers or columns of the descriptors; by default the
    input type's own range. Values whose type does not change stay exact."""
    in_type = F.col("data_type")
    lo, hi = [e if isinstance(e, Column) else F.lit(float(e)) for e in value_range or (range_lo(in_type), range_hi(in_type))]
    ranges = vols.desc.select("dataset_id", "data_type", "dims", "block_size", lo.alias("lo"), hi.alias("hi"))

    def conv(v: Column) -> Column:
        return _converted(v, in_type, out_type, F.col("lo"), F.col("hi"))

    joined = vols.voxels.join(ranges, "dataset_id")
    iv = F.when(in_type == out_type, F.col("iv")).otherwise(iv_from_double(F.col("new"), F.lit(out_type)))
    stored = joined.withColumn("new", conv(F.col("v"))).select("dataset_id", "c", F.col("new").alias("v"), iv.alias("iv"))

    # Datasets whose absent voxels convert to a non-zero value need every voxel: block by block.
    moved = [r.asDict() for r in ranges.withColumn("z0", conv(F.lit(0.0))).filter("z0 != 0").collect()]
    if moved:
        ids = [r["dataset_id"] for r in moved]
        of_moved = F.col("dataset_id").isin(ids)
        blocks = grid_blocks(vols.desc.filter(of_moved)).select("dataset_id", "grid", F.lit(None).cast("array<bigint>").alias("c"), F.lit(None).cast("double").alias("v"))
        sizes = vols.desc.select("dataset_id", "block_size")
        inner = stored.filter(of_moved).join(sizes, "dataset_id").select("dataset_id", block_key().alias("grid"), "c", "v")
        filler = _block_filler({r["dataset_id"]: r for r in moved})
        dense = inner.unionByName(blocks).groupBy("dataset_id", "grid").applyInArrow(filler, "dataset_id long, c array<long>, v double")
        dense = dense.withColumn("iv", iv_from_double(F.col("v"), F.lit(out_type)))
        stored = stored.filter(~of_moved).unionByName(dense)
    return Volumes(stored.filter("v != 0"), vols.desc.withColumn("data_type", F.lit(out_type)))


def threshold(vols: Volumes, t: float | None) -> Volumes:
    """Foreground voxels: ``v >= t``, or ``v > 0`` when ``t`` is None or 0.  NaN never."""
    v = F.col("v")
    cond = (v > 0) if (t is None or t == 0) else (v >= F.lit(float(t)))
    return Volumes(vols.voxels.filter(cond & ~F.isnan(v)), vols.desc)


def crop(vols: Volumes, lo: Sequence[int], hi: Sequence[int], translate: bool = True) -> Volumes:
    """Inclusive box ``lo..hi`` cut at the dims; with ``translate`` the origin moves to ``lo``."""
    vols = vols.where(F.col("rank") == len(lo)).near_box(lo, hi)
    desc = vols.desc
    lo_arr = F.array(*[F.lit(int(x)).cast("long") for x in lo])
    hi_arr = F.array(*[F.lit(int(x)).cast("long") for x in hi])
    inside = F.forall(
        F.arrays_zip(F.col("c").alias("c"), lo_arr.alias("lo"), hi_arr.alias("hi")),
        lambda s: (s["c"] >= s["lo"]) & (s["c"] <= s["hi"]),
    )
    vox = vols.voxels.filter(inside)
    if translate:
        vox = vox.withColumn("c", F.zip_with("c", lo_arr, lambda a, b: a - b))
    new_dims = F.zip_with(
        F.zip_with("dims", hi_arr, lambda n, h: F.least(h, n - 1)), lo_arr, lambda h, lw: h - lw + 1
    ) if translate else F.col("dims")
    return Volumes(vox, desc.withColumn("dims", new_dims).filter(F.forall("dims", lambda x: x >= 1)))


def image_type(dtype: Column) -> Column:
    """Image type used for slices: float types → float32, 8-bit integers → uint8,
    other integers → uint16."""
    return (
        F.when(dtype.isin("float32", "float64"), "float32")
        .when(dtype.isin("int8", "uint8"), "uint8")
        .otherwise("uint16")
    )


def fits_image(v: Column, itype: Column) -> Column:
    """A value fits its image type when it is in range (NaN and finite float32 values
    fit float32)."""
    f32_max = 3.4028234663852886e38
    return (
        F.when(itype == "uint8", (v >= 0) & (v <= 255))
        .when(itype == "uint16", (v >= 0) & (v <= 65535))
        .otherwise(F.isnan(v) | ((v >= -f32_max) & (v <= f32_max)))
    )


def narrow_check(vols: Volumes) -> DataFrame:
    """Per dataset: image_type, n_bad (non-zero voxels that do not fit) and ok."""
    desc = vols.desc.select("dataset_id", image_type(F.col("data_type")).alias("image_type"))
    bad = vols.voxels.join(desc, "dataset_id").filter(~fits_image(F.col("v"), F.col("image_type")))
    counts = bad.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_bad"))
    out = desc.join(counts, "dataset_id", "left").withColumn("n_bad", F.coalesce("n_bad", F.lit(0).cast("long")))
    return out.select("dataset_id", "image_type", "n_bad", (F.col("n_bad") == 0).alias("ok"))


def fill_missing(vols: Volumes, present_blocks: DataFrame, fill: float) -> Volumes:
    """Voxels of blocks absent from ``present_blocks`` (dataset_id, grid) become ``fill``;
    stored voxels keep their values."""
    absent = grid_blocks(vols.desc).join(present_blocks.select("dataset_id", "grid"), ["dataset_id", "grid"], "left_anti")
    ranks = sorted(r["rank"] for r in vols.desc.select("rank").distinct().collect())
    absent = absent.join(vols.desc.select("dataset_id", "data_type"), "dataset_id")
    filled = dense_voxels(absent, ranks, keep=("data_type",)).select(
        "dataset_id", "c", F.lit(float(fill)).alias("v"),
        iv_from_double(F.lit(float(fill)), F.col("data_type")).alias("iv"),
    )
    out = vols.voxels.unionByName(filled).filter(F.col("v") != 0) if fill != 0 else vols.voxels
    return Volumes(out, vols.desc)
