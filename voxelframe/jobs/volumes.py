"""Jobs that transform whole volumes: masks, crops, conversions, projections and
downsampling.  Each reads the tables under ``tables_dir`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.functions.grid import block_key, block_shape
from voxelframe.jobs.common import intensity_3d, label_3d, xyz_exact, xyz_rows
from voxelframe.operators.convert import crop, fill_missing, narrow_check, rescale, threshold
from voxelframe.operators.downsample import downsample_mean, downsample_mode
from voxelframe.operators.projection import max_projection
from voxelframe.operators.ranks import values_at_percents
from voxelframe.session import read_table, work_dir, written
from voxelframe.sources.blocks import current_blocks
from voxelframe.sources.blockstore import write_volumes
from voxelframe.volume import Volumes, exact_columns, load

# Fixed parameters of the registered jobs.
CROP_LO, CROP_HI = (4, 4, 2), (35, 35, 9)
INT_THRESHOLD, FLOAT_THRESHOLD = 1000, 0.5
FILL_VALUE = 7


def crop_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An inclusive box cut out of every rank-3 volume, origin moved to its corner."""
    vols = crop(load(spark, tables_dir), CROP_LO, CROP_HI)
    df = vols.voxels.join(vols.desc.select("dataset_id", "data_type"), "dataset_id")
    c = F.col("c")
    return df.select(
        "dataset_id", c[0].alias("x"), c[1].alias("y"), c[2].alias("z"), *exact_columns(df, F.col("data_type"))
    )


def threshold_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreground voxels of intensity volumes: v >= 1000 for integers, v >= 0.5 for floats."""
    vols = load(spark, tables_dir).where(~F.col("data_type").isin("uint32", "uint64", "int64"))
    ints = threshold(vols.where(~F.col("data_type").isin("float32", "float64")), INT_THRESHOLD)
    floats = threshold(vols.where(F.col("data_type").isin("float32", "float64")), FLOAT_THRESHOLD)
    return ints.voxels.unionByName(floats.voxels).select("dataset_id", "c")


def narrow_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image type per dataset and the number of non-zero values that would not fit it."""
    return narrow_check(load(spark, tables_dir))


def nonempty_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks of each dataset's own grid holding a non-zero voxel, with extent and count."""
    vols = load(spark, tables_dir)
    df = vols.voxels.join(vols.desc.select("dataset_id", "block_size", "dims"), "dataset_id")
    counts = df.groupBy("dataset_id", block_key().alias("grid")).agg(F.count(F.lit(1)).alias("nonzero"))
    out = counts.join(vols.desc.select("dataset_id", "block_size", "dims"), "dataset_id")
    return out.select(
        "dataset_id", "grid",
        F.expr("transform(sequence(0, size(grid) - 1), i -> grid[i] * block_size[i])").alias("origin"),
        block_shape().alias("shape"),
        "nonzero",
    )


def rescale_to_uint8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every volume converted to uint8 from its type's default range (absent voxels
    included, so types whose 0 maps elsewhere yield dense rows)."""
    vols = rescale(load(spark, tables_dir), "uint8")
    return vols.voxels.select("dataset_id", "c", F.col("v").cast("int").alias("v"))


def fill_missing_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block-stored intensity volumes with every voxel of an absent block set to 7."""
    datasets = read_table(spark, tables_dir, "datasets")
    blocks = read_table(spark, tables_dir, "blocks")
    vols = load(spark, tables_dir).where(intensity_3d() & (F.col("storage") == "blocks"))
    present = current_blocks(datasets, blocks).select("dataset_id", "grid")
    return xyz_rows(fill_missing(vols, present, FILL_VALUE))


def max_intensity_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum projections along X, Y and Z of every intensity volume, in one pass."""
    vols = load(spark, tables_dir).where(intensity_3d())
    return max_projection(vols).drop("slab_start")


def mip_slabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum projections over slabs two blocks thick along each axis."""
    vols = load(spark, tables_dir).where(intensity_3d())
    return max_projection(vols, slab_blocks=2)


def _write_levels(spark: SparkSession, levels: list[tuple[int, Volumes]], name: str) -> None:
    """Write each level as its own dataset under a fresh output folder."""
    out = work_dir(spark, name)
    for level, vols in levels:
        ids = [r["dataset_id"] for r in vols.desc.select("dataset_id").collect()]
        write_volumes(vols, {ds: os.path.join(out, str(ds), f"s{level}") for ds in ids})


def _computed(vols: Volumes, name: str) -> Volumes:
    """``vols`` with its voxels computed once, for jobs that both write and return them."""
    return Volumes(written(vols.voxels, name), vols.desc)


def downsample_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intensity volume halved on each axis by 2x2x2 box means; the level is
    written with its downsampling factors, type and codec."""
    vols = load(spark, tables_dir).where(intensity_3d())
    down = _computed(downsample_mean(vols, [2, 2, 2]), "downsample-mean-voxels")
    _write_levels(spark, [(1, down)], "downsample-mean")
    return xyz_rows(down)


def downsample_mean_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-D and 4-D block datasets halved on their spatial axes (a 4th axis is a channel)."""
    vols = load(spark, tables_dir).where(
        (F.col("storage") == "blocks") & F.col("rank").isin(2, 4) & ~F.col("data_type").isin("uint64", "int64")
    )
    factors = F.when(F.col("rank") == 2, F.array(F.lit(2), F.lit(2))).otherwise(
        F.array(F.lit(2), F.lit(2), F.lit(2), F.lit(1))
    )
    down = _computed(downsample_mean(vols, factors), "downsample-nd-voxels")
    _write_levels(spark, [(1, down)], "downsample-nd")
    return down.voxels.select("dataset_id", "c", "v")


def downsample_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2x2x2 box means on a grid shifted by one voxel in X and Y; edge boxes average
    only their in-bounds voxels."""
    vols = load(spark, tables_dir).where(intensity_3d())
    return xyz_rows(downsample_mean(vols, [2, 2, 2], [1, 1, 0]))


def downsample_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label volumes halved by the most frequent label per 2x2x2 box (0 votes; ties to
    the smaller value)."""
    vols = load(spark, tables_dir).where(label_3d())
    return xyz_exact(downsample_mode(vols, [2, 2, 2]))


def downsample_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean downsampling by (2,2,1) and then (2,2,2) of the rounded first level; every
    level is written with its cumulative factors."""
    vols = load(spark, tables_dir).where(intensity_3d())
    levels = []
    cur = vols
    for level, f in enumerate([[2, 2, 1], [2, 2, 2]], start=1):
        cur = downsample_mean(cur, f)
        cur = Volumes(written(cur.voxels, "voxels"), cur.desc)
        levels.append((level, cur))
    _write_levels(spark, levels, "downsample-chain")
    return _union_levels(levels)


def _union_levels(levels: list[tuple[int, Volumes]]) -> DataFrame:
    out = None
    for level, vols in levels:
        df = xyz_rows(vols).withColumn("level", F.lit(level).cast("int"))
        out = df if out is None else out.unionByName(df)
    return out.select("dataset_id", "level", "x", "y", "z", "v")


def auto_range_uint8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intensity volumes as uint8, from the range between the 1st and 99th percentile of their own
    non-zero voxels; written as datasets that record the range."""
    vols = load(spark, tables_dir).where(intensity_3d() & (F.col("data_type") != "uint8"))
    found = values_at_percents(vols.voxels, [1, 99]).groupBy("dataset_id").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    attrs = F.create_map(F.lit("valueRange"), F.array("low", "high")).alias("attrs")
    desc = written(vols.desc.join(found, "dataset_id").select(vols.desc["*"], "low", "high", attrs), "ranges")
    conv = rescale(Volumes(vols.voxels, desc), "uint8", (F.col("low"), F.col("high")))
    conv = Volumes(written(conv.voxels, "converted"), conv.desc)
    out = work_dir(spark, "auto-range")
    write_volumes(conv, {r["dataset_id"]: os.path.join(out, str(r["dataset_id"])) for r in desc.select("dataset_id").collect()})
    return xyz_rows(conv).withColumn("v", F.col("v").cast("int"))
