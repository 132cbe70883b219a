"""Jobs that write the block store: import of table volumes, overwrite, conversion,
rechunking, recompression and parallel removal."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.functions.grid import block_key
from voxelframe.operators.convert import rescale, threshold
from voxelframe.session import read_table, work_dir
from voxelframe.sources.blocks import current_blocks, explode_blocks
from voxelframe.sources.catalog import descriptors
from voxelframe.sources.blockstore import read_dataset_blocks, read_voxels, write_block_rows, write_rechunked, write_volumes
from voxelframe.sources.remove import remove_datasets as remove_store_datasets
from voxelframe.volume import Volumes, load

CONVERT_RANGE = (100.0, 3600.0)
CONVERT_BLOCK = [32, 32, 32]
REWRITE_BLOCK = 32
OVERWRITE_THRESHOLD = 1000


def _above(path: str) -> list[str]:
    """The groups that ``path`` lies in."""
    parts = path.split("/")
    return ["/".join(parts[:i]) for i in range(1, len(parts))]


def _targets(desc: DataFrame, root: str) -> dict[int, str]:
    """Dataset paths mirrored below ``root``: <root>/<container>/<path>. Where several datasets
    name one path, or one inside another's, the smallest id keeps it and the others get a
    folder of their own, ``<root>/dataset-<id>/<container>/<path>``."""
    rows = {r["dataset_id"]: r for r in desc.select("dataset_id", "container", "path").collect()}
    out, datasets, groups = {}, set(), set()
    for ds, r in sorted(rows.items()):
        rel = (r["container"].strip("/") + "/" + r["path"].strip("/")).strip("/")
        if rel in datasets or rel in groups or not datasets.isdisjoint(_above(rel)):
            rel = f"dataset-{ds}/{rel}"
        datasets.add(rel)
        groups.update(_above(rel))
        out[ds] = os.path.join(root, rel)
    return out


def block_store_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table-stored volume written as a block dataset with its own block size and
    codec; only non-zero blocks are stored."""
    vols = load(spark, tables_dir).where(F.col("storage") == "table")
    written = write_volumes(vols, _targets(vols.desc, work_dir(spark, "block-store")))
    return written.select("dataset_id", "grid", "shape", "nonzero")


def _materialise_store(spark: SparkSession, tables_dir: str, cond, root: str,
                       keep_zero_blocks: bool = True) -> tuple[dict[int, str], DataFrame]:
    """Write the current blocks of the selected block datasets, bytes unchanged, as a
    store below ``root``; returns the paths and the descriptors."""
    datasets = read_table(spark, tables_dir, "datasets")
    desc = descriptors(datasets).filter((F.col("storage") == "blocks") & cond)
    cur = current_blocks(datasets, read_table(spark, tables_dir, "blocks")).join(
        desc.select("dataset_id"), "dataset_id", "left_semi")
    if not keep_zero_blocks:
        cur = cur.filter(F.col("nonzero") > 0)
    targets = _targets(desc, root)
    write_block_rows(cur, desc, targets)
    return targets, desc


def block_store_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uint16 block datasets overwritten in place by a thresholded (v >= 1000) version;
    blocks whose new content is empty disappear.  Returns the blocks stored afterwards,
    listed from the store itself."""
    root = work_dir(spark, "overwrite")
    targets, desc = _materialise_store(spark, tables_dir, F.col("data_type") == "uint16", root)
    vols = load(spark, tables_dir).where((F.col("storage") == "blocks") & (F.col("data_type") == "uint16"))
    sparse = threshold(vols, OVERWRITE_THRESHOLD)
    write_volumes(sparse, targets, overwrite=True)
    stored = read_dataset_blocks(spark, targets)
    vox = explode_blocks(stored).join(desc.select("dataset_id", "block_size"), "dataset_id")
    counts = vox.groupBy("dataset_id", block_key().alias("grid")).agg(F.count(F.lit(1)).alias("nonzero"))
    listed = stored.select("dataset_id", "grid")
    return listed.join(counts, ["dataset_id", "grid"], "left").select(
        "dataset_id", "grid", F.coalesce("nonzero", F.lit(0).cast("long")).alias("nonzero"))


def convert_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uint16 volumes converted to uint8 from the range [100, 3600], rewritten with
    32-cube blocks and gzip next to each input; rows are read back from the output."""
    vols = load(spark, tables_dir).where((F.col("data_type") == "uint16") & (F.col("rank") == 3))
    conv = rescale(vols, "uint8", CONVERT_RANGE)
    conv = Volumes(conv.voxels, conv.desc.withColumn("block_size", F.array(*[F.lit(b) for b in CONVERT_BLOCK]))
                   .withColumn("compression", F.lit("gzip")))
    root = work_dir(spark, "converted")
    targets = {ds: p + "-uint8" for ds, p in _targets(vols.desc, root).items()}
    write_volumes(conv, targets)
    back = read_voxels(spark, targets)
    c = F.col("c")
    return back.select("dataset_id", c[0].alias("x"), c[1].alias("y"), c[2].alias("z"), F.col("v").cast("int").alias("v"))


def rechunk_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block dataset rewritten with 32-voxel blocks on its first three axes (later
    axes keep theirs); values, type and codec unchanged."""
    datasets = read_table(spark, tables_dir, "datasets")
    desc = descriptors(datasets).filter(F.col("storage") == "blocks")
    rows = [r.asDict() for r in desc.collect()]
    for row in rows:
        row["block_size"] = [REWRITE_BLOCK if i < 3 else b for i, b in enumerate(row["block_size"])]
    targets = {ds: p + "-rechunked" for ds, p in _targets(desc, work_dir(spark, "rechunked")).items()}
    return write_rechunked(current_blocks(datasets, read_table(spark, tables_dir, "blocks")), rows, targets)


def recompress_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block dataset rewritten with xz compression, block by block (no shuffle);
    all-zero current blocks are not written."""
    datasets = read_table(spark, tables_dir, "datasets")
    desc = descriptors(datasets).filter(F.col("storage") == "blocks")
    cur = current_blocks(datasets, read_table(spark, tables_dir, "blocks")).filter(F.col("nonzero") > 0)
    targets = {ds: p + "-xz" for ds, p in _targets(desc, work_dir(spark, "recompressed")).items()}
    written = write_block_rows(cur, desc, targets, recode="xz")
    return written.select("dataset_id", "grid", "shape", "nonzero")


def remove_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the block store from the tables (current blocks, all-zero ones
    included), then removes every float32 dataset in parallel, leaf files first,
    keeping parent groups and all other datasets."""
    root = work_dir(spark, "store")
    targets, desc = _materialise_store(spark, tables_dir, F.lit(True), root)
    doomed = [r["dataset_id"] for r in desc.filter(F.col("data_type") == "float32").select("dataset_id").collect()]
    return remove_store_datasets(spark, root, {ds: targets[ds] for ds in doomed})
