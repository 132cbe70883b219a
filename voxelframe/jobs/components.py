"""Connected-component jobs: the full labelling tool, its stages and its reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.jobs.common import label_3d, xyz_rows
from voxelframe.operators.components import (
    Components, Foreground, components, final_blocks, final_labels, label_blocks, labelled_blocks, measure, merge_equivalences,
    touching_labels, voxel_rows, with_new_ids, write_labels,
)
from voxelframe.operators.contacts import label_contacts
from voxelframe.operators.downsample import downsample_mean, downsample_mode
from voxelframe.session import work_dir, written
from voxelframe.sources.blockstore import StoreError, dataset_exists
from voxelframe.volume import Volumes, load

MIN_SIZE = 20
BRIGHT = 1000


def _labels_volume(labels: DataFrame, desc: DataFrame) -> Volumes:
    """Final labels as a uint64 volume (ids stay exact in ``iv``)."""
    vox = labels.select("dataset_id", "c", F.col("label").cast("double").alias("v"), F.col("label").alias("iv"))
    return Volumes(vox, desc.withColumn("data_type", F.lit("uint64")))


def stats_lines(numbered: DataFrame, sizes: DataFrame, min_size: int) -> DataFrame:
    """The statistics report as rows (dataset_id, sec, k1, line), in report order by
    (dataset_id, sec, k1): the kept total, the unfiltered total when filtering, the
    size histogram largest first, then each final id with its size."""
    totals = sizes.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_total"))
    kept = totals.join(numbered.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_kept")), "dataset_id", "left")
    kept = kept.withColumn("n_kept", F.coalesce("n_kept", F.lit(0).cast("long")))
    hist = numbered.groupBy("dataset_id", "size").agg(F.count(F.lit(1)).alias("n"))
    lines = kept.select("dataset_id", F.lit(0).alias("sec"), F.lit(0).cast("long").alias("k1"),
                        F.format_string("Number of components: %d", "n_kept").alias("line"))
    if min_size:
        lines = lines.unionByName(totals.select(
            "dataset_id", F.lit(1).alias("sec"), F.lit(0).cast("long").alias("k1"),
            F.format_string("Number of components before size filtering: %d", "n_total").alias("line")))
    lines = lines.unionByName(hist.select(
        "dataset_id", F.lit(2).alias("sec"), (-F.col("size")).alias("k1"),
        F.format_string("Size %d: %d components", "size", "n").alias("line")))
    return lines.unionByName(numbered.select(
        "dataset_id", F.lit(3).alias("sec"), F.col("label").alias("k1"),
        F.format_string("Component %d: %d voxels", "label", "size").alias("line")))


def write_stats_report(numbered: DataFrame, sizes: DataFrame, path: str, min_size: int) -> DataFrame:
    """Write the statistics report as text, each line prefixed by the dataset id; returns
    the per-dataset totals."""
    # A global sort range-partitions the lines, so a dataset with very many components
    # is spread over many tasks; the part files, in name order, hold the report in order.
    (stats_lines(numbered, sizes, min_size).orderBy("dataset_id", "sec", "k1")
     .select(F.concat_ws("\t", F.col("dataset_id").cast("string"), "line").alias("value"))
     .write.text(path))
    totals = sizes.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_total"))
    kept = numbered.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_kept"))
    return totals.join(kept, "dataset_id", "left")


def labelling_tool(vols: Volumes, out_dir: str, rule: Foreground = Foreground(), box: bool = False,
                   min_size: int = 0, stats: bool = True) -> tuple[DataFrame, DataFrame, Components]:
    """The components tool: label, merge, filter by size, renumber, write the labels as
    uint64 block datasets ``<out_dir>/<dataset_id>`` and the statistics report.
    Existing outputs are refused before any work starts."""
    ids = [r["dataset_id"] for r in vols.desc.select("dataset_id").collect()]
    targets = {ds: os.path.join(out_dir, "labels", str(ds)) for ds in ids}
    for path in targets.values():
        if dataset_exists(path):
            raise StoreError(f"output {path} exists")
    comp = components(vols, rule, box)
    blocks, numbered = final_blocks(comp, min_size)
    blocks = written(blocks, "final-blocks")
    write_labels(blocks, vols.desc, targets)
    if stats:
        write_stats_report(numbered, comp.sizes, os.path.join(out_dir, "stats"), min_size)
    return voxel_rows(blocks, "label"), numbered, comp


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Face-connected foreground components of every volume, labelled 1..K by their
    first voxel; labels written as uint64 datasets with a statistics report."""
    labels, _, _ = labelling_tool(load(spark, tables_dir), work_dir(spark, "components"))
    return labels


def connected_components_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components where voxels touching by face, edge or corner belong together."""
    labels, _, _ = labelling_tool(load(spark, tables_dir), work_dir(spark, "components-box"), box=True, stats=False)
    return labels


def _bright(spark: SparkSession, tables_dir: str) -> Volumes:
    return load(spark, tables_dir).where(F.col("data_type") == "uint16")


def connected_components_min_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bright uint16 structures (v >= 1000), face connectivity, at least 20 voxels."""
    labels, _, _ = labelling_tool(_bright(spark, tables_dir), work_dir(spark, "components-min"),
                                  Foreground(BRIGHT), min_size=MIN_SIZE)
    return labels


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voxel count of every face-connected component, by final label."""
    comp = components(load(spark, tables_dir))
    _, numbered = final_labels(comp)
    return numbered.select("dataset_id", "label", "size")


def _bright_components(spark: SparkSession, tables_dir: str):
    vols = _bright(spark, tables_dir)
    comp = components(vols, Foreground(BRIGHT))
    _, numbered = final_labels(comp, MIN_SIZE)
    return vols, comp, numbered


def component_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of kept bright components per size, largest size first."""
    _, _, numbered = _bright_components(spark, tables_dir)
    hist = numbered.groupBy("dataset_id", "size").agg(F.count(F.lit(1)).alias("n_components"))
    return hist.orderBy("dataset_id", F.desc("size"))


def component_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uint16 dataset: components before and after the size filter, kept voxels
    and the largest kept size; the text report is written alongside."""
    vols, comp, numbered = _bright_components(spark, tables_dir)
    write_stats_report(numbered, comp.sizes, os.path.join(work_dir(spark, "component-stats"), "stats"), MIN_SIZE)
    totals = comp.sizes.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_total"))
    kept = numbered.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_kept"), F.sum("size").alias("kept_voxels"), F.max("size").alias("largest")
    )
    zero = F.lit(0).cast("long")
    out = vols.desc.select("dataset_id").join(totals, "dataset_id", "left").join(kept, "dataset_id", "left")
    return out.select(
        "dataset_id", *[F.coalesce(c, zero).alias(c) for c in ("n_total", "n_kept", "kept_voxels", "largest")]
    )


def label_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block-local face-connected components with volume-unique provisional ids."""
    return label_blocks(load(spark, tables_dir))


def touching_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of provisional ids that touch across a block boundary."""
    vols = load(spark, tables_dir)
    return touching_labels(written(labelled_blocks(vols), "labelled-blocks"), vols.desc)


def merge_equivalences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every provisional id mapped to the smallest id it is transitively joined to."""
    vols = load(spark, tables_dir)
    blocks = written(labelled_blocks(vols), "labelled-blocks")
    mapping = merge_equivalences(touching_labels(blocks, vols.desc))
    ids = blocks.select("dataset_id", F.explode("ids").alias("block_label"))
    return ids.join(mapping, ["dataset_id", "block_label"], "left").select(
        "dataset_id", "block_label", F.coalesce("root", "block_label").alias("root")
    )


def relabel_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each foreground voxel with the root of its merged component."""
    comp = components(load(spark, tables_dir))
    return comp.rooted


def filter_min_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voxels of face-connected components with at least 20 voxels, with their root."""
    comp = components(load(spark, tables_dir))
    kept = comp.sizes.filter(F.col("size") >= MIN_SIZE).select("dataset_id", "root")
    kept = comp.provisional.join(kept, ["dataset_id", "root"]).select("dataset_id", "block_label", "root")
    return voxel_rows(with_new_ids(comp.blocks, kept, "root"), "root")


def renumber_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roots of components with at least 20 voxels mapped to gap-free ids 1..K."""
    comp = components(load(spark, tables_dir))
    _, numbered = final_labels(comp, MIN_SIZE)
    return numbered.select("dataset_id", "root", "size", "label")


def connected_components_low_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """int16 volumes at threshold -1: absent and zero voxels are foreground, so one
    giant component forms around the few values <= -2."""
    vols = load(spark, tables_dir).where(F.col("data_type") == "int16")
    comp = components(vols, Foreground(-1))
    labels, _ = final_labels(comp)
    c = F.col("c")
    return labels.select("dataset_id", c[0].alias("x"), c[1].alias("y"), c[2].alias("z"), "label")


def downsampled_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bright structures (v >= 1000) found on a 2x2x2 mean-downsampled copy of each
    rank-3 uint16 volume."""
    vols = load(spark, tables_dir).where((F.col("data_type") == "uint16") & (F.col("rank") == 3))
    down = downsample_mean(vols, [2, 2, 2])
    down = Volumes(down.voxels.checkpoint(eager=True), down.desc)
    labels, _ = final_labels(components(down, Foreground(BRIGHT)))
    c = F.col("c")
    return labels.select("dataset_id", c[0].alias("x"), c[1].alias("y"), c[2].alias("z"), "label")


def component_label_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Face-connected component labels of each rank-3 volume, downsampled 2x2x2 by
    majority vote for overview display."""
    vols = load(spark, tables_dir).where(F.col("rank") == 3)
    labels, _ = final_labels(components(vols))
    lab = _labels_volume(labels, vols.desc)
    down = downsample_mode(lab, [2, 2, 2])
    return xyz_rows(down, "label").withColumn("label", F.col("label").cast("long"))


def component_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics report of face-connected components of at least 20 voxels per
    volume, as rows (dataset_id, section, key, line): section 0 the kept total, 1 the
    total before the size filter, 2 the size histogram (key = -size), 3 one line per
    final id (key = id)."""
    vols = load(spark, tables_dir)
    comp = components(vols)
    _, numbered = final_labels(comp, MIN_SIZE)
    lines = stats_lines(numbered, comp.sizes, MIN_SIZE)
    return lines.select("dataset_id", F.col("sec").alias("section"), F.col("k1").alias("key"), "line")


def object_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, place, extent and brightness of every bright uint16 structure of at least 20 voxels."""
    vols = _bright(spark, tables_dir)
    found = measure(components(vols, Foreground(BRIGHT), values_too=True), vols.desc, MIN_SIZE)
    return found.withColumn("v_max", F.col("v_max").cast("int"))


def touching_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of segments that touch in every label volume, with the faces they share per axis."""
    return label_contacts(load(spark, tables_dir).where(label_3d()))
