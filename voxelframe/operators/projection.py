"""Maximum intensity projections along X, Y and Z in one pass.

Each voxel is emitted once per axis with the key (axis, slab start, u, w), where
(u, w) are the two remaining coordinates in their order; one ``groupBy`` with ``max``
builds all three projections, with partial aggregation before the shuffle.  Absent
voxels count as 0, so a pixel is ``max(0, max along the line)``; NaN propagates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.volume import Volumes


def max_projection(vols: Volumes, slab_blocks: int | None = None) -> DataFrame:
    """Rows (dataset_id, axis, slab_start, u, w, v) of the rank-3 volumes in ``vols``.

    ``slab_blocks`` is the slab thickness per axis in blocks; without it every axis
    has one slab starting at 0."""
    desc = vols.desc.filter(F.col("rank") == 3).select("dataset_id", "block_size")
    df = vols.voxels.join(desc, "dataset_id")
    c = F.col("c")

    def slab(a: int):
        if slab_blocks is None:
            return F.lit(0).cast("long")
        t = F.col("block_size")[a].cast("long") * slab_blocks
        return F.floor(c[a] / t).cast("long") * t

    keys = F.array(
        F.struct(F.lit(0).alias("axis"), slab(0).alias("slab_start"), c[1].alias("u"), c[2].alias("w")),
        F.struct(F.lit(1).alias("axis"), slab(1).alias("slab_start"), c[0].alias("u"), c[2].alias("w")),
        F.struct(F.lit(2).alias("axis"), slab(2).alias("slab_start"), c[0].alias("u"), c[1].alias("w")),
    )
    rows = df.select("dataset_id", F.explode(keys).alias("k"), "v").select("dataset_id", "k.*", "v")
    agg = rows.groupBy("dataset_id", "axis", "slab_start", "u", "w").agg(F.max("v").alias("m"))
    return agg.select(
        "dataset_id", "axis", "slab_start", "u", "w", F.greatest(F.lit(0.0), F.col("m")).alias("v")
    ).filter(F.col("v") != 0)
