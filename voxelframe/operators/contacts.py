"""Which segments of a label volume touch, and over how many voxel faces.

Each block is compared with itself shifted by one voxel along every axis. To see contacts across
its border a block also gets the first plane of the next block on each axis; nothing else is
exchanged, and no voxels are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions.dtypes import exact_value
from voxelframe.volume import Volumes

CONTACTS = "dataset_id long, a long, b long, x long, y long, z long"


def _contact_counter(meta: dict[int, dict]):
    def count(block: pa.Table) -> pa.Table:
        ds, grid = block["dataset_id"][0].as_py(), block["grid"][0].as_py()
        size, dims = meta[ds]["block_size"], meta[ds]["dims"]
        shape = [min(b, n - g * b) for g, b, n in zip(grid, size, dims)]
        labels = np.zeros([n + 1 for n in shape], np.uint64)
        coords = block["c"].combine_chunks().flatten().to_numpy().reshape(-1, 3) - np.multiply(grid, size)
        labels[tuple(coords.T)] = block["iv"].to_numpy().view(np.uint64)
        inner = labels[tuple(slice(n) for n in shape)]
        pairs, axes = [], []
        for axis in range(3):
            after = labels[tuple(slice(int(i == axis), n + int(i == axis)) for i, n in enumerate(shape))]
            touch = (inner != 0) & (after != 0) & (inner != after)
            one, two = inner[touch], after[touch]
            pairs.append(np.stack([np.minimum(one, two), np.maximum(one, two)], 1))
            axes.append(np.full(len(one), axis))
        found, which = np.unique(np.concatenate(pairs), axis=0, return_inverse=True)
        faces = np.bincount(which.ravel() * 3 + np.concatenate(axes), minlength=3 * len(found)).reshape(-1, 3)
        columns = [np.full(len(found), ds), *np.ascontiguousarray(found.T).view(np.int64), *faces.T]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["dataset_id", "a", "b", "x", "y", "z"])

    return count


def label_contacts(vols: Volumes) -> DataFrame:
    """(dataset_id, a, b, faces) for every pair a < b of labels of rank-3 volumes that touch:
    ``faces`` counts their common voxel faces across X, Y and Z. 0 is background."""
    rows = vols.desc.select("dataset_id", "dims", "block_size").collect()
    meta = {r["dataset_id"]: {"dims": r["dims"], "block_size": r["block_size"]} for r in rows}
    c, size = F.col("c"), F.col("block_size")
    own = [F.floor(c[i] / size[i]) for i in range(3)]
    grids = [F.array(*own)]
    for axis in range(3):
        before = F.array(*[g - int(i == axis) for i, g in enumerate(own)])
        grids.append(F.when((c[axis] % size[axis] == 0) & (c[axis] > 0), before))
    voxels = vols.voxels.join(vols.desc.select("dataset_id", "block_size"), "dataset_id")
    voxels = voxels.select("dataset_id", F.explode(F.array_compact(F.array(*grids))).alias("grid"), "c", "iv")
    found = voxels.groupBy("dataset_id", "grid").applyInArrow(_contact_counter(meta), CONTACTS)
    found = found.groupBy("dataset_id", "a", "b").agg(F.array(*[F.sum(axis) for axis in "xyz"]).alias("faces"))
    found = found.join(vols.desc.select("dataset_id", "data_type"), "dataset_id")
    return found.select("dataset_id", *[exact_value(F.col(x), F.col("data_type")).alias(x) for x in "ab"], "faces")
