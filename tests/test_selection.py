"""Selections, masks and block counts against dense arrays, and what a selection reads."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dense_reference import Tables
from voxelframe.jobs import volumes
from voxelframe.operators.convert import crop, rescale
from voxelframe.volume import load


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, Tables(folder)


def _files_read(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_table_volumes_read_no_block(spark, small):
    vols = load(spark, small)
    assert _files_read(vols.voxels) == 4  # the catalogue twice, blocks and voxels
    assert _files_read(vols.where(F.col("storage") == "table").voxels) == 2


def test_crop_volume(spark, case):
    folder, t = case
    got = {(r["dataset_id"], r["x"], r["y"], r["z"]) for r in volumes.crop_volume(spark, folder).collect()}
    want = set()
    for ds in t.ids(lambda m: len(m["dims"]) == 3):
        box = t.vol[ds][4:36, 4:36, 2:10]
        want |= {(ds, *map(int, c)) for c in zip(*np.nonzero(box != 0))}
    assert got == want


def test_cropped_volumes_convert(spark, small):
    t = Tables(small)
    cut = crop(load(spark, small).where(F.col("data_type") == "int16"), (0, 0, 0), (9, 9, 3))
    got = rescale(cut, "uint8").voxels.groupBy("dataset_id").count().collect()
    # Zero lies in the middle of the range, so every voxel but the darkest has a value.
    want = {}
    for ds in t.ids(lambda m: m["data_type"] == "int16" and len(m["dims"]) == 3):
        box = t.vol[ds][:10, :10, :4]
        want[ds] = int(np.count_nonzero(np.floor((box + 32768) / 65535 * 255 + 0.5)))
    assert want and dict(map(tuple, got)) == want


def test_threshold_mask(spark, case):
    folder, t = case
    got = {(r["dataset_id"], tuple(r["c"])) for r in volumes.threshold_mask(spark, folder).collect()}
    want = set()
    for ds in t.ids(lambda m: m["data_type"] not in ("uint32", "uint64", "int64")):
        least = 0.5 if t.meta[ds]["data_type"].startswith("float") else 1000
        want |= {(ds, tuple(map(int, c))) for c in zip(*np.nonzero(t.vol[ds] >= least))}
    assert got == want


def test_nonempty_blocks(spark, case):
    folder, t = case
    got = {(r["dataset_id"], tuple(r["grid"])): (tuple(r["shape"]), r["nonzero"]) for r in volumes.nonempty_blocks(spark, folder).collect()}
    want = {}
    for ds, a in t.vol.items():
        size = t.meta[ds]["block_size"]
        for g in np.ndindex(*[-(-n // b) for n, b in zip(a.shape, size)]):
            block = a[tuple(slice(i * b, (i + 1) * b) for i, b in zip(g, size))]
            if np.any(block != 0):
                want[ds, g] = (block.shape, int(np.count_nonzero(block)))
    assert got == want


def test_slabs_are_two_blocks_thick(spark, case):
    folder, t = case
    rows = volumes.mip_slabs(spark, folder).collect()
    got = {(r["dataset_id"], r["axis"], r["slab_start"], r["u"], r["w"]): r["v"] for r in rows}
    want = {}
    for ds in t.intensity3():
        a = t.vol[ds]
        for axis in range(3):
            step = 2 * t.meta[ds]["block_size"][axis]
            for start in range(0, a.shape[axis], step):
                m = np.max(np.take(a, range(start, min(start + step, a.shape[axis])), axis=axis), axis=axis)
                m = np.where(np.isnan(m), m, np.maximum(m, 0))
                want |= {(ds, axis, start, int(u), int(w)): float(m[u, w]) for u, w in zip(*np.nonzero(m != 0))}
    assert set(got) == set(want)
    assert all(np.isclose(got[k], v, rtol=0, atol=0, equal_nan=True) for k, v in want.items())
