"""Containers opened, copied and removed by path alone."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from dense_reference import Tables
from voxelframe.jobs.writers import rechunk_dataset


def files_below(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs}


def test_rechunked_blocks_hold_the_same_voxels(spark, odd):
    tables = Tables(odd)
    expected = {}
    for ds in tables.ids(lambda m: m["storage"] == "blocks"):
        meta = tables.meta[ds]
        size = [32 if i < 3 else b for i, b in enumerate(meta["block_size"])]
        for c in zip(*np.nonzero(tables.vol[ds] != 0)):
            cell = (ds, tuple(int(x) // b for x, b in zip(c, size)))
            expected[cell] = expected.get(cell, 0) + 1
    rows = rechunk_dataset(spark, odd).collect()
    assert {(r["dataset_id"], tuple(r["grid"])): r["nonzero"] for r in rows} == expected
