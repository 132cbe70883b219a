"""Block store writes read back: every volume, every codec, exact values."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from voxelframe.jobs.store import block_store_compact
from voxelframe.sources.blockstore import read_voxels, write_volumes
from voxelframe.volume import Volumes, load, voxel_table


def _exact(df):
    return {(r["dataset_id"], tuple(r["c"])): (r["iv"], r["fv"]) for r in df.collect()}


def _same(a, b):
    if a.keys() != b.keys():
        return False
    for k, (iv, fv) in a.items():
        iv2, fv2 = b[k]
        if iv != iv2:
            return False
        if fv is not None and not (fv == fv2 or (fv != fv and fv2 != fv2)):
            return False
    return True


@pytest.mark.parametrize("codec", ["raw", "gzip", "bzip2", "lz4", "xz"])
def test_write_then_read_blocks(spark, odd, tmp_path, codec):
    vols = load(spark, odd)
    vols = Volumes(vols.voxels, vols.desc.withColumn("compression", F.lit(codec)))
    ids = [r["dataset_id"] for r in vols.desc.select("dataset_id").collect()]
    targets = {ds: os.path.join(str(tmp_path), str(ds)) for ds in ids}
    write_volumes(vols, targets)
    for ds, path in targets.items():
        attrs = json.load(open(os.path.join(path, "attributes.json")))
        assert attrs["compression"]["type"] == codec
    back = Volumes(read_voxels(spark, targets), vols.desc)
    assert _same(_exact(voxel_table(back)), _exact(voxel_table(vols)))


def test_compacting_again_switches_to_the_new_table(spark, odd, tmp_path):
    rows = lambda df: sorted((r["dataset_id"], r["grid"], r["written_at"], bytes(r["data"])) for r in df.collect())
    first = block_store_compact(spark, odd, str(tmp_path))
    os.symlink(os.path.join(odd, "datasets.parquet"), tmp_path / "datasets.parquet")
    second = block_store_compact(spark, str(tmp_path), str(tmp_path))
    assert first.inputFiles() != second.inputFiles()
    assert rows(first) and rows(first) == rows(second) == rows(spark.read.parquet(str(tmp_path / "blocks.parquet")))
