"""Jobs that write datasets whose catalogue rows name the same place."""

import os

import pytest
from pyspark.sql import functions as F

from voxelframe.jobs import writers


@pytest.fixture(scope="module")
def one_place(spark, odd, tmp_path_factory):
    """The tables, with every dataset at one path or inside it."""
    folder = tmp_path_factory.mktemp("one-place")
    for name in ("blocks", "voxels"):
        os.symlink(f"{odd}/{name}.parquet", folder / f"{name}.parquet")
    path = F.when(F.col("dataset_id") % 3 == 0, "/raw").otherwise("/raw/s0")
    datasets = spark.read.parquet(f"{odd}/datasets.parquet").withColumn("container", F.lit("/vol/a")).withColumn("path", path)
    datasets.write.parquet(str(folder / "datasets.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    writers.rechunk_dataset, writers.recompress_dataset, writers.remove_datasets, writers.block_store_overwrite, writers.convert_dataset,
])
def test_datasets_may_share_a_path(spark, odd, one_place, job):
    def rows(tables):
        return sorted(map(repr, job(spark, tables).collect()))

    assert rows(one_place) == rows(odd)
