"""Voxels generated for whole blocks."""

import itertools

from pyspark.sql import functions as F

from voxelframe.functions.grid import dense_voxels

BLOCKS = [(1, [0], [5], [3]), (2, [1, 0], [4, 0], [2, 3]), (3, [0, 1, 2], [0, 2, 8], [2, 2, 3]), (4, [0, 0, 0, 1], [0, 0, 0, 1], [2, 1, 3, 2])]


def _blocks(spark, ranks):
    rows = [b for b in BLOCKS if len(b[1]) in ranks]
    return spark.createDataFrame(rows, "dataset_id long, grid array<long>, origin array<long>, shape array<int>")


def test_every_voxel_of_a_block_comes_once(spark):
    for ranks in ([1, 2, 3, 4], [3], [1]):
        found = sorted((r.dataset_id, tuple(r.c)) for r in dense_voxels(_blocks(spark, ranks)).select("dataset_id", "c").collect())
        assert found == sorted((ds, c) for ds, _, origin, shape in BLOCKS if len(shape) in ranks
                               for c in itertools.product(*[range(o, o + n) for o, n in zip(origin, shape)]))


def test_coordinates_need_no_array_per_voxel(spark):
    df = dense_voxels(_blocks(spark, [3]), [3]).select(F.get("c", F.lit(0)), F.get("c", F.lit(2)))
    last = df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "array(" not in last and "CASE" not in last
