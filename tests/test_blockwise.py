"""Steps that work on whole blocks: what they keep per block, and their results."""

import numpy as np
import pytest

import dense_reference
from voxelframe.operators.components import Foreground, components, final_labels
from voxelframe.volume import Volumes


@pytest.mark.parametrize("box", [False, True])
@pytest.mark.parametrize("shape, size", [((9, 7, 5), (4, 3, 2)), ((6, 5, 4, 3), (4, 4, 2, 1))])
def test_components_keep_one_row_per_block(spark, shape, size, box):
    dense = np.random.default_rng(len(shape)).random(shape) < (0.12 if box else 0.35)
    at = [[int(x) for x in c] for c in zip(*np.nonzero(dense))]
    voxels = spark.createDataFrame([(1, c, 1.0, 1) for c in at], "dataset_id long, c array<long>, v double, iv long")
    desc = spark.createDataFrame([(1, list(shape), list(size), len(shape))], "dataset_id long, dims array<long>, block_size array<int>, rank int")
    comp = components(Volumes(voxels, desc), Foreground(), box)
    assert comp.blocks.count() == len({tuple(x // b for x, b in zip(c, size)) for c in at})
    want = dense_reference.components(dense, box)
    assert {tuple(r["c"]): r["label"] for r in final_labels(comp)[0].collect()} == {tuple(c): want[tuple(c)] for c in at}
