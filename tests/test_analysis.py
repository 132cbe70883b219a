"""Measurements, contacts and ranges against dense volumes."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from dense_reference import Tables, components
from voxelframe.jobs.components import object_measurements, touching_segments
from voxelframe.jobs.volumes import auto_range_uint8
from voxelframe.operators.contacts import label_contacts
from voxelframe.operators.convert import rescale
from voxelframe.operators.ranks import values_at_percents
from voxelframe.volume import Volumes


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, Tables(folder)


def test_objects_are_measured_whole(spark, case):
    folder, t = case
    expected = {}
    for ds in t.ids(lambda m: m["data_type"] == "uint16"):
        dense, meta = t.vol[ds], t.meta[ds]
        labels, kept = components(dense >= 1000, box=False), 0
        sizes = Counter(labels[labels > 0].tolist())
        for label in sorted(sizes):
            if sizes[label] < 20:
                continue
            kept += 1
            at = np.argwhere(labels == label)
            lo, hi, values = at.min(0), at.max(0), dense[labels == label]
            edge = any(lo[i] == 0 or hi[i] == dense.shape[i] - 1 for i in range(min(3, dense.ndim)))
            res = meta["resolution"]
            volume = len(at) * math.prod(res) if res and None not in res and len(res) == dense.ndim else None
            expected[ds, kept] = [len(at), lo.tolist(), hi.tolist(), at.mean(0), int(values.max()), values.mean(), edge, volume]
    got = {(r[0], r[1]): list(r[2:]) for r in object_measurements(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for mine, theirs in zip(got[key], row):
            assert mine == pytest.approx(theirs) if theirs is not None else mine is None


def contacts(dense):
    faces = Counter()
    for axis in range(3):
        one, two = (np.moveaxis(dense, axis, 0)[s] for s in (slice(None, -1), slice(1, None)))
        touch = (one != 0) & (two != 0) & (one != two)
        for a, b in zip(one[touch].tolist(), two[touch].tolist()):
            faces[min(a, b), max(a, b), axis] += 1
    return {(int(a), int(b)): [faces[a, b, i] for i in range(3)] for a, b, _ in faces}


def test_contacts_of_segments(spark, case):
    folder, t = case
    expected = {}
    for ds in t.ids(lambda m: m["data_type"] in ("uint32", "uint64") and len(m["dims"]) == 3):
        expected |= {(ds, *pair): faces for pair, faces in contacts(t.vol[ds]).items()}
    got = {(r["dataset_id"], int(r["a"]), int(r["b"])): r["faces"] for r in touching_segments(spark, folder).collect()}
    assert got == expected


def test_contacts_of_very_large_labels_across_blocks(spark):
    dense = np.random.default_rng(5).choice(np.array([0, 7, 2**63 - 1, 2**63 + 5, 2**64 - 1], np.uint64), (7, 6, 5))
    rows = [(1, [int(x) for x in c], 0.0, int(dense[c].view(np.int64))) for c in zip(*np.nonzero(dense))]
    voxels = spark.createDataFrame(rows, "dataset_id long, c array<long>, v double, iv long")
    desc = spark.createDataFrame([(1, [7, 6, 5], [3, 2, 5], "uint64")], "dataset_id long, dims array<long>, block_size array<int>, data_type string")
    got = {(int(r["a"]), int(r["b"])): r["faces"] for r in label_contacts(Volumes(voxels, desc)).collect()}
    assert got == contacts(dense) and got


def test_display_range_comes_from_the_volume(spark, case):
    folder, t = case
    expected = {}
    for ds in t.intensity3():
        dense = t.vol[ds]
        known = np.sort(dense[np.isfinite(dense) & (dense != 0)])
        if t.meta[ds]["data_type"] == "uint8" or not len(known):
            continue
        a, b = (known[-(-p * len(known) // 100) - 1] for p in (1, 99))
        with np.errstate(all="ignore"):
            share = np.floor((dense - a) / (b - a) * 255 + 0.5)
        mapped = np.where(np.isnan(dense) | (dense <= a), 0, np.where(dense >= b, 255, share))
        expected |= {(ds, *map(int, c)): int(mapped[c]) for c in zip(*np.nonzero(mapped))}
    got = {(r["dataset_id"], r["x"], r["y"], r["z"]): r["v"] for r in auto_range_uint8(spark, folder).collect()}
    assert got == expected


def test_ranks_are_exact_for_any_doubles(spark):
    rng = np.random.default_rng(6)
    sets = {1: rng.lognormal(0, 40, 3000), 2: np.array([-1.7e308, 1.7e308, 5e-324, 1.0]), 3: np.repeat([3.0, 4.0], 500), 4: np.array([2.5])}
    rows = [(ds, float(v)) for ds, values in sets.items() for v in values] + [(1, math.nan), (1, math.inf), (5, math.nan)]
    got = values_at_percents(spark.createDataFrame(rows, "dataset_id long, v double"), [1, 50, 99]).collect()
    assert {(r["dataset_id"], r["percent"]): (r["value"], r["n"]) for r in got} == {
        (ds, p): (np.sort(values)[-(-p * len(values) // 100) - 1], len(values)) for ds, values in sets.items() for p in (1, 50, 99)}


def test_values_of_an_unchanged_type_stay_exact(spark):
    voxels = spark.createDataFrame([(1, [0, 0], float(2**60), 2**60 + 1)], "dataset_id long, c array<long>, v double, iv long")
    schema = "dataset_id long, dims array<long>, block_size array<int>, data_type string, rank int"
    desc = spark.createDataFrame([(1, [2, 2], [2, 2], "int64", 2)], schema)
    assert [r["iv"] for r in rescale(Volumes(voxels, desc), "int64").voxels.collect()] == [2**60 + 1]
