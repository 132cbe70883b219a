"""Spark jobs against a brute-force dense recomputation on the small and odd tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dense_reference import Tables, components, mean_down, store
from voxelframe.jobs import components as cc
from voxelframe.jobs import store as store_jobs
from voxelframe.jobs import volumes


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, Tables(folder)


def _same(a: float, b: float, tol: float = 0.0) -> bool:
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol


def _rows_by_key(df, key_cols, val):
    return {tuple(r[k] if not isinstance(r[k], list) else tuple(r[k]) for k in key_cols): r[val] for r in df.collect()}


def test_volume_scan(spark, case):
    folder, t = case
    got = {(r["dataset_id"], tuple(r["c"])): (r["iv"], r["fv"]) for r in store_jobs.volume_scan(spark, folder).collect()}
    exp = {}
    for ds, a in t.vol.items():
        for c in zip(*np.nonzero(a != 0)):
            v = a[c]
            if t.meta[ds]["data_type"].startswith("float"):
                exp[(ds, tuple(int(x) for x in c))] = (None, float(v))
            else:
                exp[(ds, tuple(int(x) for x in c))] = (int(v), None)
    assert set(got) == set(exp)
    for k, (iv, fv) in exp.items():
        giv, gfv = got[k]
        if iv is not None:
            assert int(giv) == iv, k
        else:
            assert giv is None and _same(gfv, fv), k


def test_downsample_mean_and_offset(spark, case):
    folder, t = case
    for job, offset in ((volumes.downsample_mean_job, None), (volumes.downsample_offset, [1, 1, 0])):
        got = _rows_by_key(job(spark, folder), ["dataset_id", "x", "y", "z"], "v")
        exp = {}
        for ds in t.intensity3():
            a = t.vol[ds]
            if any((n + (offset or [0, 0, 0])[d]) // 2 < 1 for d, n in enumerate(a.shape)):
                continue
            out = mean_down(a, [2, 2, 2], t.meta[ds]["data_type"], offset)
            for c in zip(*np.nonzero(out != 0)):
                exp[(ds, *[int(x) for x in c])] = float(out[c])
        assert set(got) == set(exp), job.__name__
        for k, v in exp.items():
            tol = 1e-6 * max(1.0, abs(v)) if t.meta[k[0]]["data_type"].startswith("float") else 0
            assert _same(got[k], v, tol), (job.__name__, k, got[k], v)


def test_max_projection(spark, case):
    folder, t = case
    got = _rows_by_key(volumes.max_intensity_projection(spark, folder), ["dataset_id", "axis", "u", "w"], "v")
    exp = {}
    for ds in t.intensity3():
        a = t.vol[ds]
        for axis in range(3):
            with np.errstate(invalid="ignore"):
                m = np.max(a, axis=axis)
            m = np.where(np.isnan(m), m, np.maximum(m, 0))
            for c in zip(*np.nonzero(m != 0)):
                exp[(ds, axis, int(c[0]), int(c[1]))] = float(m[c])
    assert set(got) == set(exp)
    assert all(_same(got[k], v) for k, v in exp.items())


def test_downsample_label(spark, case):
    folder, t = case
    got = _rows_by_key(volumes.downsample_label(spark, folder), ["dataset_id", "x", "y", "z"], "v")
    exp = {}
    for ds in t.ids(lambda m: len(m["dims"]) == 3 and m["data_type"] in ("uint32", "uint64")):
        a = t.vol[ds]
        m = [n // 2 for n in a.shape]
        if min(m) < 1:
            continue
        for j in np.ndindex(*m):
            box = a[2 * j[0]:2 * j[0] + 2, 2 * j[1]:2 * j[1] + 2, 2 * j[2]:2 * j[2] + 2].ravel()
            vals, counts = np.unique(box, return_counts=True)
            best = vals[np.flatnonzero(counts == counts.max())].min()
            if best != 0:
                exp[(ds, *j)] = int(best)
    assert {k: int(v) for k, v in got.items()} == exp


def test_connected_components(spark, case):
    folder, t = case
    got = _rows_by_key(cc.connected_components(spark, folder), ["dataset_id", "c"], "label")
    exp = {}
    for ds, a in t.vol.items():
        with np.errstate(invalid="ignore"):
            mask = (a > 0) & ~np.isnan(a.astype(np.float64))
        lab = components(mask, box=False)
        for c in zip(*np.nonzero(lab)):
            exp[(ds, tuple(int(x) for x in c))] = int(lab[c])
    assert got == exp


def test_connected_components_box_small(spark, small):
    t = Tables(small)
    got = _rows_by_key(cc.connected_components_box(spark, small), ["dataset_id", "c"], "label")
    exp = {}
    for ds, a in t.vol.items():
        with np.errstate(invalid="ignore"):
            mask = (a > 0) & ~np.isnan(a.astype(np.float64))
        lab = components(mask, box=True)
        for c in zip(*np.nonzero(lab)):
            exp[(ds, tuple(int(x) for x in c))] = int(lab[c])
    assert got == exp


def test_rescale_to_uint8(spark, small):
    t = Tables(small)
    got = _rows_by_key(volumes.rescale_to_uint8(spark, small), ["dataset_id", "c"], "v")
    ranges = {"uint8": (0, 255), "int8": (-128, 127), "uint16": (0, 65535), "int16": (-32768, 32767),
              "uint32": (0, 2**32 - 1), "int32": (-2**31, 2**31 - 1), "uint64": (0, 2**64 - 1),
              "float32": (0, 1), "float64": (0, 1)}
    exp = {}
    for ds, a in t.vol.items():
        dt = t.meta[ds]["data_type"]
        lo, hi = ranges[dt]
        for c in np.ndindex(*a.shape):
            v = float(a[c])
            if dt == "uint8":
                r = v
            elif math.isnan(v) or v <= lo:
                r = 0
            elif v >= hi:
                r = 255
            else:
                r = store((v - lo) / (hi - lo) * 255, "uint8")
            if r != 0:
                exp[(ds, c)] = int(r)
    assert {k: int(v) for k, v in got.items()} == exp


def test_fill_missing_blocks(spark, case):
    folder, t = case
    got = _rows_by_key(volumes.fill_missing_blocks(spark, folder), ["dataset_id", "x", "y", "z"], "v")
    exp = {}
    for ds in t.ids(lambda m: m["storage"] == "blocks" and len(m["dims"]) == 3
                    and m["data_type"] not in ("uint64", "int64")):
        m = t.meta[ds]
        a = t.vol[ds].astype(np.float64).copy()
        bs = m["block_size"]
        for g in np.ndindex(*[-(-n // b) for n, b in zip(m["dims"], bs)]):
            if tuple(g) not in t.current[ds]:
                a[tuple(slice(x * b, (x + 1) * b) for x, b in zip(g, bs))] = 7.0
        for c in zip(*np.nonzero(a != 0)):
            exp[(ds, *[int(x) for x in c])] = float(a[c])
    assert set(got) == set(exp)
    assert all(_same(got[k], v) for k, v in exp.items())


def test_component_report(spark, small):
    t = Tables(small)
    got = {(r["dataset_id"], r["section"], r["key"], r["line"]) for r in cc.component_report(spark, small).collect()}
    exp = set()
    for ds, a in t.vol.items():
        with np.errstate(invalid="ignore"):
            mask = (a > 0) & ~np.isnan(a.astype(np.float64))
        lab = components(mask, box=False)
        sizes = np.bincount(lab.ravel())[1:]
        if sizes.size == 0:
            continue
        kept = [int(s) for s in sizes if s >= 20]
        exp.add((ds, 0, 0, f"Number of components: {len(kept)}"))
        exp.add((ds, 1, 0, f"Number of components before size filtering: {sizes.size}"))
        for size in set(kept):
            exp.add((ds, 2, -size, f"Size {size}: {kept.count(size)} components"))
        for i, size in enumerate(kept, start=1):
            exp.add((ds, 3, i, f"Component {i}: {size} voxels"))
    assert got == exp
