"""Brute-force reference for the tests: decode the tables into dense NumPy arrays
with plain Python and recompute results voxel by voxel.  Deliberately simple and
independent of the library."""

from __future__ import annotations

import bz2
import gzip
import lzma
import math
import struct
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

TYPES = {
    "uint8": (">u1", 0, 255), "int8": (">i1", -128, 127), "uint16": (">u2", 0, 65535),
    "int16": (">i2", -32768, 32767), "uint32": (">u4", 0, 2**32 - 1), "int32": (">i4", -2**31, 2**31 - 1),
    "uint64": (">u8", 0, 2**64 - 1), "int64": (">i8", -2**63, 2**63 - 1), "float32": (">f4", 0.0, 1.0),
    "float64": (">f8", 0.0, 1.0),
}


def _rows(path):
    return pq.read_table(path).to_pylist()


def _decode(data, codec, dtype, expected):
    mode, rank = struct.unpack(">HH", data[:4])
    shape = struct.unpack(">" + "I" * rank, data[4:4 + 4 * rank])
    if mode != 0 or tuple(shape) != tuple(expected):
        return None
    payload = data[4 + 4 * rank:]
    try:
        raw = {"raw": bytes, "gzip": gzip.decompress, "bzip2": bz2.decompress, "xz": lzma.decompress}[codec](payload)
    except Exception:
        return None
    dt = np.dtype(TYPES[dtype][0])
    if len(raw) != math.prod(shape) * dt.itemsize:
        return None
    return np.frombuffer(raw, dt).astype(dt.newbyteorder("="))


class Tables:
    """Dense volumes (Fortran order, axis 0 fastest) of every dataset."""

    def __init__(self, folder: str):
        self.meta = {r["dataset_id"]: r for r in _rows(f"{folder}/datasets.parquet")}
        self.vol: dict[int, np.ndarray] = {}
        self.current: dict[int, dict[tuple, dict]] = defaultdict(dict)
        for ds, m in self.meta.items():
            dt = np.float64 if m["data_type"] != "uint64" else np.uint64
            if m["data_type"] == "int64":
                dt = np.int64
            self.vol[ds] = np.zeros(tuple(m["dims"]), dtype=dt, order="F")
        blocks = _rows(f"{folder}/blocks.parquet")
        best: dict[tuple, tuple] = {}
        for r in blocks:
            m = self.meta.get(r["dataset_id"])
            if m is None or m["storage"] != "blocks":
                continue
            g, dims, bs = r["grid"], m["dims"], m["block_size"]
            if len(g) != len(dims) or any(x < 0 or x >= -(-n // b) for x, n, b in zip(g, dims, bs)):
                continue
            shape = [min(b, n - x * b) for x, n, b in zip(g, dims, bs)]
            vals = _decode(r["data"], m["compression"], m["data_type"], shape)
            if vals is None:
                continue
            key = (r["dataset_id"], tuple(g))
            if key not in best or r["written_at"] > best[key][0]:
                best[key] = (r["written_at"], vals, shape, r)
        for (ds, g), (_, vals, shape, r) in best.items():
            m = self.meta[ds]
            sl = tuple(slice(x * b, x * b + s) for x, b, s in zip(g, m["block_size"], shape))
            self.vol[ds][sl] = vals.reshape(shape, order="F")
            self.current[ds][g] = {"written_at": r["written_at"], "vals": vals, "n_bytes": len(r["data"])}
        cells: dict[tuple, list] = defaultdict(list)
        for r in _rows(f"{folder}/voxels.parquet"):
            m = self.meta.get(r["dataset_id"])
            if m is None or m["storage"] != "table":
                continue
            x, y, z, v = r["x"], r["y"], r["z"], r["v"]
            if not all(0 <= c < n for c, n in zip((x, y, z), m["dims"])):
                continue
            _, lo, hi = TYPES[m["data_type"]]
            if m["data_type"] not in ("float32", "float64"):
                if math.isnan(v) or v != math.floor(v) or v < lo or v > hi:
                    continue
            cells[(r["dataset_id"], x, y, z)].append(v)
        for (ds, x, y, z), vs in cells.items():
            nums = [v for v in vs if not math.isnan(v)]
            self.vol[ds][x, y, z] = max(nums) if nums else float("nan")

    def ids(self, cond=lambda m: True):
        return sorted(ds for ds, m in self.meta.items() if cond(m))

    def intensity3(self):
        return self.ids(lambda m: len(m["dims"]) == 3 and m["data_type"] not in ("uint64", "int64"))


def store(x: float, dtype: str) -> float:
    """Value once stored in dtype: round half away from zero for integers."""
    if dtype == "float32":
        return float(np.float32(x))
    if dtype == "float64" or math.isnan(x):
        return x
    r = math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)
    _, lo, hi = TYPES[dtype]
    return float(min(max(r, lo), hi))


def mean_down(a: np.ndarray, f, dtype: str, o=None) -> np.ndarray:
    o = o or [0] * a.ndim
    n = a.shape
    m = [(n[d] + o[d]) // f[d] for d in range(a.ndim)]
    out = np.zeros(m, dtype=np.float64, order="F")
    for j in np.ndindex(*m):
        sl, div = [], 1
        for d in range(a.ndim):
            lo = max(0, j[d] * f[d] - o[d])
            hi = min(n[d], (j[d] + 1) * f[d] - o[d])
            sl.append(slice(lo, max(lo, hi)))
            div *= max(0, hi - lo)
        s = float(np.sum(a[tuple(sl)].astype(np.float64)))
        out[j] = store(s * (1.0 / div), dtype) if div else 0.0
    return out


def components(mask: np.ndarray, box: bool):
    """Labels 1..K by smallest linear index (axis 0 fastest) via BFS."""
    lin = np.arange(mask.size).reshape(mask.shape, order="F")
    label = np.zeros(mask.shape, dtype=np.int64)
    order = sorted(zip(*np.nonzero(mask)), key=lambda c: lin[c])
    offs = []
    import itertools
    for o in itertools.product((-1, 0, 1), repeat=mask.ndim):
        k = sum(1 for x in o if x)
        if k == 0 or (not box and k != 1):
            continue
        offs.append(o)
    nxt = 1
    for start in order:
        if label[start]:
            continue
        label[start] = nxt
        stack = [start]
        while stack:
            c = stack.pop()
            for o in offs:
                nb = tuple(ci + oi for ci, oi in zip(c, o))
                if all(0 <= x < s for x, s in zip(nb, mask.shape)) and mask[nb] and not label[nb]:
                    label[nb] = nxt
                    stack.append(nb)
        nxt += 1
    return label


def _kernel(x: float) -> float:
    a = abs(x)
    if a < 1.0:
        return a * a * (a * 1.5 - 2.5) + 1.0
    if a < 2.0:
        return -0.5 * a * a * a + 2.5 * a * a - 4.0 * a + 2.0
    return 0.0


def _weights(size: int, out: int) -> tuple[np.ndarray, np.ndarray]:
    """Cubic weights of every input cell for every output cell of one axis, and which input
    cells lie in an output's window of four."""
    centres = (np.arange(out)[:, None] + 0.5) * (size / out)
    cells = np.arange(size)[None, :]
    window = cells - np.trunc(centres - 0.5)
    inside = (window >= -1) & (window <= 2)
    return np.where(inside, np.vectorize(_kernel)(centres - cells + 0.5), 0.0), inside


def cubic_resample(a: np.ndarray, factors, dtype: str):
    """Cubic XY / Z-slab maximum resampling as one matrix product per plane; None when an
    axis vanishes. Returns the exact (unrounded) maximum and the stored value."""
    shape = [math.floor(n / f + 0.5) for n, f in zip(a.shape, factors)]
    if min(shape) < 1:
        return None
    (wx, near_x), (wy, near_y) = (_weights(a.shape[d], shape[d]) for d in (0, 1))
    known = np.nan_to_num(a.astype(float), nan=0.0)
    planes = np.einsum("ix,jy,xyz->ijz", wx, wy, known, optimize=True)
    unknown = np.einsum("ix,jy,xyz->ijz", near_x.astype(float), near_y.astype(float), np.isnan(a).astype(float), optimize=True)
    planes = np.where(unknown > 0, 0.0, planes)
    depth = a.shape[2] / shape[2]
    slabs = [planes[:, :, math.floor(k * depth) :][:, :, : math.floor(depth)] for k in range(shape[2])]
    raw = np.stack([np.maximum(slab.max(axis=2), 0.0) for slab in slabs], axis=2)
    return raw, np.vectorize(lambda x: store(x, dtype), otypes=[float])(raw)
