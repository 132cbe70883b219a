"""Chunked array store on a shared file system: write and read datasets as Spark jobs.

Layout: a dataset directory holds ``attributes.json`` (``dimensions``, ``blockSize``,
``dataType``, ``compression: {"type": ...}`` and extra keys such as
``downsamplingFactors``) and one file per stored block at ``g0/g1/.../gN-1``.

Writing groups voxel rows by block (each group is bounded by the block size),
assembles and encodes the block inside the task and writes it under a temporary
dataset directory; the driver publishes the dataset by renaming that directory once
every task has succeeded, so a retried or failed task never leaves a partial dataset.
An overwritten dataset is set aside under a hidden name next to the new one; it is deleted
only if this process made it.  Only non-zero blocks are stored.

Tasks read ranges of a dataset's grid, so no listing of block files is needed, and one plan
reads any number of datasets.
"""

from __future__ import annotations

import itertools
import json
import math
import os
import shutil
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.functions.dtypes import np_dtype
from voxelframe.functions.grid import by_rank
from voxelframe.session import written
from voxelframe.sources.blocks import explode_blocks
from voxelframe.sources.codecs import block_extent, decode_block, encode_block

#: Block positions that a task looks up at a time.
BLOCKS_PER_READ = 256

WRITTEN_SCHEMA = "dataset_id long, grid array<long>, shape array<int>, nonzero long"

# Directories this process created; only these may later be overwritten or removed.
_CREATED: set[str] = set()


class StoreError(RuntimeError):
    pass


def created_here(path: str) -> bool:
    path = os.path.realpath(path)
    return any(path == p or path.startswith(p + os.sep) for p in _CREATED)


def remember_created(path: str) -> None:
    _CREATED.add(os.path.realpath(path))


def dataset_exists(path: str) -> bool:
    return os.path.isfile(os.path.join(path, "attributes.json"))


def read_attributes(path: str) -> dict:
    with open(os.path.join(path, "attributes.json")) as fh:
        return json.load(fh)


def attributes_for(row: dict, extra: dict | None = None) -> dict:
    """Attributes of the dataset that ``row`` describes, those in its ``attrs`` included."""
    attrs = (row.get("attrs") or {}) | {
        "dimensions": [int(x) for x in row["dims"]],
        "blockSize": [int(x) for x in row["block_size"]],
        "dataType": row["data_type"],
        "compression": {"type": row["compression"]},
    }
    if row.get("factors") is not None:
        attrs["downsamplingFactors"] = [int(x) for x in row["factors"]]
    if row.get("offsets") is not None:
        attrs["offsets"] = [int(x) for x in row["offsets"]]
    if row.get("resolution") is not None:
        attrs["pixelResolution"] = [None if x is None else float(x) for x in row["resolution"]]
    if extra:
        attrs.update(extra)
    return attrs


def _write_json(path: str, obj: dict) -> None:
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    with open(tmp, "w") as fh:
        json.dump(obj, fh)
    os.replace(tmp, path)


def stage(rows: list[dict], targets: dict[int, str], overwrite: bool = False, extra_attrs: dict | None = None) -> dict[int, dict]:
    """Check the targets of the datasets described by ``rows`` and make a folder next to each
    in which tasks write; returns what they need to know, by dataset id."""
    token = uuid.uuid4().hex[:12]
    meta: dict[int, dict] = {}
    for row in rows:
        path = targets[row["dataset_id"]].rstrip("/")
        if dataset_exists(path):
            if not overwrite:
                raise StoreError(f"dataset {path} exists; pass overwrite=True to replace it")
            old = read_attributes(path)
            if [int(x) for x in old["blockSize"]] != [int(x) for x in row["block_size"]]:
                raise StoreError(f"overwrite of {path} needs the same block size {old['blockSize']}")
        meta[row["dataset_id"]] = {
            "block_size": [int(x) for x in row["block_size"]],
            "dims": [int(x) for x in row["dims"]],
            "data_type": row["data_type"],
            "compression": row["compression"],
            "tmp": _hidden(path, f"tmp-{token}"),
            "path": path,
            "attrs": attributes_for(row, extra_attrs),
        }
    for m in meta.values():
        os.makedirs(m["tmp"])
        remember_created(m["tmp"])
    return meta


def _hidden(path: str, mark: str) -> str:
    return os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.{mark}")


def publish(meta: dict[int, dict]) -> None:
    """Put staged datasets in their places. What an overwrite replaces is set aside, and
    deleted only if this process made it."""
    for m in meta.values():
        path = m["path"]
        _write_json(os.path.join(m["tmp"], "attributes.json"), m["attrs"])
        if not dataset_exists(path):
            os.replace(m["tmp"], path)
        else:
            aside, own = _hidden(path, f"replaced-{uuid.uuid4().hex[:12]}"), created_here(path)
            os.replace(path, aside)
            os.replace(m["tmp"], path)
            if own:
                shutil.rmtree(aside)
        remember_created(path)


def write_block(folder: str, grid: list[int], data: bytes) -> None:
    """Store one block file; a repeated attempt replaces it whole."""
    block_dir = os.path.join(folder, *[str(g) for g in grid[:-1]])
    os.makedirs(block_dir, exist_ok=True)
    target = os.path.join(block_dir, str(grid[-1]))
    part = f"{target}.part-{uuid.uuid4().hex}"
    with open(part, "wb") as fh:
        fh.write(data)
    os.replace(part, target)


def create_dataset(path: str, row: dict) -> None:
    """Make the dataset that ``row`` describes, without blocks, unless it exists."""
    if not dataset_exists(path):
        os.makedirs(path, exist_ok=True)
        _write_json(os.path.join(path, "attributes.json"), attributes_for(row))


def _block_writer(meta: dict[int, dict]):
    """Arrow group function: assemble one block from its voxels' places and write it."""

    def write(table: pa.Table) -> pa.Table:
        ds, block = table.column("dataset_id")[0].as_py(), table.column("block")[0].as_py()
        m = meta[ds]
        size, grid = m["block_size"], []
        for n, b in zip(m["dims"], size):
            block, g = divmod(block, -(-n // b))
            grid.append(g)
        shape = block_extent(grid, size, m["dims"])
        whole = np.zeros(math.prod(size), np_dtype(m["data_type"], big_endian=False))
        values = table.column("v" if whole.dtype.kind == "f" else "iv").to_numpy()
        whole[table.column("at").to_numpy()] = values.view(np.uint64) if m["data_type"] == "uint64" else values
        arr = whole.reshape(size, order="F")[tuple(slice(n) for n in shape)].ravel(order="F")
        nonzero = int(np.count_nonzero(arr))
        if nonzero:
            write_block(m["tmp"], grid, encode_block(arr, shape, m["compression"], m["data_type"]))
        return pa.Table.from_pylist(
            [{"dataset_id": ds, "grid": grid, "shape": shape, "nonzero": nonzero}],
            schema=pa.schema([("dataset_id", pa.int64()), ("grid", pa.list_(pa.int64())),
                              ("shape", pa.list_(pa.int32())), ("nonzero", pa.int64())]),
        )

    return write


def _placed(voxels: DataFrame, desc: DataFrame, ranks: list[int]) -> DataFrame:
    """Voxels with the number of their ``block`` in the grid and their place ``at`` in it, both
    with axis 0 fastest: two numbers travel instead of two arrays."""
    def of(name: str, axis: int) -> Column:
        return F.get(name, F.lit(axis)).cast("long")

    def block(r: int) -> Column:
        out = F.lit(0).cast("long")
        for i in range(r - 1, -1, -1):
            out = out * of("grid_dims", i) + F.call_function("div", of("c", i), of("block_size", i))
        return out

    def at(r: int) -> Column:
        out = F.lit(0).cast("long")
        for i in range(r - 1, -1, -1):
            out = out * of("block_size", i) + of("c", i) % of("block_size", i)
        return out

    blocks_per_axis = F.expr("transform(sequence(0, size(dims) - 1), i -> (dims[i] + block_size[i] - 1) div block_size[i])")
    sizes = desc.select("dataset_id", "block_size", blocks_per_axis.alias("grid_dims"))
    place = by_rank(ranks, block, "bigint").alias("block"), by_rank(ranks, at, "bigint").alias("at")
    return voxels.join(sizes, "dataset_id").select("dataset_id", *place, "v", "iv")


def write_volumes(vols, targets: dict[int, str], overwrite: bool = False, extra_attrs: dict | None = None) -> DataFrame:
    """Write each dataset of ``vols`` to ``targets[dataset_id]``.

    The descriptor decides dims, block size, type and codec.  An existing target is
    refused unless ``overwrite``; an overwrite needs the same block size and replaces
    every old block.  Returns the written blocks (dataset_id, grid, shape, nonzero),
    materialised."""
    rows = [r.asDict() for r in vols.desc.collect() if r["dataset_id"] in targets]
    meta = stage(rows, targets, overwrite, extra_attrs)
    ids = list(meta)
    vox = _placed(vols.voxels.filter(F.col("dataset_id").isin(ids)), vols.desc, sorted({len(r["dims"]) for r in rows}))
    blocks = (
        vox.groupBy("dataset_id", "block")
        .applyInArrow(_block_writer(meta), WRITTEN_SCHEMA)
        .filter(F.col("nonzero") > 0)
    )
    # The written-block list is itself written once, so block files are produced by a
    # single job and the result survives executor loss.
    stored = written(blocks, "written-blocks")
    publish(meta)
    return stored


STORED_BLOCKS = (
    "dataset_id long, grid array<long>, block_size array<int>, dims array<long>, data binary, "
    "compression string, data_type string, shape array<int>"
)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stored blocks of ranges of grids, a bounded number of bytes at a time."""
    for batch in batches:
        found, size = [], 0
        for row in batch.to_pylist():
            counts = [-(-n // b) for n, b in zip(row["dims"], row["block_size"])]
            for k in range(row["first"], min(row["first"] + BLOCKS_PER_READ, math.prod(counts))):
                grid = []
                for count in counts:
                    grid.append(k % count)
                    k //= count
                try:
                    with open(os.path.join(row["folder"], *map(str, grid)), "rb") as fh:
                        data = fh.read()
                except FileNotFoundError:
                    continue
                shape = block_extent(grid, row["block_size"], row["dims"])
                found.append({**row, "grid": grid, "data": data, "shape": shape})
                size += len(data)
                if size > 1 << 25:
                    yield _stored_batch(found)
                    found, size = [], 0
        if found:
            yield _stored_batch(found)


def _stored_batch(rows: list[dict]) -> pa.RecordBatch:
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    kinds = {"dataset_id": pa.int64(), "grid": longs, "block_size": ints, "dims": longs, "data": pa.binary(),
             "compression": pa.string(), "data_type": pa.string(), "shape": ints}
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()], list(kinds))


def read_stored_blocks(datasets: DataFrame) -> DataFrame:
    """Block rows of the stored datasets (dataset_id, folder, dims, block_size, data_type,
    compression): one row per block file inside the grid."""
    blocks = F.expr("aggregate(zip_with(dims, block_size, (n, b) -> (n + b - 1) div b), 1L, (a, x) -> a * x)")
    first = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1, F.lit(BLOCKS_PER_READ).cast("long")))
    columns = ["dataset_id", "folder", "dims", "block_size", "data_type", "compression"]
    ranges = datasets.filter(F.forall("dims", lambda n: n > 0)).select(*columns, first.alias("first"))
    # A range is one short row here and many bytes later, so the number of tasks is set here.
    most = 8 * datasets.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(max(1, min(most, ranges.count()))).mapInArrow(_read_ranges, STORED_BLOCKS)


def read_dataset_blocks(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """Block rows of the datasets stored at ``paths``."""
    rows = []
    for ds, path in paths.items():
        a = read_attributes(path)
        rows.append((ds, os.path.realpath(path), a["dimensions"], a["blockSize"], a["dataType"], a["compression"]["type"]))
    schema = "dataset_id long, folder string, dims array<long>, block_size array<int>, data_type string, compression string"
    return read_stored_blocks(spark.createDataFrame(rows, schema))


def read_voxels(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """Non-zero voxels (dataset_id, c, v, iv) of stored datasets."""
    return explode_blocks(read_dataset_blocks(spark, paths))


BLOCK_ROWS_SCHEMA = "dataset_id long, grid array<long>, shape array<int>, nonzero long, n_bytes long"


def _raw_block_writer(meta: dict[int, dict], recode: str | None):
    def write(batches):
        for pdf in batches:
            out = []
            for ds, grid, shape, data, codec, dtype in zip(
                pdf["dataset_id"], pdf["grid"], pdf["shape"], pdf["data"], pdf["compression"], pdf["data_type"]
            ):
                m = meta[int(ds)]
                values = decode_block(data, codec, dtype, shape)
                payload = bytes(data) if recode is None else encode_block(
                    values.astype(values.dtype.newbyteorder("=")), shape, recode, dtype)
                grid = [int(g) for g in grid]
                write_block(m["tmp"], grid, payload)
                out.append({"dataset_id": int(ds), "grid": grid, "shape": [int(s) for s in shape],
                            "nonzero": int(np.count_nonzero(values)), "n_bytes": len(payload)})
            yield pd.DataFrame(out, columns=["dataset_id", "grid", "shape", "nonzero", "n_bytes"])

    return write


def write_block_rows(blocks_df: DataFrame, desc: DataFrame, targets: dict[int, str],
                     recode: str | None = None) -> DataFrame:
    """Write block rows (dataset_id, grid, shape, data, compression, data_type) as
    datasets, unchanged or re-encoded with codec ``recode``; no shuffle is needed.
    Each dataset is staged under a temporary name and published when all tasks are
    done.  Returns the written blocks with their non-zero counts and sizes."""
    rows = [r.asDict() for r in desc.collect() if r["dataset_id"] in targets]
    meta = stage([r | {"compression": recode} if recode else r for r in rows], targets)
    rows = blocks_df.filter(F.col("dataset_id").isin(list(meta))).select(
        "dataset_id", "grid", "shape", "data", "compression", "data_type")
    stored = written(rows.mapInPandas(_raw_block_writer(meta, recode), BLOCK_ROWS_SCHEMA), "written-blocks")
    publish(meta)
    return stored


FRAGMENTS = "dataset_id long, grid array<long>, start array<int>, size array<int>, data binary"


def _cutter(meta: dict[int, dict]):
    """Cuts blocks along the grid of ``meta``'s block sizes; parts of zeros only are left out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ds, shape, new = row["dataset_id"], row["shape"], meta[row["dataset_id"]]["block_size"]
                values = decode_block(row["data"], row["compression"], row["data_type"], shape).reshape(shape, order="F")
                origin = [g * b for g, b in zip(row["grid"], row["block_size"])]
                out = []
                for cell in itertools.product(*[range(o // b, (o + n - 1) // b + 1) for o, n, b in zip(origin, shape, new)]):
                    lo = [max(g * b, o) for g, b, o in zip(cell, new, origin)]
                    hi = [min((g + 1) * b, o + n) for g, b, o, n in zip(cell, new, origin, shape)]
                    part = values[tuple(slice(a - o, z - o) for a, z, o in zip(lo, hi, origin))]
                    if part.any():
                        start, size = [a - g * b for a, g, b in zip(lo, cell, new)], part.shape
                        out.append((ds, list(cell), start, list(size), part.tobytes(order="F")))
                if out:
                    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
                    kinds = [pa.int64(), longs, ints, ints, pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["dataset_id", "grid", "start", "size", "data"])

    return cut


def _merger(meta: dict[int, dict]):
    """Puts the parts of one block together and writes it."""

    def merge(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        ds, grid = rows[0]["dataset_id"], rows[0]["grid"]
        m = meta[ds]
        shape = block_extent(grid, m["block_size"], m["dims"])
        kind = np_dtype(m["data_type"])
        values = np.zeros(shape, kind, order="F")
        for row in rows:
            at = tuple(slice(a, a + n) for a, n in zip(row["start"], row["size"]))
            values[at] = np.frombuffer(row["data"], kind).reshape(row["size"], order="F")
        write_block(m["tmp"], grid, encode_block(values.ravel(order="F"), shape, m["compression"], m["data_type"]))
        done = {"dataset_id": ds, "grid": grid, "shape": shape, "nonzero": int(np.count_nonzero(values))}
        kinds = {"dataset_id": pa.int64(), "grid": pa.list_(pa.int64()), "shape": pa.list_(pa.int32()), "nonzero": pa.int64()}
        return pa.Table.from_pylist([done], schema=pa.schema(list(kinds.items())))

    return merge


def write_rechunked(blocks: DataFrame, rows: list[dict], targets: dict[int, str], overwrite: bool = False) -> DataFrame:
    """Write block rows as datasets with the block size and codec that ``rows`` describe.

    Each block is decoded once and cut along the new grid, and its parts are merged by target
    block: no voxel rows, one shuffle, and grids that need not divide each other. Returns the
    written blocks."""
    meta = stage(rows, targets, overwrite)
    wanted = blocks.filter(F.col("dataset_id").isin(list(meta)))
    columns = ["dataset_id", "grid", "block_size", "shape", "data", "compression", "data_type"]
    parts = wanted.select(*columns).mapInArrow(_cutter(meta), FRAGMENTS)
    merged = written(parts.groupBy("dataset_id", "grid").applyInArrow(_merger(meta), WRITTEN_SCHEMA), "written-blocks")
    publish(meta)
    return merged
