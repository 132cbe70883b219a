"""Connected components of the foreground of volumes, at any rank.

The job keeps the shape that scales: label each block on its own, exchange only
what touches across block boundaries, resolve the equivalences as a distributed
graph job and hand the resulting mapping back to the blocks.

1. ``labelled_blocks``: per block, a vectorised union-find in NumPy labels the foreground;
   each block-local component gets the id ``1 + smallest linear index`` of its voxels
   (axis 0 fastest, whole-volume index). A block stays one compressed row.
2. ``touching_labels``: neighbouring blocks exchange the layers that face each other and
   compare them as arrays.
3. ``merge_equivalences``: alternating large-star / small-star rounds (Kiveris et al.,
   "Connected Components in MapReduce and Beyond", SoCC 2014) contract each
   component to a star around its smallest id; lineage is cut every round.
4. ``voxel_rows``: each block takes the new ids of its own components, and only then becomes
   voxel rows, so no voxels are joined or shuffled.
5. ``component_sizes``, ``filter_min_size`` and ``renumber`` (gap-free ids by
   ascending root, computed with bucketed windows rather than one global window).

Diamond connectivity links voxels that differ by 1 on exactly one axis; box
connectivity links all 3^N - 1 neighbours.  Volume edges do not wrap.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.functions.graph import component_roots
from voxelframe.functions.grid import grid_blocks
from voxelframe.session import written
from voxelframe.sources.blocks import current_blocks
from voxelframe.sources.blockstore import write_block_rows
from voxelframe.sources.codecs import block_extent, decode_block, encode_block
from voxelframe.sources.voxels import table_voxels
from voxelframe.volume import Volumes

#: A labelled block: ``cell`` is its linear position in the grid, ``ids`` and ``sizes`` describe its
#: components, ``numbers`` holds each voxel's place in ``ids`` from 1 (0: background) and ``v`` the
#: foreground's values, both compressed.
LABELLED = pa.schema([
    ("dataset_id", pa.int64()), ("cell", pa.int64()), ("grid", pa.list_(pa.int64())), ("origin", pa.list_(pa.int64())),
    ("shape", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("numbers", pa.binary()), ("v", pa.binary()),
])
LABELLED_SCHEMA = (
    "dataset_id long, cell long, grid array<long>, origin array<long>, shape array<int>, ids array<long>, "
    "sizes array<long>, numbers binary, v binary"
)
LAYERS_SCHEMA = "dataset_id long, cell long, side int, after boolean, shape array<int>, labels binary"


@dataclass(frozen=True)
class Foreground:
    """Foreground rule: ``v >= t``; when ``t`` is None or 0 it is ``v > 0``.  NaN is
    never foreground.  A negative ``t`` makes absent voxels (0) foreground too."""

    t: float | None = None

    @property
    def zero_is_foreground(self) -> bool:
        return self.t is not None and self.t < 0

    def mask(self, v: np.ndarray) -> np.ndarray:
        if self.t is None or self.t == 0:
            return v > 0
        return v >= self.t

    def column(self, v):
        if self.t is None or self.t == 0:
            return (v > 0) & ~F.isnan(v)
        return (v >= F.lit(float(self.t))) & ~F.isnan(v)


def neighbour_offsets(rank: int, box: bool) -> list[tuple[int, ...]]:
    """One offset per unordered neighbour pair: the last non-zero component is +1."""
    offs = []
    for o in itertools.product((-1, 0, 1), repeat=rank):
        nz = [x for x in o if x != 0]
        if not nz or (not box and len(nz) != 1):
            continue
        last = [x for x in o if x != 0][-1]
        if last == 1:
            offs.append(tuple(o))
    return offs


def union_find(k: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Root of every node 0..k-1 given edges (u, v): the smallest node of its component.

    Roots are hooked onto the smaller root and paths fully compressed each round."""
    parent = np.arange(k, dtype=np.int64)
    while True:
        while True:
            grand = parent[parent]
            if np.array_equal(grand, parent):
                break
            parent = grand
        ru, rv = parent[u], parent[v]
        diff = ru != rv
        if not diff.any():
            return parent
        lo = np.minimum(ru[diff], rv[diff])
        hi = np.maximum(ru[diff], rv[diff])
        np.minimum.at(parent, hi, lo)


def label_dense(mask: np.ndarray, shape: tuple[int, ...], box: bool) -> tuple[np.ndarray, np.ndarray]:
    """Components of a flat axis-0-fastest boolean block.

    Returns (flat indices of foreground voxels, flat index of their component's first voxel)."""
    fg = np.flatnonzero(mask)
    if fg.size == 0:
        return fg, fg
    rank = len(shape)
    strides = np.cumprod((1,) + tuple(shape[:-1])).astype(np.int64)
    coords = [(fg // strides[d]) % shape[d] for d in range(rank)]
    pos = np.full(mask.size, -1, dtype=np.int64)
    pos[fg] = np.arange(fg.size)
    us, vs = [], []
    for o in neighbour_offsets(rank, box):
        ok = np.ones(fg.size, dtype=bool)
        delta = 0
        for d in range(rank):
            if o[d]:
                nd = coords[d] + o[d]
                ok &= (nd >= 0) & (nd < shape[d])
                delta += o[d] * strides[d]
        src = np.flatnonzero(ok)
        nb = fg[src] + delta
        hit = mask[nb]
        us.append(src[hit])
        vs.append(pos[nb[hit]])
    u = np.concatenate(us) if us else np.zeros(0, np.int64)
    v = np.concatenate(vs) if vs else np.zeros(0, np.int64)
    roots = union_find(fg.size, u, v)
    return fg, fg[roots]


def _grids(desc: DataFrame) -> dict[int, dict]:
    """Sizes of every dataset's volume, blocks and grid."""
    out = {}
    for r in desc.select("dataset_id", "dims", "block_size").collect():
        dims, size = [int(x) for x in r["dims"]], [int(x) for x in r["block_size"]]
        counts = [-(-n // b) for n, b in zip(dims, size)]
        strides = [math.prod(counts[:i]) for i in range(len(counts))]
        out[r["dataset_id"]] = {"dims": dims, "block_size": size, "counts": counts, "strides": strides}
    return out


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(order="F"), 1)


def _unpacked(data: bytes, dtype=np.int64) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype)


def _labeller(meta: dict[int, dict], rule: Foreground, box: bool, values_too: bool) -> Callable:
    """Labels one block, given as a flat array of all its values: a LABELLED table."""

    def label(ds: int, grid: list[int], values: np.ndarray) -> pa.Table:
        m = meta[ds]
        shape = block_extent(grid, m["block_size"], m["dims"])
        with np.errstate(invalid="ignore"):
            mask = rule.mask(values) & ~np.isnan(values)
        fg, first = label_dense(mask, shape, box)
        if not fg.size:
            return LABELLED.empty_table()
        starts, which, sizes = np.unique(first, return_inverse=True, return_counts=True)
        origin = [g * b for g, b in zip(grid, m["block_size"])]
        ids, inner, outer = np.ones(len(starts), np.int64), 1, 1
        for o, n, dim in zip(origin, shape, m["dims"]):
            ids += ((starts // inner) % n + o) * outer
            inner, outer = inner * n, outer * dim
        numbers = np.zeros(mask.size, np.int32)
        numbers[fg] = which.ravel() + 1
        cell = sum(g * x for g, x in zip(grid, m["strides"]))
        row = [ds, cell, grid, origin, shape, ids, sizes, _packed(numbers), _packed(values[fg]) if values_too else None]
        return pa.Table.from_arrays([pa.array([x], f.type) for x, f in zip(row, LABELLED)], schema=LABELLED)

    return label


def _stored_labeller(label: Callable) -> Callable:
    """Arrow function: rows of encoded blocks in, labelled blocks out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                values = decode_block(row["data"], row["compression"], row["data_type"], row["shape"])
                yield from label(row["dataset_id"], row["grid"], values.astype(np.float64)).to_batches()

    return run


def _sparse_labeller(meta: dict[int, dict], label: Callable) -> Callable:
    """Arrow group function: one block's stored voxels in, the labelled block out."""

    def run(table: pa.Table) -> pa.Table:
        ds, grid = table.column("dataset_id")[0].as_py(), table.column("grid")[0].as_py()
        m = meta[ds]
        shape = block_extent(grid, m["block_size"], m["dims"])
        values = np.zeros(math.prod(shape))
        c = table.column("c").combine_chunks()
        present = c.is_valid()
        if c.null_count < len(c):
            coords = c.filter(present).flatten().to_numpy().reshape(-1, len(shape))
            strides = np.cumprod((1,) + shape[:-1]).astype(np.int64)
            v = table.column("v").combine_chunks().filter(present).to_numpy(zero_copy_only=False)
            values[(coords - np.multiply(grid, m["block_size"])) @ strides] = v
        return label(ds, grid, values)

    return run


def labelled_blocks(vols: Volumes, rule: Foreground = Foreground(), box: bool = False, values_too: bool = False) -> DataFrame:
    """Block-local components, one row (``LABELLED``) per block that has foreground.

    Stored blocks are decoded and labelled in place; only voxels that come as rows are
    grouped by block first."""
    meta = _grids(vols.desc)
    label = _labeller(meta, rule, box, values_too)
    stored, voxels = None, vols.voxels
    if vols.tables and not rule.zero_is_foreground:
        datasets, blocks, rows = vols.tables
        encoded = current_blocks(datasets, blocks).filter(F.col("nonzero") > 0)
        encoded = encoded.select("dataset_id", "grid", "shape", "data", "compression", "data_type")
        stored = encoded.mapInArrow(_stored_labeller(label), LABELLED_SCHEMA)
        voxels = table_voxels(datasets, rows)
    vox = voxels.join(vols.desc.select("dataset_id", "block_size"), "dataset_id")
    # Where absent voxels are foreground, every block takes part and only stored background travels.
    wanted = rule.column(F.col("v"))
    vox = vox.filter(~wanted if rule.zero_is_foreground else wanted).select(
        "dataset_id",
        F.expr("transform(sequence(0, size(c) - 1), i -> c[i] div block_size[i])").alias("grid"),
        "c", "v",
    )
    if rule.zero_is_foreground:
        vox = vox.unionByName(grid_blocks(vols.desc).select(
            "dataset_id", "grid", F.lit(None).cast("array<long>").alias("c"), F.lit(None).cast("double").alias("v")))
    sparse = vox.groupBy("dataset_id", "grid").applyInArrow(_sparse_labeller(meta, label), LABELLED_SCHEMA)
    return stored.unionByName(sparse) if stored else sparse


def _expander(name: str, values_too: bool) -> Callable:
    """Arrow function: labelled blocks with ``new`` ids in, one row per voxel that has one out."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shape, origin = batch.column("shape")[i].as_py(), batch.column("origin")[i].as_py()
                numbers = _unpacked(batch.column("numbers")[i].as_py(), np.int32)
                labels = _new_labels(batch, i)[numbers]
                at = np.flatnonzero(labels)
                coords, stride = np.empty((at.size, len(shape)), np.int64), 1
                for d, (n, o) in enumerate(zip(shape, origin)):
                    coords[:, d] = (at // stride) % n + o
                    stride *= n
                ends = pa.array(np.arange(0, coords.size + 1, len(shape), dtype=np.int32))
                columns = {
                    "dataset_id": pa.array(np.full(at.size, batch.column("dataset_id")[i].as_py(), np.int64)),
                    "c": pa.ListArray.from_arrays(ends, pa.array(coords.ravel())), name: pa.array(labels[at]),
                }
                if values_too:
                    values = np.zeros(numbers.size)
                    values[numbers > 0] = _unpacked(batch.column("v")[i].as_py(), np.float64)
                    columns["v"] = pa.array(values[at])
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return expand


def _new_labels(batch: pa.RecordBatch, i: int) -> np.ndarray:
    """The new id of each component number of block ``i``; 0 for background and dropped ones."""
    new, at = (batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in ("new", "at"))
    out = np.zeros(len(batch.column("ids")[i]) + 1, np.int64)
    out[at + 1] = new
    return out


def with_new_ids(blocks: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Labelled blocks with the ids that ``ids`` (dataset_id, block_label, <name>) gives their
    components, as ``new`` for the places ``at``. Blocks without any are left out."""
    own = blocks.select("dataset_id", "cell", F.posexplode("ids").alias("at", "block_label"))
    new = own.join(ids.select("dataset_id", "block_label", name), ["dataset_id", "block_label"])
    new = new.groupBy("dataset_id", "cell").agg(F.collect_list(F.struct("at", F.col(name).alias("new"))).alias("n"))
    return blocks.join(new.select("dataset_id", "cell", "n.at", "n.new"), ["dataset_id", "cell"])


def voxel_rows(blocks: DataFrame, name: str, values_too: bool = False) -> DataFrame:
    """Voxels (dataset_id, c, <name>) of blocks ``with_new_ids``, with their value ``v`` if
    ``values_too``."""
    return blocks.mapInArrow(_expander(name, values_too), f"dataset_id long, c array<long>, {name} long" + ", v double" * values_too)


def block_label_rows(blocks: DataFrame, values_too: bool = False) -> DataFrame:
    """Foreground voxels with their block-local component: (dataset_id, c, block_label)."""
    own = blocks.withColumns({"new": F.col("ids"), "at": F.sequence(F.lit(0), F.size("ids") - 1)})
    return voxel_rows(own, "block_label", values_too)


def label_blocks(vols: Volumes, rule: Foreground = Foreground(), box: bool = False) -> DataFrame:
    """Block-local components: one row per foreground voxel (dataset_id, c, block_label)."""
    return block_label_rows(labelled_blocks(vols, rule, box))


def write_labels(blocks: DataFrame, desc: DataFrame, targets: dict[int, str]) -> None:
    """Write the new ids of blocks ``with_new_ids`` as uint64 datasets, block by block."""
    codec = {r["dataset_id"]: r["compression"] for r in desc.select("dataset_id", "compression").collect()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ds, grid, shape = (batch.column(name)[i].as_py() for name in ("dataset_id", "grid", "shape"))
                labels = _new_labels(batch, i)[_unpacked(batch.column("numbers")[i].as_py(), np.int32)]
                data = encode_block(labels.view(np.uint64), shape, codec[ds], "uint64")
                row = {"dataset_id": ds, "grid": grid, "shape": shape, "data": data, "compression": codec[ds], "data_type": "uint64"}
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("dataset_id", pa.int64()), ("grid", pa.list_(pa.int64())), ("shape", pa.list_(pa.int32())),
                    ("data", pa.binary()), ("compression", pa.string()), ("data_type", pa.string())]))

    rows = blocks.mapInArrow(encode, "dataset_id long, grid array<long>, shape array<int>, data binary, compression string, data_type string")
    write_block_rows(rows, desc.withColumn("data_type", F.lit("uint64")), targets)


def _layer_cutter(meta: dict[int, dict], box: bool) -> Callable:
    """Arrow function: the layers of each labelled block that face its neighbours. Both layers of
    a pair carry the position of the block before the border and the direction, ``side``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ds, grid, shape = (batch.column(name)[i].as_py() for name in ("dataset_id", "grid", "shape"))
                m, out = meta[ds], []
                ids = np.concatenate([[0], batch.column("ids")[i].values.to_numpy()])
                labels = ids[_unpacked(batch.column("numbers")[i].as_py(), np.int32)].reshape(shape, order="F")
                for side, offset in enumerate(neighbour_offsets(len(shape), box)):
                    for after, step in ((False, 1), (True, -1)):
                        if not all(0 <= g + step * o < n for g, o, n in zip(grid, offset, m["counts"])):
                            continue
                        layer = labels[tuple(slice(None) if o == 0 else slice(-1, None) if o == step else slice(0, 1) for o in offset)]
                        if layer.any():
                            cell = sum((g - after * o) * x for g, o, x in zip(grid, offset, m["strides"]))
                            out.append((ds, cell, side, after, layer.shape, _packed(layer)))
                if out:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.int32()), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                     ["dataset_id", "cell", "side", "after", "shape", "labels"])

    return cut


def _layer_matcher(box: bool) -> Callable:
    """Arrow function: pairs of labels that touch between two facing layers."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ds, shape, one, two in zip(*(batch.column(name).to_pylist() for name in ("dataset_id", "shape", "labels", "others"))):
                one, two = (_unpacked(x).reshape(shape, order="F") for x in (one, two))
                found = []
                # An axis of length 1 has no neighbours aside.
                for shift in itertools.product(*[(-1, 0, 1) if box and n > 1 else (0,) for n in shape]):
                    a = one[tuple(slice(max(0, -s), n - max(0, s)) for s, n in zip(shift, shape))].ravel(order="K")
                    b = two[tuple(slice(max(0, s), n - max(0, -s)) for s, n in zip(shift, shape))].ravel(order="K")
                    both = (a != 0) & (b != 0)
                    a, b = a[both], b[both]
                    new = np.ones(a.size, bool)
                    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                    found.append(np.stack([np.minimum(a, b)[new], np.maximum(a, b)[new]], 1))
                pairs = np.unique(np.concatenate(found), axis=0)
                columns = [np.full(len(pairs), ds, np.int64), pairs[:, 0].copy(), pairs[:, 1].copy()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dataset_id", "a", "b"])

    return match


def touching_labels(blocks: DataFrame, desc: DataFrame, box: bool = False) -> DataFrame:
    """Distinct pairs (dataset_id, a, b), a < b, of block-local ids whose voxels are
    neighbours in different blocks.

    Each block sends the layers on its borders, once for every neighbouring block; facing
    layers meet by the position of their border and are compared as arrays."""
    layers = blocks.select("dataset_id", "grid", "shape", "ids", "numbers").mapInArrow(_layer_cutter(_grids(desc), box), LAYERS_SCHEMA)
    before = layers.filter(~F.col("after")).drop("after")
    after = layers.filter("after").select("dataset_id", "cell", "side", F.col("labels").alias("others"))
    facing = before.join(after, ["dataset_id", "cell", "side"]).select("dataset_id", "shape", "labels", "others")
    return facing.mapInArrow(_layer_matcher(box), "dataset_id long, a long, b long").distinct()


def merge_equivalences(pairs: DataFrame) -> DataFrame:
    """Mapping (dataset_id, block_label, root) for every id that occurs in a pair; the
    root is the smallest id connected to it."""
    return component_roots(pairs, "a", "b", by=("dataset_id",)).withColumnRenamed("id", "block_label")


def provisional_sizes(blocks: DataFrame, mapping: DataFrame) -> DataFrame:
    """(dataset_id, block_label, root, size) of every provisional id; ids without a mapping are
    their own root."""
    sizes = blocks.select("dataset_id", F.inline(F.arrays_zip(F.col("ids").alias("block_label"), F.col("sizes").alias("size"))))
    return sizes.join(mapping, ["dataset_id", "block_label"], "left").withColumn("root", F.coalesce("root", "block_label"))


def component_sizes(provisional: DataFrame) -> DataFrame:
    """Voxel count per component: (dataset_id, root, size), from counts per provisional id."""
    return provisional.groupBy("dataset_id", "root").agg(F.sum("size").alias("size"))


def renumber(ids: DataFrame, key: str = "root", buckets: int = 1 << 14) -> DataFrame:
    """Gap-free ranks 1..K of ``key`` per dataset in ascending order, as ``label``.

    Keys are cut into ranges; a small window over per-range counts gives each range its
    offset, and ranks inside a range come from a window over that range only."""
    span = ids.groupBy("dataset_id").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    df = ids.join(span, "dataset_id").withColumn(
        "_bucket",
        F.floor((F.col(key) - F.col("_lo")) / ((F.col("_hi") - F.col("_lo") + 1) / F.lit(buckets))).cast("long"),
    )
    counts = df.groupBy("dataset_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("dataset_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0).cast("long")))
    inner = Window.partitionBy("dataset_id", "_bucket").orderBy(key)
    out = df.join(offsets.select("dataset_id", "_bucket", "_off"), ["dataset_id", "_bucket"])
    out = out.withColumn("label", F.row_number().over(inner) + F.col("_off"))
    return out.drop("_bucket", "_off", "_lo", "_hi")


@dataclass
class Components:
    """All stages of one components run, as DataFrames."""

    blocks: DataFrame
    pairs: DataFrame
    mapping: DataFrame
    provisional: DataFrame
    sizes: DataFrame

    @property
    def rooted(self) -> DataFrame:
        """Foreground voxels with their component's root."""
        return voxel_rows(with_new_ids(self.blocks, self.provisional, "root"), "root")


def components(vols: Volumes, rule: Foreground = Foreground(), box: bool = False, values_too: bool = False) -> Components:
    """Run the stages up to merged roots and sizes; labelled blocks are materialised once."""
    blocks = written(labelled_blocks(vols, rule, box, values_too), "labelled-blocks")
    pairs = touching_labels(blocks, vols.desc, box)
    mapping = merge_equivalences(pairs)
    provisional = written(provisional_sizes(blocks, mapping), "provisional")
    return Components(blocks, pairs, mapping, provisional, component_sizes(provisional))


def kept_labels(comp: Components, min_size: int = 0) -> tuple[DataFrame, DataFrame]:
    """(final label of each provisional id (dataset_id, block_label, label), kept components
    (dataset_id, root, size, label)) with components below ``min_size`` dropped and the rest
    numbered 1..K by root."""
    kept = comp.sizes.filter(F.col("size") >= min_size) if min_size else comp.sizes
    numbered = renumber(kept)
    ids = comp.provisional.select("dataset_id", "block_label", "root")
    return ids.join(numbered.select("dataset_id", "root", "label"), ["dataset_id", "root"]).drop("root"), numbered


def final_blocks(comp: Components, min_size: int = 0) -> tuple[DataFrame, DataFrame]:
    """(blocks with the final labels as new ids, kept components), as ``kept_labels`` numbers them."""
    to_label, numbered = kept_labels(comp, min_size)
    return with_new_ids(comp.blocks, to_label, "label"), numbered


def final_labels(comp: Components, min_size: int = 0) -> tuple[DataFrame, DataFrame]:
    """(voxel labels (dataset_id, c, label), kept components)."""
    blocks, numbered = final_blocks(comp, min_size)
    return voxel_rows(blocks, "label"), numbered


def measure(comp: Components, desc: DataFrame, min_size: int = 0) -> DataFrame:
    """Size, bounding box, centroid, values and place of every kept component.

    Voxels are summed up by provisional id, and only these summaries meet the final labels, so a
    component may span any number of blocks. ``comp`` needs the voxels' values."""
    rank = desc.agg(F.max("rank")).first()[0] or 0
    at = [F.get("c", F.lit(i)) for i in range(rank)]
    parts = {"lo": F.min, "hi": F.max, "sum": F.sum}
    per_axis = [f(a).alias(f"{name}{i}") for name, f in parts.items() for i, a in enumerate(at)]
    seen = block_label_rows(comp.blocks, values_too=True).groupBy("dataset_id", "block_label").agg(F.count(F.lit(1)).alias("size"), F.sum("v").alias("v_sum"), F.max("v").alias("v_max"), *per_axis)
    merged = [f(f"{name}{i}").alias(f"{name}{i}") for name, f in parts.items() for i in range(rank)]
    to_label, _ = kept_labels(comp, min_size)
    whole = seen.join(to_label, ["dataset_id", "block_label"]).groupBy("dataset_id", "label")
    whole = whole.agg(F.sum("size").alias("size"), F.sum("v_sum").alias("v_sum"), F.max("v_max").alias("v_max"), *merged)
    whole = whole.join(desc.select("dataset_id", "rank", "dims", "resolution"), "dataset_id")

    lo, hi, total = (F.slice(F.array(*[F.col(f"{name}{i}") for i in range(rank)]), F.lit(1), F.col("rank")) for name in parts)
    size, known = F.col("size"), (F.size("resolution") == F.size("dims")) & ~F.exists("resolution", lambda r: r.isNull())
    ends = [(F.col(f"lo{i}") == 0) | (F.col(f"hi{i}") == F.get("dims", F.lit(i)) - 1) for i in range(min(rank, 3))]
    on_edge = F.array_contains(F.array(*[F.coalesce(e, F.lit(False)) for e in ends]), True)
    volume = F.when(known, F.aggregate("resolution", size.cast("double"), lambda acc, r: acc * r))
    return whole.select(
        "dataset_id", "label", "size", lo.alias("lo"), hi.alias("hi"), F.transform(total, lambda t: t / size).alias("centroid"),
        "v_max", (F.col("v_sum") / size).alias("v_mean"), on_edge.alias("on_edge"), volume.alias("volume"),
    )
