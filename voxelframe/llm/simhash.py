"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle balls.

Two fingerprints at most ``2r`` bits apart have a common variant at most ``r`` bits from
each, so documents that emit all variants within half the radius meet on a shuffle key.
Splitting the fingerprint into halves first (one half holds at most half of the
differing bits) cuts the variants of a 64-bit fingerprint at 4 bits from 2,081 to 66.
Buckets too crowded to compare within use the whole-fingerprint ball, whose members
are all linked by construction and need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions.graph import component_roots
from voxelframe.session import written

SEED = 42
CHUNK = 1 << 16
#: Bits of every byte value, and where the counts of each of eight bytes start.
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
BYTE_AT = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the XXH64 of every word shingle, repeats included."""
    words = text.lower().split()  # bytes: ASCII letters and ASCII white space only
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros((8, 8), dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.bincount((part + BYTE_AT).ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, fp): one fingerprint per row; null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, fp long")


def flips(bits: int, radius: int) -> list[int]:
    """Masks that change at most ``radius`` of the lowest ``bits`` bits, as signed longs."""
    masks = [sum(1 << i for i in at) for r in range(radius + 1) for at in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _half_balls(fps: DataFrame, max_bits: int) -> DataFrame:
    """(key, fp): both halves of each fingerprint with every variant within a quarter of
    the allowed bits; bit 32 of the key tells the halves apart."""
    near = flips(32, max_bits // 4)
    low, high = F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", 32).bitwiseOR(F.lit(1 << 32))
    mask = F.explode(F.array(*[F.lit(m) for m in near])).alias("m")
    sides = fps.select("fp", F.explode(F.array(low, high)).alias("side")).select("fp", "side", mask)
    return sides.select(F.col("side").bitwiseXOR(F.col("m")).alias("key"), "fp")


def _near(a: np.ndarray, b: np.ndarray | int, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _spanning_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is linked within ``fps``, at most one per member."""
    rest, front = fps, []
    while len(rest):
        if not front:
            front, rest = [int(rest[0])], rest[1:]
        at = front.pop()
        near = _near(rest, at, max_bits)
        for x in rest[near].tolist():
            front.append(x)
            yield at, x
        rest = rest[~near]


def _meetings(max_bits: int, crowd: int):
    """Over rows sorted by key: links between fingerprints that share a key. Members of a
    key with more than ``crowd`` rows are linked to themselves instead."""

    def linked(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        sizes = np.diff(starts, append=len(keys))
        two = starts[sizes == 2]
        two = two[_near(fps[two], fps[two + 1], max_bits)]
        found = [np.column_stack([fps[two], fps[two + 1]])]
        for at, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = fps[at : at + n]
            pairs = list(_spanning_links(own, max_bits)) if n <= crowd else np.column_stack([own, own])
            found.append(np.array(pairs, dtype=np.int64).reshape(-1, 2))
        pairs = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = fps = np.empty(0, dtype=np.int64)
        crowded = None  # the key whose first rows have already gone out as crowded
        for batch in batches:
            keys, fps = np.append(keys, batch.column(0).to_numpy()), np.append(fps, batch.column(1).to_numpy())
            if crowded is not None:
                own = int(np.searchsorted(keys, crowded, "right"))
                yield pa.RecordBatch.from_arrays([pa.array(fps[:own])] * 2, ["a", "b"])
                keys, fps = keys[own:], fps[own:]
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if len(keys) - last > crowd:
                crowded, last = keys[-1], len(keys)
            yield from linked(keys[:last], fps[:last])
            keys, fps = keys[last:], fps[last:]
        yield from linked(keys, fps)

    return search


def near_links(fps: DataFrame, max_bits: int = 4, crowd: int = 2048) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints in ``fps`` (column fp)
    which differ in at most ``max_bits`` bits, directly or through others.

    Buckets of up to ``crowd`` members are compared inside; above it, emitting whole
    balls is cheaper than comparing, so the members of such buckets do that instead.
    """
    met = _half_balls(fps, max_bits).repartition("key").sortWithinPartitions("key")
    met = written(met.mapInArrow(_meetings(max_bits, crowd), "a long, b long").distinct(), "meetings")

    mask = F.explode(F.array(*[F.lit(m) for m in flips(64, max_bits // 2)]))
    balls = met.filter("a = b").select(F.col("a").alias("fp"), mask.alias("m"))
    balls = balls.select("fp", F.col("fp").bitwiseXOR(F.col("m")).alias("key"))
    least = balls.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("a")).filter("n > 1").drop("n")
    stars = balls.join(least, "key").filter("a != fp").select("a", F.col("fp").alias("b"))
    return met.filter("a != b").unionByName(stars).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4,
    crowd: int = 2048,
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits
    (a multiple of 4), directly or through other documents.

    Returns (doc_id, fingerprint, component_id), one row per row of ``docs``:
    ``fingerprint`` as 16 hex digits, ``component_id`` the smallest id in the group.
    Null and empty texts have fingerprint zero and are linked like any other; rows with
    a null id are grouped but never name a group unless all its ids are null. Other
    columns are not read.
    """
    if max_bits % 4:
        raise ValueError("max_bits must be a multiple of 4")
    rows = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = component_roots(near_links(distinct.select("fp"), max_bits, crowd))
    rooted = distinct.join(roots, distinct["fp"] == roots["id"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return rows.join(named.select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents without those that a group's smallest id stands for; rows with a null
    id stay."""
    drop = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(drop, id_col, "left_anti")
