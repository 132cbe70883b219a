"""Exact duplicates through an extendible-hash index kept on shared files.

Every distinct text is one entry, stored with its bytes in a bucket: a range of hash values. A
directory of hash prefixes leads to the bucket. Rows go to the task that owns their bucket, which
compares texts byte by byte; different texts of one hash are chained there as entries of their own.
Added documents touch only the buckets they fall into, and of those only the overfull ones split,
for which the directory has as many hash bits as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxelframe.session import shared_uri, small, written

#: Hash bits a directory can use: at most 65,536 prefixes, which is what the driver holds.
#: Buckets of the last bit grow beyond their capacity; their tasks spill to disk then.
MAX_DEPTH = 16


def split_directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every hash prefix, given how many keys each has: starting with one
    bucket, an overfull one splits in two on its next hash bit."""
    depth = len(counts).bit_length() - 1
    total = np.concatenate([[0], np.cumsum(counts)])
    buckets, todo = np.zeros(len(counts), dtype=np.int64), [(0, depth)]
    done = 0
    while todo:
        start, bits = todo.pop()
        end = start + (1 << bits)
        if bits and total[end] - total[start] > capacity:
            todo += [(start + (1 << (bits - 1)), bits - 1), (start, bits - 1)]
        else:
            buckets[start:end], done = done, done + 1
    return buckets


def hash_key(text: Column, bits: int) -> Column:
    """The leading ``bits`` bits of the text's hash."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - bits)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of each batch with equal texts combined, so that a text that fills much of the
    corpus reaches its owner as a few rows."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(["key", "text"])
        entries = groups.aggregate([("keep_id", "max"), ("group_size", "sum")])
        yield from entries.select(["key", "text", "keep_id_max", "group_size_sum"]).rename_columns(batch.schema.names).to_batches()


@dataclass(frozen=True)
class TextIndex:
    """Entries (key, text, keep_id, group_size) in one folder per bucket.

    ``directory`` holds the bucket of every hash prefix; empty buckets have numbers below zero and no
    files. None is written twice: ``insert`` returns a new index, which shares what it left alone.
    """

    path: str
    schema: StructType
    key_bits: int
    capacity: int
    directory: np.ndarray
    buckets_made: int = 0

    def entries(self, buckets: np.ndarray | None = None) -> DataFrame:
        """All entries, or those of some buckets, whose files alone are read then."""
        spark = SparkSession.active()
        buckets = np.unique(self.directory if buckets is None else buckets)
        buckets = buckets[buckets >= 0]
        if not len(buckets):
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/bucket={bucket}" for bucket in buckets] if len(buckets) < self.buckets_made else [self.path]
        return spark.read.schema(self.schema).parquet(*paths).select(*self.schema.names)

    def _prefix(self) -> Column:
        return F.shiftright("key", self.key_bits - (len(self.directory).bit_length() - 1))

    def _keys_per_prefix(self, keys: DataFrame) -> np.ndarray:
        counts = np.zeros(len(self.directory), dtype=np.int64)
        for row in keys.groupBy(self._prefix().alias("prefix")).count().collect():  # MAX_DEPTH bounds it
            counts[row["prefix"]] = row["count"]
        return counts

    def _rows(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        return rows.withColumn("key", hash_key(F.col("text"), self.key_bits))

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> TextIndex:
        """This index with the rows of ``docs`` added; only buckets they fall into are written."""
        rows = self._rows(docs, id_col, text_col)
        keys = written(rows.select("key").distinct(), "new-keys")
        touched = np.unique(self.directory[self._keys_per_prefix(keys) > 0])
        old = self.entries(touched)
        counts = self._keys_per_prefix(keys.union(old.select("key")).distinct())

        directory, made = self.directory.copy(), self.buckets_made
        starts = [0, *np.flatnonzero(np.diff(directory)) + 1]
        for start, end in zip(starts, [*starts[1:], len(directory)]):
            if self.directory[start] in touched:
                split = split_directory(counts[start:end], self.capacity)
                filled = np.bincount(split, counts[start:end])[split] > 0
                directory[start:end] = np.where(filled, made + split, -2 - made - split)
                made += int(split.max()) + 1
        if made == self.buckets_made:
            return self

        new = rows.select("key", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
        table = pa.table({"prefix": np.arange(len(directory)), "bucket": directory})
        owners = F.broadcast(docs.sparkSession.createDataFrame(table))
        sent = new.mapInArrow(_combined, self.schema).unionByName(old).withColumn("prefix", self._prefix()).join(owners, "prefix")
        owned = sent.repartition(made - self.buckets_made, "bucket").groupBy("bucket", "key", "text")
        merged = owned.agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        merged = merged.select(*self.schema.names, "bucket")
        merged.write.mode("append").option("compression", "zstd").partitionBy("bucket").parquet(self.path)
        return replace(self, directory=directory, buckets_made=made)

    def lookup(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(doc_id, keep_id, group_size, text_sha256) of every row of ``docs``; keep_id and
        group_size are null for texts that the index does not hold."""
        rows = self._rows(docs, id_col, text_col)
        touched = self.directory[self._keys_per_prefix(rows.select("key")) > 0]
        found = rows.join(self.entries(touched), ["key", "text"], "left")
        return found.select("doc_id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 20_000, key_bits: int = 63
) -> TextIndex:
    """Index every distinct text of ``docs`` with its largest id and its number of rows.

    ``capacity`` is the number of hash keys that a bucket holds before it splits.
    """
    id_type = docs.schema[id_col].dataType
    schema = StructType().add("key", "long").add("text", "string").add("keep_id", id_type).add("group_size", "long")
    directory = np.full(1 << min(MAX_DEPTH, key_bits), -1)
    return TextIndex(shared_uri(docs.sparkSession, "text-index"), schema, key_bits, capacity, directory).insert(docs, id_col, text_col)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the row
    with the largest id stays. A null id never stays unless its whole group has none
    (``keep_id`` and ``kept`` are then null and true). ``options`` go to ``build_index``.
    """
    index = build_index(docs, id_col, text_col, **options)
    entries = index.entries()
    chained = written(entries.groupBy("key").count().filter("count > 1").select("key"), "chained-keys")
    # All rows are in the index, so a key with one entry tells the text; others compare bytes again.
    rows = index._rows(docs, id_col, text_col).select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    found = rows.join(entries.select("key", "keep_id", "group_size").join(small(chained), "key", "left_anti"), "key")
    found = found.select("doc_id", "keep_id", "group_size", "text_sha256")
    if not chained.isEmpty():
        several = index._rows(docs, id_col, text_col).join(small(chained), "key", "left_semi")
        found = found.unionByName(index.lookup(several))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
