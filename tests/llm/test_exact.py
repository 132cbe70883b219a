"""Exact duplicates against a dictionary of texts."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelframe.llm.exact import build_index, exact_duplicates, split_directory

ROWS = [
    (1, "a"), (2, "A"), (3, None), (4, ""), (5, "a"), (6, "a "), (7, "x" * 300_000), (8, "x" * 300_000),
    (9, "été"), (10, "été"), (10, "été"), (None, "null id"), (None, "a"), (11, "\0"), (12, " "),
] + [(100 + i, f"text {i % 40}") for i in range(120)]


@pytest.mark.parametrize("key_bits, capacity", [(63, 1_000_000), (3, 5), (63, 7)])
def test_groups_match_a_dictionary(spark, key_bits, capacity):
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in ROWS], "doc_id long, text string, key string, bucket int")
    got = exact_duplicates(docs, key_bits=key_bits, capacity=capacity).collect()
    groups = {}
    for i, t in ROWS:
        groups.setdefault(t or "", []).append(i)
    want = []
    for i, t in ROWS:
        ids = [x for x in groups[t or ""] if x is not None]
        keep = max(ids) if ids else None
        want.append((i, keep, len(groups[t or ""]), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_overfull_buckets_split(spark):
    counts = np.array([10, 0, 0, 0, 1, 1, 1, 1])
    assert split_directory(counts, 4).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    docs = spark.range(1000).selectExpr("id as doc_id", "cast(id as string) as text")
    index = build_index(docs, capacity=100)
    sizes = [r["count"] for r in spark.read.parquet(index.path).groupBy("bucket").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 100
    new = spark.createDataFrame([(5000, "17"), (5001, "new")], "doc_id long, text string")
    assert {(r["doc_id"], r["keep_id"]) for r in index.lookup(new).collect()} == {(5000, 17), (5001, None)}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_added_texts_rewrite_only_their_buckets(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "cast(id as string) as text")
    index = build_index(docs, capacity=100)
    files = lambda df: {os.path.dirname(path) for path in df.inputFiles()}
    before = files(index.entries())
    one = spark.createDataFrame([(5000, "17"), (5001, "17")], "doc_id long, text string")
    assert len(before) > 8 and len(files(index.lookup(one)) & before) == 1
    added = index.insert(one)
    assert len(before - files(added.entries())) == 1
    assert [tuple(r)[1:3] for r in added.lookup(one).collect()] == [(5001, 3)] * 2
    assert [tuple(r)[1:3] for r in index.lookup(one).collect()] == [(17, 1)] * 2
    more = added.insert(spark.range(1000, 3000).selectExpr("id as doc_id", "cast(id as string) as text"))
    sizes = more.entries().groupBy(F.shiftright("key", 47).alias("prefix")).count().collect()
    per_bucket = np.bincount(more.directory, [dict(map(tuple, sizes)).get(i, 0) for i in range(1 << 16)])
    assert per_bucket.sum() == 3000 and per_bucket.max() <= 100
