"""Merkle manifest against trees built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from voxelframe.llm.manifest import append_witnesses, fold, folded_roots, levels_of, merkle_manifest, record_digest


def hexed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return hexed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """Root and the siblings of every node, from whole levels."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in under[i]:
                    proofs[member] += [nodes[j] for j in run if j != i]
        under = [[m for i in run for m in under[i]] for run in runs]
        nodes = [hexed(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([d for _, d in sorted(groups[g])]) for g in names]
    root, above = climb([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, proofs), upper in zip(names, trees, above):
        out += [(i, d, subroot, root, "".join(p + upper)) for (i, d), p in zip(sorted(groups[name]), proofs)]
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 4])
def test_every_row_has_its_proof(spark, levels):
    # With one level in a task, 600 rows take several rounds of block roots.
    rows = [(i * 7 % 601, ["en", None, "é", "en", "de"][i % 5], f"Text {i} 中") for i in range(600)]
    rows += [(1000, "lone", "x"), (1001, "", None), (1002, "", ""), (1003, "en", "long " * 50_000)]
    docs = spark.createDataFrame([(*r, "same") for r in rows], "doc_id long, lang string, text string, at string")
    digests = [F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "witness")]
    found = merkle_manifest(docs, ["doc_id", "lang", "text"], levels=levels)
    assert sorted(map(tuple, found.select("doc_id", *digests).collect())) == expected(rows)


def test_only_changed_rows_miss_the_root(spark):
    rows = [(i, "en" if i % 3 else "de", f"Text {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    claimed = F.when(F.col("doc_id") % 10 == 0, record_digest(F.col("doc_id"), F.col("lang"), F.lower("text")))
    found = folded_roots(merkle_manifest(docs, ["doc_id", "lang", "text"], claimed=claimed))
    assert {r[0] for r in found.filter("folded_root != root").select("doc_id").collect()} == set(range(0, 100, 10))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, lang string, text string"
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, None, None)], schema)
    one, two = (merkle_manifest(d, ["doc_id", "lang", "text"]) for d in (docs, docs.orderBy(F.desc("text"))))
    assert one.count() == 4 and one.select("root").distinct().collect() == two.select("root").distinct().collect()
    assert folded_roots(one).filter("folded_root = root").count() == 4
    assert merkle_manifest(docs.limit(0), ["doc_id", "lang", "text"]).count() == 0


def test_witnesses_fold_to_the_root_at_every_size():
    for size in [1, 2, 7, 8, 9, 64, 65, 513]:
        leaves = [bytes([i % 256, i // 256]) * 16 for i in range(size)]
        root, witnesses = append_witnesses(leaves, levels_of(size))
        assert all(fold(d, i, size, w) == (root, b"") for i, (d, w) in enumerate(zip(leaves, witnesses)))
