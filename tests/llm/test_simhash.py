"""SimHash groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from voxelframe.functions.graph import component_roots
from voxelframe.llm.simhash import keep_one_per_group, near_duplicates, near_links


def brute_fingerprint(text, n=4):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= bits:
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {v: find(v) for v in values}


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(300)] + ["ÉTÉ", "x y", "A"]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (None, "a null id"), (5, "z " * 100_000)]
    for i in range(10, 70):
        words = rng.choices(vocab, k=rng.randint(3, 400))
        rows.append((i, " ".join(words)))
        rows.append((i + 100, " ".join(words[:-1] + ["edited"])))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fp string, key int")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    fps = {i: brute_fingerprint(t) for i, t in rows}
    groups = brute_groups(sorted(set(fps.values())), 4)
    first = {}
    for i, f in fps.items():
        if i is not None:
            first[groups[f]] = min(i, first.get(groups[f], i))
    for r in got:
        assert int(r["fingerprint"], 16) == fps[r["doc_id"]]
        assert r["component_id"] == first.get(groups[fps[r["doc_id"]]])
    kept = keep_one_per_group(docs, near_duplicates(docs))
    assert kept.columns == docs.columns
    assert kept.filter("doc_id is not null").count() == len(first)


@pytest.mark.parametrize("crowd", [2048, 3])
def test_links_connect_exactly_what_is_near(spark, crowd):
    rng = random.Random(crowd)
    values = {rng.getrandbits(64) for _ in range(200)} | {0, (1 << 64) - 1, 1 << 63}
    for v in rng.sample(sorted(values), 12):
        for _ in range(rng.choice([1, 3, 25])):
            for b in rng.sample(range(64), rng.randint(1, 6)):
                v ^= 1 << b
            values.add(v)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = near_links(spark.createDataFrame([(s,) for s in signed], "fp long"), 4, crowd)
    got = {r["id"]: r["root"] for r in component_roots(links).collect()}
    same = {}
    for s, v in signed.items():
        same.setdefault(got.get(s, s), set()).add(v)
    want = {}
    for v, r in brute_groups(sorted(values), 4).items():
        want.setdefault(r, set()).add(v)
    assert sorted(map(sorted, same.values())) == sorted(map(sorted, want.values()))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
