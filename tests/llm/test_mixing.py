"""Mixing: shares hold in every prefix, and no row is lost."""

import random

import pytest

from voxelframe.llm.mixing import mix, pfair


def test_every_prefix_is_less_than_one_block_from_its_share():
    rng = random.Random(1)
    for _ in range(200):
        shares = [rng.randint(1, rng.choice([3, 50])) for _ in range(rng.randint(1, 12))]
        owner = [i for slots in pfair(shares, shares) for i in slots]
        assert [owner.count(i) for i in range(len(shares))] == shares
        done = [0] * len(shares)
        for t in range(sum(shares)):
            done[owner[t]] += 1
            assert all(abs(d - (t + 1) * s / sum(shares)) < 1 for d, s in zip(done, shares))


def test_uneven_weights_hold_over_a_long_mix(monkeypatch):
    monkeypatch.setattr("voxelframe.llm.mixing.PLANNED", 7001)
    weights = [0.0001, 0.33337] + [0.66653 * i / 171 for i in range(1, 19)]
    blocks = [int(60_000 * w) + 1 for w in weights]
    done = [0] * len(weights)
    for t, i in enumerate((i for slots in pfair(blocks, weights) for i in slots), 1):
        done[i] += 1
        if t <= 60_000:
            assert all(abs(d - t * w) < 1.00001 for d, w in zip(done, weights))
    assert done == blocks


@pytest.mark.parametrize("weights", [None, {"a": 0.5, "b": 0.3, None: 0.1, "c": 0.1}])
def test_mix_keeps_rows_and_weights(spark, weights):
    sizes = {"a": 3000, "b": 900, None: 301, "c": 7}
    rows = [(f"{s}{i}", s, "t", 5) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, _n string, mix_slot int")
    got = mix(docs, weights, block_rows=4).orderBy("mix_slot", "mix_row").collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    places = [(r["mix_slot"], r["mix_row"]) for r in got]
    assert len(set(places)) == len(rows)
    blocks = {}
    for r in got:
        blocks.setdefault(r["mix_slot"], set()).add(r["source"])
    assert all(len(s) == 1 for s in blocks.values())
    assert sorted(blocks) == list(range(len(blocks)))
    if weights:
        order = [next(iter(blocks[i])) for i in range(18)]  # until the shortest source runs out
        for t in range(1, 19):
            assert all(abs(order[:t].count(s) - w * t) < 1.01 for s, w in weights.items())


def test_any_number_of_sources(spark):
    sizes = {f"site{i}": 1 + i % 3 * 20 for i in range(900)}
    rows = [(f"{s}-{i}", s) for s, n in sizes.items() for i in range(n)]
    got = mix(spark.createDataFrame(rows, "doc_id string, source string"), block_rows=4).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    owners = {}
    for r in got:
        owners.setdefault(r["mix_slot"], set()).add(r["source"])
    assert sorted(owners) == list(range(300 * (1 + 6 + 11))) and all(len(s) == 1 for s in owners.values())
    total = sum(n**0.5 for n in sizes.values())
    done = dict.fromkeys(sizes, 0)
    for t in range(1, int(total) + 1):  # until the smallest sources run out
        done[next(iter(owners[t - 1]))] += 1
        assert all(abs(d - t * sizes[s] ** 0.5 / total) < 1.00001 for s, d in done.items())


def test_empty_table_and_bad_weights(spark):
    empty = spark.createDataFrame([], "doc_id long, source string")
    assert mix(empty).count() == 0
    with pytest.raises(ValueError):
        mix(spark.createDataFrame([(1, "a")], "doc_id long, source string"), {"a": 0})
