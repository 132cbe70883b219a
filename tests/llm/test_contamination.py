"""Contamination: planted copies are found, clean documents are not."""

import random

import numpy as np

from voxelframe.llm.contamination import alignment_score, contaminated, drop_contaminated


def brute_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h))


def test_alignment_matches_the_textbook_table():
    rng = random.Random(1)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 25))] for _ in range(2))
        assert alignment_score(np.array(a), np.array(b)) == brute_score(a, b)


def test_planted_copies(spark):
    rng = random.Random(7)
    common = ["the", "of", "and", "to"]
    vocab = common * 40 + [f"word{i}" for i in range(400)]
    items = {i: rng.choices(vocab, k=rng.randint(15, 60)) for i in range(30)}
    docs, want = [], {}
    for d in range(400):
        words = rng.choices(vocab, k=rng.randint(0, 400))
        if d % 4 == 0:
            i = rng.randrange(30)
            copy = list(items[i])
            if d % 8 == 0:  # an edited copy: every eighth word replaced, one dropped, one added
                copy[3::8] = ["edited"] * len(copy[3::8])
                copy.insert(9, "added")
                del copy[5]
            words[len(words) // 2 : len(words) // 2] = [w.upper() + "," for w in copy]
            want[d] = i
        docs.append((d, " ".join(words), "x", 0.0))
    docs += [(900, None, "x", 0.0), (901, "", "x", 0.0), (None, "a b c", "x", 0.0), (902, "the " * 100_000, "x", 0.0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, seed string, score double")
    tests = [(i, " ".join(w)) for i, w in items.items()] + [(98, None), (99, "of the"), (None, "")]
    found = contaminated(table, spark.createDataFrame(tests, "item_id long, text string"))
    assert {r["doc_id"]: r["item_id"] for r in found.collect()} == want
    clean = drop_contaminated(table, found)
    assert clean.columns == table.columns and clean.count() == len(docs) - len(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    assert contaminated(docs, items.limit(0)).count() == 0
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items).first()["score"] == 1.0
