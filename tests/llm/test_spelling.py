"""Spelling variants against a comparison of all words."""

import random

from voxelframe.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, lead=2):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= lead * n else None
        rows[word] = [forms[word], word, n, len(near), counts[forms[word]] if forms[word] else None]
    for word, row in rows.items():
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {(word, *row) for word, row in rows.items()}


def test_forms_match_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(1500):
        word = "".join(rng.choices("abé", k=rng.randrange(1, 9)))
        counts[word] = rng.choice([3, 3, 5, 8, 20, 60, 200, 900])
    counts |= {"letters": 50, "leters": 9, "lettters": 3, "lettres": 60, "x" * 3000: 7, "x" * 2999 + "y": 2, "\U0001f600abc": 4, "\U0001f601abc": 9}
    words = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long")
    assert set(map(tuple, spelling_variants(words).collect())) == expected(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Ab ab, AB-x2y É é×é", None, "", "中ab中 Āab", "ab " * 100_000]
    rows = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert {r["word"]: r["n"] for r in rows} == {"ab": 100_005, "x": 1, "y": 1, "É": 1, "é×é": 1}


def test_empty_tables_and_repeated_words(spark):
    words = spark.createDataFrame([("same", 2), ("same", 3), ("sane", 11)], "word string, n long")
    assert set(map(tuple, spelling_variants(words).collect())) == expected({"same": 5, "sane": 11})
    assert spelling_variants(words.limit(0)).count() == 0
