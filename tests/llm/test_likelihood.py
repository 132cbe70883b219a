"""Language-model scores against plain counting, and against what probabilities must be."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelframe.llm import likelihood
from voxelframe.llm.likelihood import END, SINGLE, Reader, fit_language_model, score_texts, tokens_of


def two_languages(rng, n):
    words = [[f"{a}{b}{tail}" for a in "bdfgklm" for b in "aeiou"] for tail in ("ing", "eur")]
    return [" ".join(rng.choices(words[i % 2], k=rng.randrange(5, 60))) for i in range(n)]


@pytest.mark.parametrize("frequent", [10, 200_000])
def test_base_scores_match_plain_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    rng = random.Random(1)
    train = [*two_languages(rng, 60), "Ab aB\tc d \x1c e\x0bf", None, "", "ÉCOLE École"]
    other = ["ab unseen unseen", None, "", "école " * 30_000, "E"]
    rows = [(i, t, "train" if i < len(train) else "rest") for i, t in enumerate(train + other)]
    docs = spark.createDataFrame([*rows, (None, "ab", "rest"), (3, "ab", "rest")], "doc_id long, text string, token string")
    counts = Counter(token for text in train for token in tokens_of(text))
    whole = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    found = score_texts(docs, fit_language_model(docs.filter("token = 'train'"))).collect()
    assert len(found) == len(rows) + 2
    texts = {r[0]: r[1] for r in rows}
    for row in found:
        tokens = tokens_of(texts[row["doc_id"]] if row["n_tokens"] != 2 or row["doc_id"] == len(rows) - 1 else "ab")
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert row["base_score"] == pytest.approx(sum(math.log10(counts[t] + 0.5) - whole for t in tokens), rel=1e-9)


def test_context_helps_on_unseen_texts(spark):
    docs = spark.createDataFrame(list(enumerate(two_languages(random.Random(2), 4000))), "doc_id long, text string")
    unseen = F.col("doc_id") % 5 == 0
    found = score_texts(docs.filter(unseen), fit_language_model(docs.filter(~unseen).coalesce(1)))
    n, base, score = found.agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    # Knowing the language halves the words that can follow: 0.3 for each token.
    assert (score - base) / n > 0.2


def test_probabilities_of_all_tokens_add_up_to_one(spark):
    docs = spark.createDataFrame([(t,) for t in two_languages(random.Random(3), 300)], "text string")
    fitted = fit_language_model(docs)
    words, reader = fitted.vocabulary, Reader(fitted.vocabulary)
    before = reader.read([b"baing", b"being", b"boing", b"buing", END], [0])[2][-1]
    classes = np.arange(len(words.held))
    of_class = np.exp(fitted.model.log_probabilities(np.tile(before, (len(classes), 1)), classes))
    assert of_class.sum() == pytest.approx(1, rel=1e-4)
    # A class holds its tokens' counts and a half for each; those by ending a half for unseen ones too.
    held = np.bincount(words.classes, words.counts + 0.5, len(classes)) + 0.5 * (classes >= SINGLE)
    assert np.allclose(held[words.classes], words.held[words.classes])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    fitted = fit_language_model(none)
    assert score_texts(none, fitted).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b")], none.schema), fitted).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0) and row["score"] < 0
