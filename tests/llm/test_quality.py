"""Quality model: held-out accuracy on invented texts, and odd rows."""

import random

import numpy as np
import pytest

from voxelframe.llm.quality import FEATURES, fit_additive, fit_quality, score_quality, text_features


def text(rng, good):
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(4, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 40), "*** ".join(words)])


def test_held_out_accuracy(spark):
    rng = random.Random(0)
    rows = [(i, text(rng, i % 4 > 0), "en", 1.0) for i in range(1200)]
    rows += [(5000, None, None, 0.0), (5001, "", "en", 0.0), (5002, "x" * 200_000, "en", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    labels = [(i, int(i % 4 > 0)) for i in range(800)] + [(801, None), (9999, 1)]
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = score_quality(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    right = [(r["score"] >= 0.3) == (r["doc_id"] % 4 > 0) for r in got if 802 <= r["doc_id"] < 1200]
    assert np.mean(right) > 0.95


def test_interactions_are_learnt():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # no feature tells anything alone
    model = fit_additive(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


@pytest.mark.parametrize("docs", [[], [(1, "a text")]])
def test_without_labels_every_text_scores_half(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = fit_quality(table, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in score_quality(table, model).collect()] == [0.5] * len(docs)
    assert len(text_features("")) == len(FEATURES)
