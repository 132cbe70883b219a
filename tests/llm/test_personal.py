"""Personal data: patterns against plain expressions, the model against all paths. All
addresses and numbers here are made up."""

import itertools
import random
import re

import numpy as np
import pytest

from voxelframe.llm.personal import KINDS, LABELS, find_personal_data, fit_crf, luhn, pattern_spans

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]"]
PARTS = ["ann", "@", "mail.com", ".", "-", " ", "4111 1111 1111 1111", "+49 (30) 555-0100", "10.0.0.1", "256", "7", "+", "é", "\n", "_x", "00001"]


@pytest.fixture(scope="module")
def crf():
    return fit_crf()


def brute(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]
            out += [(kind, *m.span())] * good
    return out


def test_patterns_match_plain_expressions():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        assert pattern_spans(text) == brute(text), text


def test_best_path(crf):
    rng = np.random.default_rng(2)
    sizes = np.array([0, 4, 1, 6, 0, 3, 5])
    ids = rng.integers(0, len(crf.shapes) + 1, sizes.sum())
    got = crf.decode(ids, sizes)
    for a, n in zip(np.cumsum(sizes) - sizes, sizes):
        if n:
            e = crf.emissions(ids[a : a + n], np.arange(n) == 0)
            paths = itertools.product(range(len(LABELS)), repeat=int(n))
            score = lambda p: sum(e[t, x] for t, x in enumerate(p)) + sum(crf.steps[x, y] for x, y in zip(p, p[1:]))
            assert score(got[a : a + n].tolist()) == pytest.approx(max(map(score, paths)))


def test_documents(spark, crf):
    rows = [(1, "write to zoe (at) firm (dot) com soon\ncall 0555 010 999 today"), (2, None), (3, ""), (None, "a@b.cd"),
            (4, "met at ten, at the dot of noon, 12 of 30 came"), (5, "a" * 300_000), (6, "1" * 300_000), (7, "mail é x@y.org")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = {r["doc_id"]: r for r in find_personal_data(docs, crf).collect()}
    assert len(got) == len(rows)
    found = {i: [rows_text[s["start"] : s["end"]] for s in got[i]["spans"]] for i, rows_text in rows if rows_text}
    assert found == {1: ["zoe (at) firm (dot) com", "0555 010 999"], None: ["a@b.cd"], 4: [], 5: [], 6: [], 7: ["x@y.org"]}
    assert [s["kind"] for s in got[1]["spans"]] == [KINDS[0], KINDS[3]] and got[1]["base"] == []
    assert find_personal_data(docs.limit(0), crf).count() == 0
