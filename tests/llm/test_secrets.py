"""Secret scan against every rule's own expression. All credentials here are made up."""

import random
import re

from voxelframe.llm.automaton import compile_patterns
from voxelframe.llm.secrets import BASE_RULES, MORE_RULES, find_secrets

PARTS = ["token", "TOKEN", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "abc", "secret", "\n", "é", "AKIA", "Z9" * 8,
         "0123456789abcdef", "deadbeef", "-----BEGIN RSA PRIVATE KEY-----", "ghp_", "a1B2" * 9, "x", ".", "password"]


def brute(text):
    out = []
    for i, r in enumerate(BASE_RULES + MORE_RULES):
        for m in re.finditer(r.pattern, text, re.I | re.A if r.ignore_case else re.A):
            if len(m[r.group]) >= r.least:
                out.append((m.start(), i, r.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_automaton_matches_expressions():
    rng = random.Random(3)
    patterns = [("ab*c", False), ("(foo|ba?r){2,3}", True), ("[0-9]{3}", False), ("x.?y".replace(".?", "z?"), False)]
    automaton = compile_patterns(patterns)
    texts = ["".join(rng.choices("abcfoorBARxyz019 ", k=rng.randint(0, 60))) for _ in range(500)]
    for steps in (3, 4096):
        for text, hit in zip(texts, automaton.scan([t.encode() for t in texts], steps)):
            want = sum(1 << i for i, (p, fold) in enumerate(patterns) if re.search(p, text, re.I if fold else 0))
            assert hit == want, text


def test_spans_match_every_rule(spark):
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(0, 30)))) for i in range(1500)]
    rows += [(2000, None), (2001, ""), (None, "token=abcdefg"), (2002, "f" * 300_000), (2003, "token" + " " * 100_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs).collect()}
    assert got == {i: brute(t or "") for i, t in rows}
    assert find_secrets(docs.limit(0)).count() == 0
