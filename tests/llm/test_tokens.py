"""Token trees against encoding whole texts."""

import os
import random

from voxelframe.llm.tokens import Counter, TokenTree, add_token_trees, apply_edits

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PARTS = ["word", " the", "  ", " ", "\n", "\n\n ", "'s", "'", "re", "123", "é", "!?", "　", "\x1c", "\x85", "日本", "a" * 40, "\t"]


def test_edited_trees_match_whole_texts():
    counter, rng = Counter(FILE), random.Random(8)
    make = lambda n: "".join(rng.choices(PARTS, k=rng.randint(0, n)))
    for size in [20] * 150 + [3000] * 25:
        text = make(size)
        tree = TokenTree.of(text, counter)
        for _ in range(12):
            start, length = rng.randint(-2, len(text) + 2), rng.choice([0, 1, 5, 400])
            text, _ = tree.edit(text, start, length, make(rng.choice([0, 2, 30])), counter)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(counter.encoding.encode_ordinary(text)))


def test_documents(spark):
    long = "some words and more " * 20_000
    rows = [(1, "one two", [(0, 3, "three")]), (2, None, [(5, 1, "new")]), (3, "", None), (None, "x", []), (4, long, [(200_000, 4, "x"), (0, 0, None)])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, edits array<struct<start:int,length:int,new:string>>, tree int")
    got = {r["doc_id"]: r for r in apply_edits(add_token_trees(docs, FILE), FILE).collect()}
    assert [got[i]["text"] for i in (1, 2, 3, None)] == ["three two", "new", "", "x"]
    counter = Counter(FILE)
    assert all(r["tree"]["tokens"][1] == len(counter.encoding.encode_ordinary(r["text"])) for r in got.values())
    assert got[4]["encoded_chars"] < 3000
    assert apply_edits(add_token_trees(docs.limit(0), FILE), FILE).count() == 0
