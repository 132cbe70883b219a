"""Line removal against a comparison of all lines."""

import random

import pytest
from pyspark.sql import functions as F

from voxelframe.llm.lines import drop_repeated_lines, with_fingerprint, word_signs


def test_repeats_and_near_copies_go_once(spark):
    rng = random.Random(2)
    vocab = [a + b for a in "bdfgklmnprst" for b in ("ale", "ori", "une", "isk", "oat")]
    unique = [" ".join(rng.choices(vocab, k=60)) for _ in range(40)]
    common = " ".join(rng.choices(vocab, k=50))
    variants = [common.upper() + "!", common + " 2024", common + " 1999."]
    rows = [(1, f"{unique[0]}\n{common}\nYes.\n{common}"), (2, f"{variants[0]}\n{unique[1]}\nYes."), (3, "Yes."),
            (4, f"{variants[1]}\n{variants[2]}"), (5, None), (6, ""), (7, "\n\n"), (None, common), (8, f"{unique[0]}\n")]
    rows += [(10 + i, t) for i, t in enumerate(unique[2:])]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, line string, a int")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    want = dict(rows) | {1: f"{unique[0]}\n{common}\nYes.", 2: unique[1], 3: "", 4: "", 8: ""}
    assert got == want


def test_many_variants_of_one_line_form_one_group(spark):
    rng = random.Random(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = []
    for i in range(150):
        own = list(words)
        own[rng.randrange(300)] = "edited"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r["doc_id"] for r in drop_repeated_lines(docs).filter("text != ''").collect()]
    assert 0 in left and len(left) <= 15  # a few variants lie more than three bits from all others


def test_lines_with_one_word_in_five_edited_are_found(spark):
    rng = random.Random(8)
    vocab = [a + b + c for a in "bdfgklmnprst" for b in ("ale", "ori", "une", "isk", "oat") for c in "aeiouwxyz"]
    rows = []
    for i in range(200):
        words = rng.choices(vocab, k=rng.choice([5, 10, 20, 50, 120]))
        own = list(words)
        for at in rng.sample(range(len(words)), len(words) // 5):
            own[at] = "edited" + rng.choice(vocab)
        rows += [(i, " ".join(words)), (1000 + i, " ".join(own))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r["doc_id"] for r in drop_repeated_lines(docs).filter("text != ''").collect()]
    assert set(range(200)) <= set(left) and len(left) <= 206


def _edits(a, b):
    """The number of words to replace, add or take away between two lists of words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_that_share_all_their_pieces_with_many_others(spark):
    """Short lines of four words only, and long ones with most of their words in common."""
    rng = random.Random(12)
    lines = {" ".join(rng.choices(["ale", "ori", "une", "isk"], k=rng.choice([5, 9, 10]))) for _ in range(160)}
    phrase = [f"p{chr(97 + i)}" for i in range(22)]
    for i in range(40):
        own = ["".join(rng.choices("bcdfgklm", k=6)) for _ in range(12)]
        lines |= {" ".join(phrase + own), " ".join(phrase[:-1] + own[:6] + ["edited"] + own[6:])}
    lines = sorted(lines, key=lambda line: rng.random())
    root, words = list(range(len(lines))), [line.split(" ") for line in lines]
    for b in range(len(lines)):
        for a in range(b):
            longest = max(len(words[a]), len(words[b]))
            if root[a] != root[b] and abs(len(words[a]) - len(words[b])) <= longest // 5 and _edits(words[a], words[b]) <= longest // 5:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    left = {r["doc_id"] for r in drop_repeated_lines(docs).filter("text != ''").collect()}
    assert left == set(root) and len(left) < len(lines) - 40


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("most, sizes", [(24, range(25)), (130, (0, 1, 63, 64, 127, 128, 130))])
def test_fingerprints_hold_the_majority_of_every_bit(spark, most, sizes):
    rng = random.Random(6)
    rows = [(n, [rng.getrandbits(64) - (1 << 63) for _ in range(n)]) for n in sizes for _ in range(4)]
    rows += [(n, [-1] * n) for n in sizes] + [(-1, None)]
    got = with_fingerprint(spark.createDataFrame(rows, "n int, hashes array<long>"), "hashes", "sim", most)
    assert got.columns == ["n", "hashes", "sim"]
    for n, hashes, sim in got.collect():
        want = sum(1 << bit for bit in range(63) if 2 * sum(h >> bit & 1 for h in hashes or ()) > n)
        assert sim == (None if hashes is None else want)


def test_words_become_single_characters(spark):
    lines = spark.createDataFrame([("one two three two",), ("",), ("Stra\u00dfe \u4e2d\u6587 a",)], "line string")
    signs = [r[0] for r in lines.select(word_signs(F.col("line"))).collect()]
    assert [len(s) for s in signs] == [4, 1, 3] and signs[0][1] == signs[0][3] and len(set(signs[0])) == 3
