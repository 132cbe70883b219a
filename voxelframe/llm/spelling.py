"""Group spelling variants: words one edit apart, each traced to its most frequent form.

The near pairs are what the vocabulary's acceptor accepts when it is composed with a transducer
of one edit and with itself. Two words one edit apart share either their first letters or their
last ones, so the composition falls apart into small ones, each from the state that shared
letters lead to: words are dealt out by the half they share, and a task composes the minimised
acceptors of the other halves. No pairs are written, only what each word has seen.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.session import written

#: Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 500_000
#: Letters up to which words are read into an acceptor at once.
LONGEST = 64
#: What each byte of a Latin-1 text counts as: A to Z as small letters, other letters as they
#: are, all else as a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen]), pa.array(seen.values(), pa.int64())], ["word", "n"])

    seen: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch[0]:
            seen.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
            if len(seen) > HELD_WORDS:
                yield rows()
                seen.clear()
    yield rows()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often the texts hold each longest run of the letters A-Z, a-z and U+00C0 to
    U+00FF, with A-Z as small letters. Null and empty texts hold none."""
    counts = docs.select(text_col).mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class _Acceptors:
    """Minimised acceptors of sets of words, one length to a set; equal states are one state."""

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.shared: dict[tuple[int, int], list[str]] = {}

    def of(self, words: list[str], depth: int = 0) -> int:
        """The first state of an acceptor of sorted ``words``, read from ``depth`` on."""
        arcs = {}
        if words and depth < len(words[0]):
            arcs = {letter: self.of(list(part), depth + 1) for letter, part in groupby(words, itemgetter(depth))}
        key = tuple(arcs.items())
        if key not in self.states:
            self.states[key] = len(self.arcs)
            self.arcs.append(arcs)
        return self.states[key]

    def common(self, one: int, two: int) -> list[str]:
        """What both states accept."""
        key = (one, two) if one < two else (two, one)
        if key not in self.shared:
            a, b = self.arcs[one], self.arcs[two]
            ends = [""] if not a and not b else []
            self.shared[key] = ends + [c + rest for c in a.keys() & b.keys() for rest in self.common(a[c], b[c])]
        return self.shared[key]

    def replaced(self, state: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs accepted by the state that differ in one letter."""
        arcs = list(self.arcs[state].items())
        for i, (c, after) in enumerate(arcs):
            yield from self.replaced(after, before + c)
            for d, other in arcs[i + 1 :]:
                for rest in self.common(after, other):
                    yield before + c + rest, before + d + rest

    def inserted(self, short: int, long: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of a word of ``short`` and one of ``long`` that has one letter more. Within a run
        of equal letters the last counts as the new one, so each pair comes once."""
        a, b = self.arcs[short], self.arcs[long]
        for c, after in b.items():
            for rest in self.common(short, after):
                if not rest.startswith(c):
                    yield before + rest, before + c + rest
            if c in a:
                yield from self.inserted(a[c], after, before + c)


def near_pairs(words: list[str], length: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart of different words, which have ``length`` letters or one more; the
    first of a pair has ``length``. Long words are told apart by the halves they share first."""
    if length <= LONGEST:
        short, long = (sorted(w for w in words if len(w) == n) for n in (length, length + 1))
        if short:
            acceptors = _Acceptors()
            start = acceptors.of(short)
            yield from acceptors.replaced(start)
            if long:
                yield from acceptors.inserted(start, acceptors.of(long))
        return
    half = length // 2
    first, last = defaultdict(list), defaultdict(list)
    for word in words:
        first[word[:half]].append(word[half:])
        last[word[half - length :]].append(word[: half - length])
    for start, rests in first.items():
        if len(rests) > 1:
            yield from ((start + a, start + b) for a, b in near_pairs(rests, length - half))
    for end, rests in last.items():
        if len(rests) > 1:
            # Pairs that share their first half too have come already.
            yield from ((a + end, b + end) for a, b in near_pairs(rests, half) if not b.startswith(a))


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words sorted by the half they share: how many near ones each has met, and the best."""

    def rows() -> pa.RecordBatch:
        words, seen = list(best), list(best.values())
        columns = [pa.array(words, pa.string()), *[pa.array([s[i] for s in seen], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "rank", "form"])

    entries = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    best: dict[str, tuple[int, int, str]] = {}
    for (length, first, half), group in groupby(entries, itemgetter(0, 1, 2)):
        counts = {rest: n for _, _, _, rest, n in group}
        if len(counts) < 2:
            continue
        for pair in near_pairs(list(counts), length - len(half)):
            if not first and pair[1].startswith(pair[0]):
                continue  # the words share their first half too
            whole = [half + rest if first else rest + half for rest in pair]
            for word, other, rest in (*whole, pair[1]), (*whole[::-1], pair[0]):
                n_near, *found = best.get(word, (0, 0, ""))
                best[word] = (n_near + 1, *min((-counts[rest], other), tuple(found)))
        if len(best) > HELD_WORDS:
            yield rows()
            best.clear()
    yield rows()


def _near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, rank, form) of words one edit from others: their number, and the most
    frequent with its count, negated."""
    # A word meets those of its own length and those one longer under its length, shorter ones under theirs.
    length = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("length")
    half, whole = F.floor(F.col("length") / 2).cast("int"), F.length("word")
    over = whole - F.col("length")
    first = F.struct(F.lit(True).alias("first"), F.substring("word", F.lit(1), half).alias("half"), F.substring("word", half + 1, whole).alias("rest"))
    last = F.struct(F.lit(False).alias("first"), F.substring("word", half + over + 1, whole).alias("half"), F.substring("word", F.lit(1), half + over).alias("rest"))
    entries = words.select("word", "n", length).select("length", F.explode(F.array(first, last)).alias("part"), "n").select("length", "part.*", "n")
    key = ["length", "first", "half"]
    seen = entries.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compose, "word string, n_near long, rank long, form string")
    seen = seen.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    return seen.select("word", "n_near", "best.*")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for links from words to their forms: the last form on the way. Each round
    doubles the steps taken; counts double at every step, so few rounds do."""
    links = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        links = moved.drop("next")
        if moved.filter("next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, lead: int = 2) -> DataFrame:
    """Every word of ``words`` (word, n) with the form it is most likely a variant of.

    Two words are near if one inserted, deleted or replaced character makes them equal; ``n_near``
    counts a word's near ones. ``form`` is the most frequent of them (ties: the first in character
    order) if it is at least ``lead`` (over 1) times as frequent as the word, with its count
    ``form_n``; else both are null. ``root`` is the last form that forms lead to, the word itself
    without one. Repeated words add their counts; null words are left out.
    """
    words = written(words.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    found = words.join(_near_words(words), "word", "left")
    leads = -F.col("rank") >= F.col("n") * lead
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form")).alias("form"), F.when(leads, -F.col("rank")).alias("form_n"))
    found = written(found, "near-words")
    roots = _last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
