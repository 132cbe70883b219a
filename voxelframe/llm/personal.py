"""Find personal data: exact patterns, and what a conditional random field adds to them.

The patterns find well-formed addresses and numbers. A linear-chain CRF over word shapes,
trained from a small labelled table, also finds those that are written out or broken up,
such as ``ann (at) mail (dot) com``. Its Viterbi search runs in numpy for all lines of a
batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", "email", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where its run of digits does, which the look-behind says early.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"\S+")

#: Sentences made up for training: words of an address are marked {e:...}, of a number {p:...}.
LABELLED = (
    "write to {e:ann (at) mail (dot) com} for more", "mail {e:bob.lee [at] site [dot] org} today", "{e:info AT shop DOT net} is ours",
    "reach me: {e:j_doe at host dot edu} or call", "contact {e:mia(at)post(dot)de} please", "ask {e:team [at] work (dot) io} about it",
    "call {p:555 0134 777} after nine", "tel {p:(030) 5550 1234} ask for Ann", "phone: {p:0171-555-0199} or mail", "mobile {p:07700 900 123} is best",
    "fax {p:020 7946 0018} and tel {p:020 7946 0999}", "Tel. {p:555-0100} from ten to four", "call {p:01 55 50 12 34} now",
    "we met at the station at nine", "look at the dot com boom of 1999", "the dot at the end is red", "pages 120 to 134 of 555 are new",
    "in 2021 there were 12 345 678 people", "a total of 1 200 300 units at 45 each", "see table 12 and 13 at the end", "he called at 10 and at 11",
    "the phone costs 199 and the case 20", "numbers 17 18 19 20 come next", "meet us at gate 12 (north) at noon", "it is (at most) 12 (or 13) long",
    "the of and to in is that it was for on are with as", "Er kam um 10 Uhr an und ging um 12", "la casa de la calle 45 es de 1999", "rows | of | 12 | 555 | cells",
)


def shape(word: str) -> str:
    """A word's telling features in short: cue words as they are, other letters as x, digits
    by their number."""
    low = word.lower().strip(".,:;")
    if low in ("at", "dot", "(at)", "(dot)", "[at]", "[dot]", "tel", "call", "phone", "mobile", "fax", "mail", "contact"):
        return ("AT" if word.isupper() else "at") if low == "at" else low.replace("[", "(").replace("]", ")")
    if "(at)" in low or "[at]" in low:
        return "x(at)x"
    digits = sum(map(str.isdecimal, word))
    if not digits:
        return "x"
    return f"{min(digits, 12)}{'+' if any(map(str.isalpha, word)) else ''}{'-' if '-' in word or '(' in word else ''}"


def read_labelled(text: str) -> tuple[list[str], list[int]]:
    """Words and label numbers of a marked sentence."""
    words, labels = [], []
    for part in re.split(r"(\{[ep]:[^}]*\})", text):
        marked = part.startswith("{")
        own = part[3:-1].split() if marked else part.split()
        words += own
        labels += [(1 if part[1] == "e" else 2) if marked else 0] * len(own)
    return words, labels


@dataclass(frozen=True)
class ShapeCrf:
    """Weights of each shape at the word before, the word itself and the word after, and of
    each pair of neighbouring labels. Shape 0 stands for those that training has not seen."""

    shapes: dict[str, int]
    near: np.ndarray
    steps: np.ndarray

    def emissions(self, ids: np.ndarray, new_line: np.ndarray) -> np.ndarray:
        """Score of each label at each word; lines do not look at each other."""
        edge = len(self.shapes) + 1
        before = np.where(new_line, edge, np.roll(ids, 1))
        after = np.where(np.roll(new_line, -1), edge, np.roll(ids, -1))
        return self.near[0][before] + self.near[1][ids] + self.near[2][after]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Best label of every word of lines with ``sizes`` words, all lines in step."""
        starts = np.cumsum(sizes) - sizes
        new_line = np.zeros(len(ids), dtype=bool)
        new_line[starts[sizes > 0]] = True
        score, back = self.emissions(ids, new_line), np.zeros((len(ids), len(LABELS)), dtype=np.int8)
        order = np.argsort(-sizes, kind="stable")
        at, left = starts[order], sizes[order]
        for step in range(1, int(left.max(initial=0))):
            own = at[: np.searchsorted(-left, -step, side="left")] + step
            paths = score[own - 1][:, :, None] + self.steps
            back[own] = paths.argmax(1)
            score[own] += paths.max(1)
        labels = np.zeros(len(ids), dtype=np.int8)
        ends = (at + left - 1)[left > 0]
        labels[ends] = score[ends].argmax(1)
        for step in range(1, int(left.max(initial=0))):
            own = ends[: np.searchsorted(-left, -step, side="left")] - step
            labels[own] = back[own + 1, labels[own + 1]]
        return labels


def fit_crf(sentences: tuple[str, ...] = LABELLED, rounds: int = 300, rate: float = 0.5, decay: float = 0.002) -> ShapeCrf:
    """Maximum likelihood by gradient ascent, with forward-backward sums over each sentence."""
    rows = [read_labelled(s) for s in sentences]
    shapes = {s: i + 1 for i, s in enumerate(sorted({shape(w) for words, _ in rows for w in words}))}
    n = len(LABELS)
    crf = ShapeCrf(shapes, np.zeros((3, len(shapes) + 2, n)), np.zeros((n, n)))
    edge = len(shapes) + 1
    for _ in range(rounds):
        near, steps = -decay * len(rows) * crf.near, -decay * len(rows) * crf.steps
        for words, labels in rows:
            ids = np.array([shapes[shape(w)] for w in words])
            around = np.array([[edge, *ids[:-1]], ids, [*ids[1:], edge]])
            e = sum(crf.near[k][around[k]] for k in range(3))
            a, b = np.copy(e), np.zeros_like(e)
            for t in range(1, len(ids)):
                a[t] += np.logaddexp.reduce(a[t - 1][:, None] + crf.steps, axis=0)
                b[-t - 1] = np.logaddexp.reduce(crf.steps + e[-t] + b[-t], axis=1)
            total = np.logaddexp.reduce(a[-1])
            missing = np.eye(n)[labels] - np.exp(a + b - total)
            for k in range(3):
                np.add.at(near[k], around[k], missing)
            for t in range(1, len(ids)):
                steps[labels[t - 1], labels[t]] += 1
                steps -= np.exp(a[t - 1][:, None] + crf.steps + e[t] + b[t] - total)
        crf.near[:] += rate * near / len(rows)
        crf.steps[:] += rate * steps / len(rows)
    return crf


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(number of kind, start, end) of well-formed addresses and numbers, by kind and start."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append((0, start, found.end()))
        last = found.end() if found else at + 1
        at = text.find("@", last)
    if not DIGIT.search(text):
        return out
    for m in IP.finditer(text):
        if all(len(part) <= 3 or not part[:-3].strip("0") for part in m[0].split(".")) and all(int(p[-3:]) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(DIGIT.findall(m[0]))
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                out.append((kind, *m.span()))
    return out


class _Shapes(dict):
    """Shape number of each word, kept for the words that come again."""

    def __init__(self, crf: ShapeCrf) -> None:
        super().__init__()
        self.known = crf.shapes

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = self.known.get(shape(word), 0)
        return value


def _learnt_spans(texts: list[str], crf: ShapeCrf, shapes: _Shapes) -> list[list[tuple[int, int, int]]]:
    """Spans of at least two words that the model labels, with five digits or a cue."""
    lines = [(i, line) for i, text in enumerate(texts) for line in text.split("\n")]
    words = [line.split() for _, line in lines]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    ids = np.fromiter((shapes[w] for own in words for w in own), np.int64, int(sizes.sum()))
    labels = crf.decode(ids, sizes)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    starts, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes)
    offset, before = 0, -1
    marked = np.add.reduceat(np.append(labels > 0, 0), np.minimum(starts, len(labels))) * (sizes > 0) if len(sizes) else sizes
    for k, (i, line) in enumerate(lines):
        offset, before = (0, i) if i != before else (offset, before)
        if marked[k]:
            own, places = labels[starts[k] : ends[k]], [m.span() for m in WORD.finditer(line)]
            cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for a, b in zip(cuts, cuts[1:]):
                span = places[a][0], places[b - 1][1]
                said = line[slice(*span)]
                telling = len(DIGIT.findall(said)) >= 5 if own[a] == 2 else re.search(r"\bat\b.*\bdot\b", said, re.IGNORECASE)
                if own[a] and telling:
                    out[i].append((KINDS.index(LABELS[own[a]]), offset + span[0], offset + span[1]))
        offset += len(line) + 1
    return out


def find_personal_data(docs: DataFrame, crf: ShapeCrf, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, base, spans), one row per row of ``docs``: arrays of (kind, start, end).

    ``base`` has what the patterns find, ``spans`` that and what the model adds outside of it,
    both by kind and start. Positions count code points, end exclusive. Null counts as empty.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes(crf)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                base = [pattern_spans(t) for t in texts]
                more = _learnt_spans(texts, crf, shapes)
                both = [own + [x for x in new if all(x[2] <= a or b <= x[1] for _, a, b in own)] for own, new in zip(base, more)]
                columns = [pa.array(map(named, found), kind) for found in (base, both)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind:string,start:long,end:long>>"
    return rows.mapInArrow(search, f"doc_id {dict(rows.dtypes)['doc_id']}, base {spans}, spans {spans}")
