"""Score texts by a small neural language model, next to their unigram score.

Tokens are words in small letters and one end for each text. The model is log-bilinear: the
vectors of the last tokens, weighted by position, add up to a prediction, whose product with a
token's own vector is its score. It predicts classes: each of the most frequent tokens is one,
the others share classes by their ending and divide a class by their counts. So the
probabilities of all tokens, a share for unseen ones included, add up to one.

Training goes through all texts with noise-contrastive estimation: every task starts from the
same vectors and fits them to its texts, and the tasks' results are averaged. Counts are exact and
cover all texts; frequent tokens are counted by every task, rare ones joined by a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.session import written

#: Stands for the end of a text; no word holds a line end.
END = b"\n"
#: Classes for single tokens, and for all others by their last two bytes.
SINGLE, ENDINGS = 96, 160
CLASSES = SINGLE + ENDINGS
#: Most tokens whose counts every task gets.
FREQUENT = 200_000
#: Tokens that the model looks back, and the length of its vectors.
CONTEXT, SIZE = 4, 8
#: Tokens and noise tokens of a training step, and the length of the first steps.
BATCH, NOISE, RATE = 1024, 32, 0.1
#: Tokens scored at once: few enough for their scores to stay in a processor's cache.
SCORED = 256
#: Tokens that a task holds at a time, besides those of one text.
HELD_TOKENS = 100_000


def tokens_of(text: str | None) -> list[bytes]:
    """Words between blanks (U+0020 and U+0009 to U+000D) with A-Z as small letters, and the end."""
    return [*(text or "").encode().lower().split(), END]


def ending(token: bytes) -> int:
    return crc32(token[-2:]) % ENDINGS


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        columns = [pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array([ending(t) for t in seen], pa.int32())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(seen.values(), pa.int64())], ["token", "ending", "n"])

    seen: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch[0]:
            seen.update(tokens_of(text.as_py()))
            if len(seen) > 500_000:
                yield rows()
                seen.clear()
    yield rows()


@dataclass
class Vocabulary:
    """Frequent tokens, the most frequent first, with their counts; what each class holds (counts
    and a half for each token, and a half for unseen ones); and the total of all tokens."""

    tokens: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    held: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        # The least count whose tokens are few enough, from a histogram of eight steps to a doubling.
        step = F.floor(F.log2("n") * 8)
        sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("distinct"), F.sum("n").alias("total")).orderBy(F.desc("step")).collect()
        total, distinct = sum(r["total"] for r in sizes), sum(r["distinct"] for r in sizes)
        room, least = FREQUENT, None
        for row in sizes:
            room -= row["distinct"]
            if room < 0:
                break
            least = row["step"]
        found = counts.filter(step >= least).collect() if least is not None else []
        found.sort(key=lambda r: (-r["n"], r["token"]))
        held = np.full(CLASSES, 0.5)
        for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("held")).collect():
            held[SINGLE + row["ending"]] += row["held"]
        classes = np.array([i if i < SINGLE else SINGLE + r["ending"] for i, r in enumerate(found)], np.int64)
        for i, row in enumerate(found[:SINGLE]):
            held[i] = row["n"] + 0.5
            held[SINGLE + row["ending"]] -= row["n"] + 0.5
        return cls([r["token"].encode() for r in found], np.array([r["n"] for r in found], np.int64), classes, held, total, distinct)


@dataclass
class Model:
    """Vectors of the classes as context and as prediction, weights by position, and biases."""

    context: np.ndarray
    weights: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, held: np.ndarray) -> Model:
        rng = np.random.default_rng(0)
        context, output = (rng.normal(0, 0.1, (CLASSES, SIZE)).astype(np.float32) for _ in range(2))
        return cls(context, np.full((CONTEXT, SIZE), 1 / CONTEXT, np.float32), output, np.log(held / held.sum()).astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.weights, self.output, self.bias]

    def averaged(self, values: np.ndarray) -> Model:
        """A model of the same shapes from all its numbers in a row."""
        ends = np.cumsum([a.size for a in self.arrays()])
        return Model(*[v.reshape(a.shape).astype(np.float32) for v, a in zip(np.split(values, ends[:-1]), self.arrays())])

    def log_probabilities(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log-probability of each class after the classes ``before`` it."""
        tables = self.context * self.weights[:, None]
        # Biases, and a shift against overflow, are two more numbers of each vector.
        output = np.column_stack([self.output, self.bias, np.ones_like(self.bias)])
        reach = np.linalg.norm(self.output, axis=1).max()
        ones = np.ones(CLASSES, np.float32)
        out = np.empty(len(classes), np.float32)
        for at in range(0, len(classes), SCORED):
            part = slice(at, at + SCORED)
            expected = sum(tables[i].take(before[part, i], 0) for i in range(CONTEXT))
            shift = np.maximum(reach * np.linalg.norm(expected, axis=1) - 60, 0)
            expected = np.column_stack([expected, np.ones_like(shift), -shift])
            scores = expected @ output.T
            own = scores[np.arange(len(scores)), classes[part]]
            out[part] = own - np.log(np.exp(scores, out=scores) @ ones)
        return out


class Trainer:
    """Noise-contrastive estimation with steps that shrink as gradients add up."""

    def __init__(self, model: Model, held: np.ndarray):
        self.model, self.share = model, held / held.sum()
        self.log_noise = np.log(NOISE * self.share).astype(np.float32)
        self.rng = np.random.default_rng(1)
        self.squares = [np.full(a.shape, 1e-5, np.float32) for a in model.arrays()]
        self.noise = self.rng.choice(CLASSES, 1 << 20, p=self.share)

    def step(self, before: np.ndarray, classes: np.ndarray) -> None:
        """Tell each class after those ``before`` it from noise that all of the batch share."""
        m = self.model
        at = self.rng.integers(len(self.noise) - NOISE)
        noise = self.noise[at : at + NOISE]
        vectors = [m.context.take(before[:, i], 0) for i in range(CONTEXT)]
        expected = sum(v * w for v, w in zip(vectors, m.weights))
        own, others = m.output.take(classes, 0), m.output[noise]
        lead = m.bias - self.log_noise
        real = 1 / (1 + np.exp(np.einsum("ij,ij->i", expected, own) + lead.take(classes)))
        false = expected @ -others.T
        false -= lead[noise]
        np.exp(false, out=false)
        false += 1
        np.divide(-1, false, out=false)
        pull = real[:, None] * own + false @ others
        output = _summed(classes, real[:, None] * expected)
        np.add.at(output, noise, false.T @ expected)
        bias = np.bincount(classes, real, CLASSES) + np.bincount(noise, false.sum(0), CLASSES)
        context = sum(_summed(before[:, i], pull * m.weights[i]) for i in range(CONTEXT))
        weights = np.stack([(pull * v).sum(0) for v in vectors])
        for values, squares, gradient in zip(m.arrays(), self.squares, (context, weights, output, bias)):
            gradient = gradient.astype(np.float32) / len(classes)
            squares += gradient * gradient
            values += RATE * gradient / np.sqrt(squares)


def _summed(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    at = classes[:, None] * SIZE + np.arange(SIZE)
    return np.bincount(at.ravel(), rows.ravel(), CLASSES * SIZE).reshape(CLASSES, SIZE)


class Reader:
    """Texts as numbers: tokens' places in the vocabulary, their classes, and those before them."""

    def __init__(self, vocabulary: Vocabulary):
        self.places = {token: i for i, token in enumerate(vocabulary.tokens)}
        self.classes = vocabulary.classes
        self.end = self.class_of(END)

    def class_of(self, token: bytes) -> int:
        place = self.places.get(token, -1)
        return int(self.classes[place]) if place >= 0 else SINGLE + ending(token)

    def read(self, tokens: list[bytes], starts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(places, classes, classes before) of the tokens of texts that begin at ``starts``; -1 is
        no place. Each text stands behind an end, whatever was read before it."""
        places = np.fromiter(map(self.places.get, tokens, repeat(-1)), np.int64, len(tokens))
        rare = np.flatnonzero(places < 0)
        classes = self.classes[places] if len(self.classes) else np.zeros(len(places), np.int64)
        classes[rare] = [SINGLE + ending(tokens[i]) for i in rare]
        before = np.full((len(tokens), CONTEXT), self.end)
        for i in range(CONTEXT):
            before[i + 1 :, i] = classes[: -i - 1]
            for first in range(i + 1):
                at = np.add(starts, first)
                before[at[at < len(tokens)], i] = self.end
        return places, classes, before


def _held_texts(texts: Iterable[tuple]) -> Iterator[tuple[list[tuple], list[bytes], list[int]]]:
    """Rows (key, text) in lots of bounded size: the keys, all tokens, and each text's first one."""
    keys, tokens, starts = [], [], []
    for key, text in texts:
        keys.append(key)
        starts.append(len(tokens))
        tokens += tokens_of(text)
        if len(tokens) >= HELD_TOKENS:
            yield keys, tokens, starts
            keys, tokens, starts = [], [], []
    if keys:
        yield keys, tokens, starts


def _trainer(vocabulary: Vocabulary):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = Reader(vocabulary), 0
        trainer = Trainer(Model.start(vocabulary.held), vocabulary.held)
        for _, tokens, starts in _held_texts((None, text) for batch in batches for text in batch[0].to_pylist()):
            _, classes, before = reader.read(tokens, starts)
            order = trainer.rng.permutation(len(classes))
            for at in range(0, len(order), BATCH):
                part = order[at : at + BATCH]
                trainer.step(before.take(part, 0), classes[part])
            seen += len(classes)
        if seen:
            values = np.concatenate([a.ravel() for a in trainer.model.arrays()]).astype(np.float64)
            columns = [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values), pa.array(np.full(len(values), seen))]
            yield pa.RecordBatch.from_arrays(columns, ["at", "value", "seen"])

    return train


@dataclass
class LanguageModel:
    """A fitted model with its vocabulary; ``counts`` (token, ending, n) has all tokens."""

    vocabulary: Vocabulary
    model: Model
    counts: DataFrame


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the tokens of all texts of ``docs`` and train on them. A null text is an empty one."""
    texts = docs.select(text_col)
    counts = texts.mapInArrow(_count_tokens, "token string, ending int, n long").groupBy("token", "ending").agg(F.sum("n").alias("n"))
    counts = written(counts, "token-counts")
    vocabulary = Vocabulary.of(counts)
    trained = texts.mapInArrow(_trainer(vocabulary), "at int, value double, seen long")
    mean = F.sum(F.col("value") * F.col("seen")) / F.sum("seen")
    values = [r["value"] for r in trained.groupBy("at").agg(mean.alias("value")).orderBy("at").collect()]
    start = Model.start(vocabulary.held)
    return LanguageModel(vocabulary, start.averaged(np.array(values)) if values else start, counts)


def _scorer(vocabulary: Vocabulary, model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(vocabulary)
        own = np.append(np.log10(vocabulary.counts + 0.5), 0.0)  # the last for tokens without a place
        held = np.log10(vocabulary.held)
        rows = (row for batch in batches for row in zip(batch[0], batch[1].to_pylist()))
        for ids, tokens, starts in _held_texts(rows):
            places, classes, before = reader.read(tokens, starts)
            counted = own[places]
            scores = model.log_probabilities(before, classes) / np.log(10) + counted - held[classes]
            known = (places >= 0).astype(np.int64)
            sums = [np.add.reduceat(v, starts) for v in (np.ones_like(known), known, counted, scores)]
            rare: list[Counter[str]] = [Counter() for _ in ids]
            missing = np.flatnonzero(places < 0)
            for text, at in zip(np.searchsorted(starts, missing, "right") - 1, missing):
                rare[text][tokens[at].decode()] += 1
            columns = [pa.array(ids), *map(pa.array, sums)]
            columns.append(pa.array([list(r.items()) for r in rare], pa.map_(pa.string(), pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return score


def score_texts(docs: DataFrame, fitted: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each of ``docs``: its id, ``n_tokens``, how many of them training has seen
    (``n_known``), and its log10 probability by the model (``score``) and by counts alone
    (``base_score``: a token's count and a half, out of the total and a half for each distinct
    token and one more). A null text is an empty one, which has its end only.
    """
    vocabulary = fitted.vocabulary
    kind = docs.schema[id_col].dataType.simpleString()
    sums = "n_tokens long, n_known long, base_score double, score double, rare map<string,bigint>"
    scored = docs.select(id_col, text_col).mapInArrow(_scorer(vocabulary, fitted.model), f"id {kind}, {sums}")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scored")

    # Tokens without a place among the frequent ones meet their counts in a join.
    seldom = fitted.counts.filter(F.col("n") < int(min(vocabulary.counts, default=1))).select("token", "n")
    rare = scored.select("row", F.explode("rare").alias("token", "times")).join(seldom, "token", "left")
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.5) * F.col("times")
    rare = rare.groupBy("row").agg(F.sum(log).alias("more"), F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"))
    out = scored.join(rare, "row", "left").na.fill(0, ["more", "more_known"])
    whole = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return out.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
        (F.col("base_score") + F.col("more") - F.col("n_tokens") * whole).alias("base_score"), (F.col("score") + F.col("more")).alias("score"),
    )
