"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have a few pairs of
features. Training boosts shallow trees over the bins in turn, feature by feature, and
adds each tree to its table; a score is then the sum of one entry per table, which numpy
looks up for a whole batch at once, and every table can be read or plotted as it is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

#: How much of a text's bytes each kind makes up.
KINDS = {
    "upper": range(65, 91), "digit": range(48, 58), "space": b" \t", "breaks": b"\n", "sentence": b".?!", "comma": b",;:",
    "symbol": b"#$%&*+<=>@\\^_`{|}~/", "bracket": b"()[]\"'", "accented": range(128, 256),
}
KIND_OF = np.array([[b in own for own in KINDS.values()] for b in range(256)], dtype=np.float64)
FEATURES = (*KINDS, "length", "word_length", "distinct", "repeated", "top_word", "marked", "short", "lines")


def text_features(text: str) -> list[float]:
    """What a text looks like, as one number for each of ``FEATURES``."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words = text.split()
    size, n = max(1, len(data)), max(1, len(words))
    kinds = (np.bincount(data, minlength=256) @ KIND_OF / size).tolist()
    counts = Counter(words)
    again = sum(a == b for a, b in zip(words, words[1:]))
    marked = sum(k for w, k in counts.items() if not w[-1].isalnum())
    short = sum(k for w, k in counts.items() if len(w) < 3)
    lines = text.split("\n")
    return [
        *kinds, np.log1p(len(text)), (len(text) - len(words)) / n, np.log1p(len(counts)) / np.log1p(n), again / n,
        max(counts.values(), default=0) / n, marked / n, short / n, len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges of each feature, a table for each feature, and one for each pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins = bin_features(features, self.edges)
        total = np.full(len(bins), self.base)
        for table, own in zip(self.tables, bins.T):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, f, side="right") for e, f in zip(edges, features.T)])


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of a run of bins with gradients g, h."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of depth two over ordered bins, as the value of each bin."""
    cuts = {0, len(g)}
    for _ in range(2):
        at = sorted(cuts)
        for a, b in zip(at, at[1:]):
            gain, cut = _best_cut(g[a:b], h[a:b])
            if gain > 1e-9:
                cuts.add(a + cut)
    at = sorted(cuts)
    return np.concatenate([np.full(b - a, g[a:b].sum() / (h[a:b].sum() + 1)) for a, b in zip(at, at[1:])])


def _corner_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both features at once, as a table of four values, and its gain."""
    parts = []
    for s in (g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)):
        top, left, all_ = s[:-1, -1:], s[-1:, :-1], s[-1, -1]
        corner = s[:-1, :-1]
        parts.append(np.stack([corner, top - corner, left - corner, all_ - top - left + corner]))
    gain = (parts[0] ** 2 / (parts[1] + 1)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = (parts[0] / (parts[1] + 1))[:, i, j]
    table = np.empty_like(g)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return float(gain.max()), table


def fit_additive(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 120, pair_count: int = 6, rate: float = 0.1
) -> AdditiveModel:
    """Boost every feature's table in turn, then those of the pairs with most to add."""
    if not len(labels):
        return AdditiveModel([np.empty(0)] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES), {})
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) for f in features.T]
    binned = bin_features(features, edges)
    mean = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(mean / (1 - mean)))
    total = np.full(len(labels), base)
    tables = [np.zeros(len(e) + 1) for e in edges]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for own, table in zip(binned.T, tables):
            step = rate * _tree(*(np.bincount(own, x, len(table)) for x in slopes()))
            table += step
            total += step[own]

    def corner(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(tables[i]), len(tables[j])
        at = binned[:, i] * shape[1] + binned[:, j]
        return _corner_tree(*(np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in slopes()))

    able = [i for i, t in enumerate(tables) if len(t) > 1]
    best = sorted(combinations(able, 2), key=lambda ij: -corner(*ij)[0])[:pair_count]
    pairs = {ij: np.zeros((len(tables[ij[0]]), len(tables[ij[1]]))) for ij in best}
    for _ in range(rounds // 2):
        for (i, j), table in pairs.items():
            step = rate * corner(i, j)[1]
            table += step
            total += step[binned[:, i], binned[:, j]]
    return AdditiveModel(edges, base, tables, pairs)


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = 20_000,
) -> AdditiveModel:
    """Learn quality from labelled documents: 1 is good, 0 is bad, null is left out.

    At most ``max_rows`` labelled rows are used, those whose ids have the smallest hashes, so
    what reaches the driver is bounded whatever the corpus holds. Without any labelled
    document every text scores 0.5.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    sample = known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["f", "y"])

    found = rows.select("_text", F.col("_label").cast("double")).mapInArrow(measure, "f array<double>, y double").toPandas()
    found = found.iloc[np.lexsort(np.array(found["f"].tolist()).T)] if len(found) else found  # whatever order tasks end in
    features = np.array(found["f"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit_additive(features, found["y"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each text is of good quality.

    Null and empty texts are scored like any other. A column named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_features(t.as_py() or "") for t in batch.column(at)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(found))], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add(score_col, DoubleType()))
