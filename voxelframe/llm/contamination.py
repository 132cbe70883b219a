"""Find documents that hold test items, edited or paraphrased copies included.

Short word n-grams of each item are its seeds, and the corpus says which are rare.
Stretches of a document around rare seeds are aligned with the items that own the seeds
(Smith-Waterman over words), and the alignment's score decides. Seeds reach the
documents' scan as a filter of fixed size, whatever the number of items; exact joins
follow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.session import small, written

SEED_WORDS = 3
#: Bits in the seed filter: two megabytes.
FILTER_BITS = 24
#: White space for every ASCII byte that is no letter or digit.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class WordHashes(dict):
    """Hash of each word, kept for the words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().encode().translate(PLAIN).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def seeds_of(words: np.ndarray) -> np.ndarray:
    """Hash of every run of ``SEED_WORDS`` words."""
    n = len(words) - SEED_WORDS + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    mixed = words[:n] * MIXERS[0]
    for i in range(1, SEED_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIXERS[i] + words[i : i + n]
    return (mixed ^ (mixed >> np.uint64(32))) * MIXERS[0]


def _item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, words, seeds) of every item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            words = [hashes.of(t) for t in batch.column(1).to_pylist()]
            lists = [pa.array([x.view(np.int64) for x in xs], pa.list_(pa.int64())) for xs in (words, map(seeds_of, words))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["item_id", "words", "seeds"])

    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(split, f"item_id {dict(rows.dtypes)['item_id']}, words array<long>, seeds array<long>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each possible start of a seed, set where ``seeds`` has one."""
    start = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    word = F.shiftright(start, 6).alias("word")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (start % 64).cast("int"))).alias("bits")
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for row in seeds.groupBy(word).agg(bits).collect():  # as many rows as the filter has words, at most
        out[row["word"]] = row["bits"]
    return out.view(np.uint64)


def _places(seeds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Where ``seeds`` pass the filter ``chosen``."""
    start = seeds >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero((chosen[start >> np.uint64(6)] >> (start & np.uint64(63))) & np.uint64(1))


def _seed_counts(docs: DataFrame, text_col: str, chosen: np.ndarray) -> DataFrame:
    """(seed, n): how often the corpus holds each seed that passes the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text in batch.column(0):
                seeds = seeds_of(hashes.of(text.as_py()))
                found.append(seeds[_places(seeds, chosen)])
            seed, n = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(n, pa.int64())], ["seed", "n"])

    return docs.select(text_col).mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))


def _stretches(docs: DataFrame, id_col: str, text_col: str, chosen: np.ndarray, reach: int) -> DataFrame:
    """(doc_id, digest, seeds, words): each stretch of a text within ``reach`` words of a
    chosen seed. Stretches with equal digests have the same words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = hashes.of(text.as_py())
                seeds = seeds_of(words)
                at = _places(seeds, chosen)
                for own in np.split(at, np.flatnonzero(np.diff(at) > 2 * reach) + 1) if len(at) else ():
                    near = words[max(0, own[0] - reach) : own[-1] + SEED_WORDS + reach]
                    digest = xxhash.xxh3_128_digest(near.tobytes())
                    rows.append((doc_id, digest, np.unique(seeds[own]).view(np.int64), near.view(np.int64)))
            ids, digests, seeds, words = zip(*rows) if rows else ((),) * 4
            longs = pa.list_(pa.int64())
            ids = pa.array([i.as_py() for i in ids], batch.schema.field(0).type)
            columns = [ids, pa.array(digests, pa.binary()), pa.array(seeds, longs), pa.array(words, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "seeds", "words"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(cut, f"doc_id {kind}, digest binary, seeds array<long>, words array<long>")


def alignment_score(item: np.ndarray, words: np.ndarray) -> int:
    """Smith-Waterman score of the best local alignment: 2 for an equal word, -1 for a
    replaced, missing or added one."""
    gaps = np.arange(len(words) + 1)
    row, best = np.zeros(len(words) + 1, dtype=np.int64), 0
    for word in item:
        reached = np.maximum(row - 1, 0)
        reached[1:] = np.maximum(reached[1:], row[:-1] + np.where(words == word, 2, -1))
        row = np.maximum.accumulate(reached + gaps) - gaps  # words that only the text has
        best = max(best, int(row.max()))
    return best


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("item").to_pylist(), batch.column("words").to_pylist())
        scores = [alignment_score(np.array(a), np.array(b)) / (2 * len(a)) for a, b in pairs]
        columns = [batch.column("digest"), batch.column("item_id"), pa.array(scores, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["digest", "item_id", "score"])


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", min_score: float = 0.5, rare_share: float = 0.7, least_seeds: int = 12,
) -> DataFrame:
    """(doc_id, item_id, score) for every document that holds an item or an edited copy.

    ``score`` is the alignment's share of what a full copy would reach, from ``min_score`` to
    1. Each item is searched by the rarest ``rare_share`` of its seeds, and by at least
    ``least_seeds``, so an item that much of the corpus copies still has all of its rarest
    ones. Case and punctuation do not count. Null and empty texts hold nothing, and items of
    fewer than three words are not searched for.
    """
    items = written(_item_words(items, item_col, item_text_col), "items")
    owned = items.select("item_id", F.explode(F.array_distinct("seeds")).alias("seed"))
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    counts = written(_seed_counts(docs, text_col, _seed_filter(owned)), "seed-counts")
    ranked = owned.join(small(counts), "seed", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    order = Window.partitionBy("item_id").orderBy("n", "seed")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).withColumn("all", F.count("*").over(Window.partitionBy("item_id")))
    rare = written(ranked.filter(F.col("rank") <= F.greatest(F.lit(least_seeds), F.col("all") * rare_share)).select("item_id", "seed"), "seeds")

    found = written(_stretches(docs, id_col, text_col, _seed_filter(rare), reach), "stretches")
    stretches = found.dropDuplicates(["digest"])
    pairs = stretches.select("digest", F.explode("seeds").alias("seed")).join(small(rare), "seed").select("digest", "item_id").distinct()
    texts = pairs.join(found.select("digest", "words").dropDuplicates(["digest"]), "digest")
    texts = texts.join(small(items.select("item_id", F.col("words").alias("item"))), "item_id")
    kind = dict(items.dtypes)["item_id"]
    scores = texts.mapInArrow(_aligned, f"digest binary, item_id {kind}, score double").filter(F.col("score") >= min_score)
    hits = found.select("doc_id", "digest").join(small(written(scores, "alignments")), "digest")
    return hits.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents listed in ``found``; rows with a null id stay."""
    drop = written(found.select(F.col("doc_id").alias(id_col)).distinct(), "contaminated")
    return docs.join(small(drop), id_col, "left_anti")
