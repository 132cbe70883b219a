"""Ready-made jobs over corpus tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.contamination import contaminated
from voxelframe.llm.exact import exact_duplicates
from voxelframe.llm.likelihood import fit_language_model, score_texts
from voxelframe.llm.lines import drop_repeated_lines
from voxelframe.llm.mixing import mix
from voxelframe.llm.personal import KINDS, find_personal_data, fit_crf
from voxelframe.llm.quality import fit_quality, score_quality
from voxelframe.llm.secrets import BASE_RULES, find_secrets
from voxelframe.llm.simhash import near_duplicates
from voxelframe.session import read_table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of every text stays, and how many rows hold it."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones; the rest
    is marked as held out, to measure the model on."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a training order that lifts small sources."""
    return mix(read_table(spark, tables_dir, "documents").select("doc_id", "source"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, freed of lines that an earlier document or line already holds."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its score."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all
    spans, those of the model included."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), fit_crf())
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"), joined_spans("spans").alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the basic kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans("spans").alias("spans"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a language model and by token counts, both learnt
    from four fifths of the documents; the rest is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    fitted = fit_language_model(docs.filter(~held_out))
    columns = ["n_tokens", "n_known", F.lit(fitted.vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score"]
    return score_texts(docs, fitted).select("doc_id", held_out.alias("held_out"), *columns)


def joined_spans(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
