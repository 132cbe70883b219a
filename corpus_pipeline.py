"""From raw documents to an ordered training set, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm.contamination import contaminated, drop_contaminated
from voxelframe.llm.lines import drop_repeated_lines
from voxelframe.llm.mixing import mix
from voxelframe.llm.quality import fit_quality, score_quality
from voxelframe.llm.simhash import keep_one_per_group, near_duplicates
from voxelframe.session import read_table, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, scores 0.3 or more."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    score = "quality"
    while score in docs.columns:
        score += "_"
    return score_quality(docs, model, score_col=score).filter(F.col(score) >= 0.3).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that others, or they themselves, already hold."""
    kept = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most four bits apart."""
    return keep_one_per_group(docs, near_duplicates(docs, shingle_words=4, max_bits=4))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited copies included."""
    return drop_contaminated(docs, contaminated(docs, read_table(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their place in the training order, small sources lifted."""
    return mix(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
