"""Shared pieces of the jobs: dataset selections and output formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.functions.dtypes import exact_value
from voxelframe.volume import Volumes


def intensity_3d() -> Column:
    """Rank-3 datasets whose values are exact as doubles (not uint64 or int64)."""
    return (F.col("rank") == 3) & ~F.col("data_type").isin("uint64", "int64")


def label_3d() -> Column:
    return (F.col("rank") == 3) & F.col("data_type").isin("uint32", "uint64")


def xyz_rows(vols: Volumes, value: str = "v") -> DataFrame:
    """Rank-3 voxels as (dataset_id, x, y, z, <value>)."""
    c = F.col("c")
    return vols.voxels.select("dataset_id", F.get(c, 0).alias("x"), F.get(c, 1).alias("y"), F.get(c, 2).alias("z"), F.col("v").alias(value))


def xyz_exact(vols: Volumes, value: str = "v") -> DataFrame:
    """Rank-3 voxels with the exact integer value as decimal(20,0)."""
    df = vols.voxels.join(vols.desc.select("dataset_id", "data_type"), "dataset_id")
    c = F.col("c")
    return df.select(
        "dataset_id", F.get(c, 0).alias("x"), F.get(c, 1).alias("y"), F.get(c, 2).alias("z"),
        exact_value(F.col("iv"), F.col("data_type")).alias(value),
    )


def with_level(df: DataFrame, level: int) -> DataFrame:
    return df.withColumn("level", F.lit(level).cast("int"))
