"""Sparse volumes stored as coordinate rows (``voxels``: dataset_id, x, y, z, v).

An absent coordinate means 0.  A row is valid when its dataset is table-stored, its
coordinates lie inside ``dims`` and its value is representable in the dataset's type.
For a repeated coordinate the largest value counts, NaN losing to any number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.functions.dtypes import fits_exact, iv_from_double
from voxelframe.sources.catalog import descriptors


def _with_checks(datasets: DataFrame, voxels: DataFrame) -> DataFrame:
    desc = descriptors(datasets).filter(F.col("storage") == "table").select(
        "dataset_id", "dims", "data_type", F.lit(True).alias("known")
    )
    v = voxels.join(desc, "dataset_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    in_bounds = (
        (F.size("dims") == 3)
        & (F.col("x") >= 0) & (F.col("x") < F.col("dims")[0])
        & (F.col("y") >= 0) & (F.col("y") < F.col("dims")[1])
        & (F.col("z") >= 0) & (F.col("z") < F.col("dims")[2])
    )
    return v.withColumn("in_bounds", F.col("known") & F.coalesce(in_bounds, F.lit(False))).withColumn(
        "in_range", F.coalesce(fits_exact(F.col("v"), F.col("data_type")), F.lit(False))
    )


def valid_voxels(datasets: DataFrame, voxels: DataFrame) -> DataFrame:
    """Valid rows, one per coordinate (largest value, NaN losing), zeros included.

    Columns: dataset_id, x, y, z, v, data_type."""
    checked = _with_checks(datasets, voxels).filter(F.col("in_bounds") & F.col("in_range"))
    # data_type follows from dataset_id; grouping on it keeps a hash aggregate.
    return checked.groupBy("dataset_id", "x", "y", "z", "data_type").agg(
        F.coalesce(F.max(F.when(~F.isnan("v"), F.col("v"))), F.max("v")).alias("v"),
    ).select("dataset_id", "x", "y", "z", "v", "data_type")


def table_voxels(datasets: DataFrame, voxels: DataFrame) -> DataFrame:
    """Non-zero voxels of every table-stored dataset in voxel form (dataset_id, c, v, iv)."""
    valid = valid_voxels(datasets, voxels).filter(F.col("v") != 0)
    return valid.select(
        "dataset_id",
        F.array("x", "y", "z").alias("c"),
        "v",
        iv_from_double(F.col("v"), F.col("data_type")).alias("iv"),
    )


def quarantine_voxels(datasets: DataFrame, voxels: DataFrame) -> DataFrame:
    """Distinct invalid rows with the first failing check and their number of copies."""
    checked = _with_checks(datasets, voxels)
    reason = (
        F.when(~F.col("known"), "unknown_dataset")
        .when(~F.col("in_bounds"), "out_of_bounds")
        .when(~F.col("in_range"), "out_of_range")
    )
    bad = checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return bad.groupBy("dataset_id", "x", "y", "z", "v", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
