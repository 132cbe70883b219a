"""The dataset catalogue: one descriptor row per dataset.

The catalogue columns (``dims``, ``block_size``, ``data_type``, ``compression``) are
what every job uses; the raw ``attributes`` JSON is parsed only to check that the
two agree and to recover the resolution and its unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DESCRIPTOR_COLUMNS = [
    "dataset_id", "container", "path", "storage", "data_type", "dims", "block_size",
    "compression", "resolution",
]


def normalized_path(path: Column) -> Column:
    """Path without trailing '/' characters; a lone '/' stays."""
    stripped = F.regexp_replace(path, "/+$", "")
    return F.when((stripped == "") & path.startswith("/"), F.lit("/")).otherwise(stripped)


def grid_size(dims: Column, block_size: Column) -> Column:
    """Blocks per axis: ceil(dims / block_size)."""
    return F.transform(
        F.arrays_zip(dims.alias("n"), block_size.alias("b")),
        lambda s: F.floor((s["n"] + s["b"] - 1) / s["b"]).cast("long"),
    )


def product(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def descriptors(datasets: DataFrame) -> DataFrame:
    """Typed descriptors straight from the catalogue columns, plus rank and grid size."""
    return datasets.select(
        *[F.col(c) for c in DESCRIPTOR_COLUMNS],
        F.size("dims").alias("rank"),
        grid_size(F.col("dims"), F.col("block_size")).alias("grid_dims"),
    )


def stored_resolution(attributes: Column) -> tuple[Column, Column]:
    """Resolution and unit from attributes JSON: ``pixelResolution`` may be an array or an
    object with ``dimensions`` and ``unit``."""
    raw = F.get_json_object(attributes, "$.pixelResolution")
    is_array = F.ltrim(raw).startswith("[")
    within = F.get_json_object(attributes, "$.pixelResolution.dimensions")
    unit = F.when(~is_array, F.get_json_object(attributes, "$.pixelResolution.unit"))
    return F.from_json(F.when(is_array, raw).otherwise(within), "array<double>"), unit


def parse_attributes(datasets: DataFrame) -> DataFrame:
    """Parse each row's attributes JSON into a typed descriptor and check it against the
    catalogue columns."""
    a = F.col("attributes")
    resolution, unit = stored_resolution(a)
    parsed = datasets.select(
        "dataset_id",
        F.from_json(F.get_json_object(a, "$.dimensions"), "array<bigint>").alias("p_dims"),
        F.from_json(F.get_json_object(a, "$.blockSize"), "array<int>").alias("p_block"),
        F.get_json_object(a, "$.dataType").alias("p_type"),
        F.get_json_object(a, "$.compression.type").alias("p_codec"),
        resolution.alias("resolution"),
        unit.alias("unit"),
        normalized_path(F.col("path")).alias("path_norm"),
        F.col("dims"), F.col("block_size"), F.col("data_type"), F.col("compression"),
    )
    consistent = (
        (F.col("p_dims") == F.col("dims"))
        & (F.col("p_block") == F.col("block_size"))
        & (F.col("p_type") == F.col("data_type"))
        & (F.col("p_codec") == F.col("compression"))
        & (F.size("p_dims") == F.size("p_block"))
    )
    return parsed.select(
        "dataset_id",
        F.col("p_dims").alias("dims"),
        F.col("p_block").alias("block_size"),
        F.col("p_type").alias("data_type"),
        F.col("p_codec").alias("compression"),
        "resolution",
        "unit",
        "path_norm",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )
