"""The volume model: a set of N-D numeric arrays as one sparse voxel table.

``Volumes`` pairs a voxel DataFrame ``(dataset_id, c array<bigint>, v double,
iv bigint)`` with a descriptor DataFrame (one row per dataset: ``data_type``,
``dims``, ``block_size``, ``compression``, ``resolution``, ``rank``, ...).  An absent
coordinate means 0, so voxel rows normally hold only non-zero values.  ``v`` is the
value as a double; ``iv`` is the exact integer for integer types (the bit pattern for
``uint64``) and null for float types.

Dimensions always come from the descriptor, never from the data: trailing zeros have
no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.functions.dtypes import exact_value, is_float, is_int
from voxelframe.session import read_table
from voxelframe.sources.blocks import block_voxels
from voxelframe.sources.catalog import descriptors
from voxelframe.sources.voxels import table_voxels


@dataclass(frozen=True)
class Volumes:
    """``tables`` are the ``datasets``, ``blocks`` and ``voxels`` that an unchanged scan
    reads; selections narrow these, so that what they leave out is never decoded."""

    voxels: DataFrame
    desc: DataFrame
    tables: tuple[DataFrame, DataFrame, DataFrame] | None = None

    def where(self, cond: Column) -> "Volumes":
        """Keep the datasets whose descriptor satisfies ``cond``."""
        desc = self.desc.filter(cond)
        if self.tables:
            return scan(desc, *self.tables[1:])
        ids = desc.select("dataset_id")
        return Volumes(self.voxels.join(ids, "dataset_id", "left_semi"), desc)

    def near_box(self, lo: Sequence[int], hi: Sequence[int]) -> "Volumes":
        """Leave out blocks that do not meet the inclusive box ``lo..hi``; voxels outside
        the box may stay."""
        if not self.tables:
            return self
        datasets, blocks, voxels = self.tables
        size = datasets.select("dataset_id", F.col("block_size").alias("_size"))
        first = [F.get("grid", F.lit(i)) * F.get("_size", F.lit(i)) for i in range(len(lo))]
        meets = [(at <= int(b)) & (at + F.get("_size", F.lit(i)) > int(a)) for i, (at, a, b) in enumerate(zip(first, lo, hi))]
        return scan(datasets, blocks.join(size, "dataset_id").filter(reduce(Column.__and__, meets)).drop("_size"), voxels)

    def with_desc(self) -> DataFrame:
        """Voxel rows joined with their descriptor columns."""
        return self.voxels.join(self.desc, "dataset_id")

    def xyz(self) -> DataFrame:
        """Rank-3 voxel rows as (dataset_id, x, y, z, v, iv)."""
        c = F.col("c")
        return self.voxels.select("dataset_id", F.get(c, 0).alias("x"), F.get(c, 1).alias("y"), F.get(c, 2).alias("z"), "v", "iv")


def scan(datasets: DataFrame, blocks: DataFrame, voxels: DataFrame) -> Volumes:
    """Decode every dataset: non-zero voxels of its current blocks or its valid rows."""
    vox = block_voxels(datasets, blocks).unionByName(table_voxels(datasets, voxels))
    desc = descriptors(datasets)
    return Volumes(vox, desc, (desc, blocks, voxels))


def load(spark: SparkSession, tables_dir: str) -> Volumes:
    """Scan the ``datasets``, ``blocks`` and ``voxels`` tables under ``tables_dir``."""
    return scan(
        read_table(spark, tables_dir, "datasets"),
        read_table(spark, tables_dir, "blocks"),
        read_table(spark, tables_dir, "voxels"),
    )


def exact_columns(df: DataFrame, dtype: Column) -> list[Column]:
    """``iv decimal(20,0)`` for integer types and ``fv double`` for float types."""
    return [
        F.when(is_int(dtype), exact_value(F.col("iv"), dtype)).cast("decimal(20,0)").alias("iv"),
        F.when(is_float(dtype), F.col("v")).alias("fv"),
    ]


def voxel_table(vols: Volumes) -> DataFrame:
    """The scan as (dataset_id, c, iv, fv)."""
    df = vols.voxels.join(vols.desc.select("dataset_id", "data_type"), "dataset_id")
    return df.select("dataset_id", "c", *exact_columns(df, F.col("data_type")))
