"""Jobs over the catalogue, the block write log and the voxel table.

Each job takes a SparkSession and the folder holding the tables
(``datasets``, ``blocks``, ``voxels``, ``slices`` as Parquet) and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.session import read_table, work_dir
from voxelframe.sources.blocks import current_blocks, latest_blocks, quarantine_blocks
from voxelframe.sources.catalog import descriptors, normalized_path, parse_attributes, product
from voxelframe.sources.voxels import quarantine_voxels
from voxelframe.volume import load, voxel_table


def volume_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset decoded into one sparse voxel table (dataset_id, c, iv, fv): the
    non-zero voxels of its current blocks or of its valid voxel rows."""
    return voxel_table(load(spark, tables_dir))


def dataset_descriptor_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed descriptors parsed from each dataset's attributes JSON, flagged when they
    disagree with the catalogue columns."""
    return parse_attributes(read_table(spark, tables_dir, "datasets"))


def block_store_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-block table merged from the block write log."""
    return latest_blocks(read_table(spark, tables_dir, "datasets"), read_table(spark, tables_dir, "blocks"))


def block_store_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block writes that can never be current, with the reason; written to a
    quarantine table for inspection."""
    q = quarantine_blocks(read_table(spark, tables_dir, "datasets"), read_table(spark, tables_dir, "blocks"))
    path = os.path.join(work_dir(spark, "block-quarantine"), "quarantine.parquet")
    q.write.parquet(path)
    return spark.read.parquet(path)


def voxel_table_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid sparse voxel rows with the reason; written to a quarantine table."""
    q = quarantine_voxels(read_table(spark, tables_dir, "datasets"), read_table(spark, tables_dir, "voxels"))
    path = os.path.join(work_dir(spark, "voxel-quarantine"), "quarantine.parquet")
    q.write.parquet(path)
    return spark.read.parquet(path)


def compact_blocks(datasets: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per live block: the current write, unless all its values are 0."""
    cur = current_blocks(datasets, blocks).filter(F.col("nonzero") > 0)
    return cur.select("dataset_id", "grid", "written_at", "data")


def block_store_compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the block write log into one row per live block and publish it as
    ``blocks.parquet`` in ``out_dir``; rerunning on the compacted table gives the same table.

    ``blocks.parquet`` is a link to the newest version, switched in one step, so readers see
    either the old table or the new one. Older versions stay for those still reading them."""
    compacted = compact_blocks(read_table(spark, tables_dir, "datasets"), read_table(spark, tables_dir, "blocks"))
    out_dir = out_dir or work_dir(spark, "compacted")
    version = f"blocks-{uuid.uuid4().hex[:12]}.parquet"
    compacted.write.parquet(os.path.join(out_dir, version))
    link = os.path.join(out_dir, f"_{version}.link")
    os.symlink(version, link)
    os.replace(link, os.path.join(out_dir, "blocks.parquet"))
    return spark.read.parquet(os.path.join(out_dir, version))


def dataset_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: grid size, stored and non-empty current blocks, stored bytes and
    non-zero voxels."""
    datasets = read_table(spark, tables_dir, "datasets")
    blocks = read_table(spark, tables_dir, "blocks")
    desc = descriptors(datasets)
    latest = latest_blocks(datasets, blocks).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("stored_blocks"),
        F.count(F.when(~F.col("all_zero"), 1)).alias("nonzero_blocks"),
        F.sum("n_bytes").alias("stored_bytes"),
    )
    vox = load(spark, tables_dir).voxels.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("nonzero_voxels"))
    out = desc.join(latest, "dataset_id", "left").join(vox, "dataset_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "dataset_id",
        normalized_path(F.col("path")).alias("path_norm"),
        product(F.col("grid_dims")).alias("grid_blocks"),
        F.coalesce("stored_blocks", zero).alias("stored_blocks"),
        F.coalesce("nonzero_blocks", zero).alias("nonzero_blocks"),
        F.coalesce("stored_bytes", zero).alias("stored_bytes"),
        F.coalesce("nonzero_voxels", zero).alias("nonzero_voxels"),
    )


# Invalid voxel rows with the first failing check, as SQL over the ``datasets`` and
# ``voxels`` tables (DuckDB dialect; arrays are 1-based).
VOXEL_QUARANTINE_SQL = """
WITH d AS (
  SELECT dataset_id, dims, data_type,
         CASE data_type WHEN 'uint8' THEN 0 WHEN 'int8' THEN -128 WHEN 'uint16' THEN 0
              WHEN 'int16' THEN -32768 WHEN 'uint32' THEN 0 WHEN 'int32' THEN -2147483648
              WHEN 'uint64' THEN 0 WHEN 'int64' THEN -9223372036854775808 END::DOUBLE AS lo,
         CASE data_type WHEN 'uint8' THEN 255 WHEN 'int8' THEN 127 WHEN 'uint16' THEN 65535
              WHEN 'int16' THEN 32767 WHEN 'uint32' THEN 4294967295 WHEN 'int32' THEN 2147483647
              WHEN 'uint64' THEN 18446744073709551615 WHEN 'int64' THEN 9223372036854775807 END::DOUBLE AS hi
  FROM datasets WHERE storage = 'table'
),
checked AS (
  SELECT v.dataset_id, v.x, v.y, v.z, v.v,
         CASE
           WHEN d.dataset_id IS NULL THEN 'unknown_dataset'
           WHEN len(d.dims) <> 3 OR v.x < 0 OR v.x >= d.dims[1] OR v.y < 0 OR v.y >= d.dims[2]
                OR v.z < 0 OR v.z >= d.dims[3] THEN 'out_of_bounds'
           WHEN d.data_type NOT IN ('float32', 'float64')
                AND (isnan(v.v) OR v.v <> floor(v.v) OR v.v < d.lo OR v.v > d.hi) THEN 'out_of_range'
         END AS reason
  FROM voxels v LEFT JOIN d ON v.dataset_id = d.dataset_id
)
SELECT dataset_id, x, y, z, v, reason, count(*) AS n_rows
FROM checked WHERE reason IS NOT NULL
GROUP BY dataset_id, x, y, z, v, reason
"""

# Typed descriptors parsed from the attributes JSON and checked against the catalogue
# columns, as SQL over the ``datasets`` table (DuckDB dialect).
DESCRIPTOR_PARSE_SQL = """
WITH p AS (
  SELECT dataset_id, path, dims AS c_dims, block_size AS c_block, data_type AS c_type, compression AS c_codec,
         json_extract(attributes, '$.dimensions')::BIGINT[] AS dims,
         json_extract(attributes, '$.blockSize')::INTEGER[] AS block_size,
         json_extract_string(attributes, '$.dataType') AS data_type,
         json_extract_string(attributes, '$.compression.type') AS compression,
         json_type(attributes, '$.pixelResolution') AS res_kind,
         attributes
  FROM datasets
)
SELECT dataset_id, dims, block_size, data_type, compression,
       CASE res_kind WHEN 'ARRAY' THEN json_extract(attributes, '$.pixelResolution')::DOUBLE[]
                     WHEN 'OBJECT' THEN json_extract(attributes, '$.pixelResolution.dimensions')::DOUBLE[] END
         AS resolution,
       CASE res_kind WHEN 'OBJECT' THEN json_extract_string(attributes, '$.pixelResolution.unit') END AS unit,
       CASE WHEN regexp_replace(path, '/+$', '') = '' AND starts_with(path, '/') THEN '/'
            ELSE regexp_replace(path, '/+$', '') END AS path_norm,
       coalesce(dims = c_dims AND block_size = c_block AND data_type = c_type AND compression = c_codec
                AND len(dims) = len(block_size), false) AS consistent
FROM p
"""
