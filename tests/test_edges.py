"""Cases at the edges of types, names, files and table layouts."""

import struct

import pytest
from pyspark.sql import functions as F

from voxelframe.functions.dtypes import fits_exact, iv_from_double


def test_ends_of_64_bit_types(spark):
    rows = [("uint64", 2.0**64, -1), ("int64", 2.0**63, 2**63 - 1), ("uint64", 2.0**63, -(2**63)), ("int64", -(2.0**63), -(2**63)), ("uint8", 255.0, 255)]
    table = spark.createDataFrame(rows, "t string, v double, want long")
    got = table.select(iv_from_double(F.col("v"), F.col("t")).alias("iv"), fits_exact(F.col("v"), F.col("t")).alias("fits"), "want").collect()
    assert all(r["iv"] == r["want"] for r in got)
    assert [r["fits"] for r in got] == [False, False, True, True, True]
