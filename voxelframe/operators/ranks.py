"""Exact values at given ranks of very long columns, without sorting them.

Each round counts the values in equal steps between the bounds known so far and keeps the step
that holds the wanted rank, until its least and greatest value agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.session import written

STEPS = 4096


def values_at_percents(values: DataFrame, percents: list[int], value: str = "v") -> DataFrame:
    """(dataset_id, percent, value, n): for each dataset the value at rank ceil(percent * n / 100)
    of its n finite values in ascending order, counted from 1."""
    v = F.col(value).cast("double")
    finite = written(values.select("dataset_id", v.alias("v")).filter(~F.isnan("v") & (F.abs("v") < float("inf"))), "values")
    n = F.col("n")
    bounds = finite.groupBy("dataset_id").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    bounds = bounds.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    bounds = written(bounds.select("dataset_id", "percent", "n", F.ceil(F.col("percent") * n / 100).alias("rank"), "lo", "hi"), "bounds")
    key = ["dataset_id", "percent", "n"]
    while not bounds.filter("lo < hi").isEmpty():
        inside = finite.join(bounds.filter("lo < hi"), "dataset_id").filter("v >= lo and v <= hi")
        # Halves keep the distance of the bounds finite where they lie very far apart.
        half = F.when(F.col("hi") - F.col("lo") == float("inf"), 0.5).otherwise(1.0)
        share = (F.col("v") * half - F.col("lo") * half) / (F.col("hi") * half - F.col("lo") * half)
        step = F.least(F.floor(share * STEPS), F.lit(STEPS - 1))
        steps = inside.groupBy(*key, "rank", step.alias("step")).agg(F.count("*").alias("held"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        upto = F.sum("held").over(Window.partitionBy(*key).orderBy("step"))
        steps = steps.withColumn("upto", upto).filter((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("held") < F.col("rank")))
        steps = steps.select(*key, (F.col("rank") - F.col("upto") + F.col("held")).alias("rank"), "lo", "hi")
        bounds = written(bounds.filter("lo = hi").unionByName(steps), "bounds")
    return bounds.select("dataset_id", "percent", F.col("lo").alias("value"), "n")
