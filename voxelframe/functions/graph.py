"""Connected components of edge lists that do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.session import written


def _large_star(edges: DataFrame, by: list[str]) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = edges.select(*by, F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        edges.select(*by, F.col("parent").alias("u"), F.col("child").alias("v"))
    )
    least = both.groupBy(*by, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(least, [*by, "u"]).filter(F.col("v") > F.col("u"))
    return out.select(*by, F.col("v").alias("child"), F.col("m").alias("parent")).distinct()


def _small_star(edges: DataFrame, by: list[str]) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(*by, "child").agg(F.min("parent").alias("m"))
    moved = edges.join(least, [*by, "child"]).filter(F.col("parent") != F.col("m"))
    return (
        least.select(*by, "child", F.col("m").alias("parent"))
        .unionByName(moved.select(*by, F.col("parent").alias("child"), F.col("m").alias("parent")))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame, by: list[str]) -> bool:
    """Whether every node has one parent only, and no parent has a parent itself."""
    ends = edges.select(*by, F.col("child").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(*by, F.col("parent").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    seen = ends.groupBy(*by, "id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.filter((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def component_roots(
    edges: DataFrame, a: str = "a", b: str = "b", by: tuple[str, ...] = (), max_rounds: int = 100
) -> DataFrame:
    """Smallest connected id of every id that occurs in an edge.

    ``edges`` holds undirected links between the ids in columns ``a`` and ``b``,
    separately for each value of the ``by`` columns. Returns ``(*by, id, root)``, one row
    per id. Self links and links with a null end are ignored. Each round is written to
    shared storage, so a lost executor costs at most one round. Raises if the links have
    not settled after ``max_rounds`` (they halve in depth each round).
    """
    keys = list(by)
    links = edges.filter(F.col(a) != F.col(b)).select(
        *keys, F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")
    )
    links = written(links.distinct(), "links")
    for _ in range(max_rounds):
        if _is_forest_of_stars(links, keys):
            break
        links = written(_small_star(_large_star(links, keys), keys), "links")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(*keys, F.col("parent").alias("id"), F.col("parent").alias("root")).distinct()
    return links.select(*keys, F.col("child").alias("id"), F.col("parent").alias("root")).unionByName(roots)
