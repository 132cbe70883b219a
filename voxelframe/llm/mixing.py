"""Interleave sources so that every stretch of the result holds its target weights.

Proportionate-fair (Pfair) scheduling: each block of a source is released, and due, at
the times its exact target weight gives it, and every slot goes to the released block that
is due first. At any point each source is less than one block away from its share, also
after others have run out. Sources of equal size and weight take turns as one class, which
keeps that bound, so the driver plans for the distinct sizes, however many sources there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.session import shared_uri, small, written

#: Slots that the driver plans, and holds, at once.
PLANNED = 1_000_000
#: Rows that one task numbers in one piece.
RUN_ROWS = 50_000
#: Times this close to a whole slot are that slot, whatever their rounding.
NEAR = 1e-6


def _windows(blocks: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(released, due, class) of every block, in order of release.

    Class i has done ``min(blocks[i], v * weights[i])`` at the time v of a clock that runs
    faster when classes have run out; slots count what all have done together.
    """
    ends = blocks / weights
    order = np.argsort(ends)
    clock = np.append(0, ends[order])
    done = np.append(0, np.cumsum(blocks[order]))
    active = np.append(np.cumsum(weights[order][::-1])[::-1], 0)

    def slot(v: np.ndarray) -> np.ndarray:
        past = np.searchsorted(clock[1:], v, "right")
        return done[past] + v * active[past]

    first = np.zeros(len(blocks), dtype=np.int64)
    for until in range(PLANNED, int(done[-1]) + PLANNED, PLANNED):
        end = np.interp(until, slot(clock), clock) if until < done[-1] else np.inf
        after = np.maximum(first, np.minimum(blocks, np.ceil(end * weights))).astype(np.int64)
        own = np.repeat(np.arange(len(blocks)), after - first)
        block = np.arange(len(own)) - np.repeat(np.cumsum(after - first) - after, after - first)
        released = np.floor(slot(block / weights[own]) + NEAR).astype(np.int64)
        due = np.ceil(slot((block + 1) / weights[own]) - NEAR).astype(np.int64)
        by = np.argsort(released, kind="stable")
        yield from zip(released[by].tolist(), due[by].tolist(), own[by].tolist())
        first = after


def pfair(blocks: list[int], weights: list[float]) -> Iterator[list[int]]:
    """The class that each slot goes to, in lists of up to ``PLANNED`` slots."""
    ready: list[tuple[int, int]] = []
    now, slots = 0, []
    for released, due, i in _windows(np.array(blocks, dtype=np.int64), np.array(weights, dtype=float)):
        while ready and now < released:
            slots.append(heappop(ready)[1])
            now += 1
            if len(slots) == PLANNED:
                yield slots
                slots = []
        heappush(ready, (due, i))
    yield slots + [i for _, i in sorted(ready)]


def _places(spark, blocks: list[int], weights: list[float]) -> DataFrame:
    """(_class, _turn, mix_slot): the slot of every block of each class."""
    path, start, turns = shared_uri(spark, "mix-places"), 0, np.zeros(len(blocks), dtype=np.int64)
    for slots in pfair(blocks, weights):
        own = np.array(slots, dtype=np.int64)
        by, sizes = np.argsort(own, kind="stable"), np.bincount(own, minlength=len(blocks))
        turn = np.arange(len(own)) + np.repeat(turns - np.cumsum(sizes) + sizes, sizes)
        table = pa.table({"_class": own[by], "_turn": turn, "mix_slot": start + by})
        spark.createDataFrame(table).write.mode("append").parquet(path)
        start, turns = start + len(own), turns + sizes
    return spark.read.schema("_class long, _turn long, mix_slot long").parquet(path)


def _numbered(rows: DataFrame, group: str, by: str, largest: int, name: str) -> DataFrame:
    """``rows`` with their number in their ``group``, from 0, in an order drawn from ``by``.

    Each group, of up to ``largest`` rows, is numbered in runs that one task can hold; then
    what lies before the run is added."""
    run = F.pmod(F.xxhash64(by), F.lit(max(1, -(-largest // RUN_ROWS))))
    rows = rows.withColumn("_run", run).withColumn("_order", F.xxhash64(F.col(by), F.lit(1)))
    sizes = rows.groupBy(F.col(group).alias("_g"), F.col("_run").alias("_r")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_g").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written(sizes.select("_g", "_r", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")), "mix-runs")
    within = Window.partitionBy(group, "_run").orderBy("_order", by)
    ranked = rows.withColumn(name, F.row_number().over(within) - 1)
    ranked = ranked.join(small(sizes), F.col(group).eqNullSafe(F.col("_g")) & (F.col("_run") == F.col("_r")))
    return ranked.withColumn(name, F.col(name) + F.col("_before")).drop("_g", "_r", "_before", "_run", "_order")


def mix(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, id_col: str = "doc_id",
    source_col: str = "source", block_rows: int = 16, power: float = 0.5,
) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_row``; ordered by both, the sources are
    interleaved in blocks of ``block_rows`` rows at their target weights.

    ``weights`` names the target weight of sources; those it leaves out, or all without
    it, weigh their number of rows to the given ``power``, scaled to the whole corpus (0.5
    lifts small sources). No row is dropped or repeated: when a source runs out, the others
    go on at their weights. Rows of a source come in an order drawn from their ids. A null
    source is a source of its own. Columns named ``mix_slot`` or ``mix_row`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_slot", "mix_row")
    sources = written(docs.groupBy(F.col(source_col).alias("_s")).agg(F.count("*").alias("_n")), "mix-sources")
    lifted = F.pow("_n", F.lit(float(power)))
    total = sources.agg(F.sum(lifted)).first()[0] or 1.0
    named = [(s, float(w)) for s, w in (weights or {}).items()]
    named = spark.createDataFrame(named, f"_k {docs.schema[source_col].dataType.simpleString()}, _named double")
    sources = sources.join(F.broadcast(named), F.col("_s").eqNullSafe(F.col("_k")), "left")
    sources = sources.select("_s", "_n", F.coalesce("_named", lifted / total).alias("_w"))
    classes = sorted(tuple(r) for r in sources.groupBy("_n", "_w").count().collect())
    if not all(w > 0 for _, w, _ in classes):
        raise ValueError("target weights must be above zero")
    places = _places(spark, [-(-n // block_rows) * m for n, _, m in classes], [w * m for _, w, m in classes])

    known = spark.createDataFrame([(i, *c) for i, c in enumerate(classes)], "_class long, _n long, _w double, _members long")
    sources = sources.join(F.broadcast(known), ["_n", "_w"]).select("_s", "_class", "_members")
    sources = written(_numbered(sources, "_class", "_s", max((m for *_, m in classes), default=1), "_member"), "mix-members")
    ranked = _numbered(docs, source_col, id_col, max((n for n, *_ in classes), default=1), "_rank")
    ranked = ranked.join(small(sources), F.col(source_col).eqNullSafe(F.col("_s")))
    turn = F.floor(F.col("_rank") / block_rows) * F.col("_members") + F.col("_member")
    placed = ranked.withColumn("_turn", turn).join(small(places), ["_class", "_turn"])
    return placed.withColumn("mix_row", (F.col("_rank") % block_rows).cast("int")).select(*docs.columns, "mix_slot", "mix_row")
