"""Sharding: cut an ordered corpus into contiguous shards whose largest is as small as possible.

Documents with equal texts form one group that stays together.  Groups are ordered by their
smallest document id; a shard is a run of consecutive groups.  The smallest capacity that lets
``shards`` shards hold everything is found by binary search, each candidate checked by filling
shards greedily.  Only group boundaries near the cuts matter, so the search starts from a coarse
outline of the running total and has Spark look up detail in just those gaps that it touches.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from congregate.llm.stored import in_order, part_offsets

#: Bytes counted for each document besides its text.
ROW_OVERHEAD = 16
#: Boundaries fetched per refinement, at most (bounds the driver's memory, not the result).
DETAIL = 1 << 16


class Outline:
    """What is known of the sorted boundaries: some positions, and the gaps that may hide more."""

    def __init__(self, total: int):
        self.known = np.array([0, total], dtype=np.int64)
        self.hides = np.array([True])
        self.touched: set[int] = set()

    def floor(self, x: int) -> int:
        """Largest known boundary up to ``x``."""
        i = int(np.searchsorted(self.known, x, "right")) - 1
        if i < len(self.hides) and self.hides[i] and self.known[i] < x:
            self.touched.add(i)
        return int(self.known[i])

    def ceil(self, x: int) -> int:
        """Smallest known boundary from ``x`` on."""
        i = int(np.searchsorted(self.known, x, "left"))
        if i > 0 and self.hides[i - 1] and self.known[i] > x:
            self.touched.add(i - 1)
        return int(self.known[i])

    def refine(self, gaps: list[int], found: list[tuple[int, int, int]]) -> None:
        """Put in what was found inside ``gaps``: (first, last, count) of each slice's boundaries."""
        hides = dict(zip(self.known[:-1].tolist(), self.hides.tolist(), strict=True))
        for i in gaps:
            hides[int(self.known[i])] = False
        for first, last, count in found:
            hides[first] = count > 2
            hides.setdefault(last, False)
        hides.pop(int(self.known[-1]), None)
        starts = sorted(hides)
        self.known = np.array([*starts, int(self.known[-1])], dtype=np.int64)
        self.hides = np.array([hides[x] for x in starts])


def fits(outline: Outline, capacity: int, shards: int) -> bool:
    """Whether shards filled greedily up to ``capacity`` hold everything."""
    total, at = int(outline.known[-1]), 0
    for _ in range(shards):
        if at + capacity >= total:
            return True
        reached = outline.floor(at + capacity)
        if reached == at:
            return False
        at = reached
    return False


def level_cuts(outline: Outline, capacity: int, shards: int) -> list[int]:
    """Ends of all shards but the last: as near to equal parts as ``capacity`` allows."""
    total = int(outline.known[-1])
    least = [total]
    for _ in range(shards - 1):
        least.append(outline.ceil(max(0, least[-1] - capacity)))
    least = least[::-1]
    cuts, at = [], 0
    for k in range(1, shards):
        at = max(least[k - 1], outline.floor(min(total, at + capacity, round(k * total / shards))), at)
        cuts.append(at)
    return cuts


def smallest_capacity(ends: DataFrame, total: int, shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity over groups ending at ``ends.end``, and the cuts."""
    outline = Outline(total)
    while True:
        low, high = -(-total // shards), total
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if fits(outline, middle, shards) else (middle + 1, high)
        outline.touched.clear()
        if low > 1:
            fits(outline, low - 1, shards)
        fits(outline, low, shards)
        cuts = level_cuts(outline, low, shards)
        if not outline.touched:
            return low, cuts
        gaps = sorted(outline.touched)
        spans = [(int(outline.known[i]), int(outline.known[i + 1])) for i in gaps]
        step = max(1, sum(b - a for a, b in spans) // DETAIL)
        inside = reduce(lambda x, y: x | y, [(F.col("end") > a) & (F.col("end") < b) for a, b in spans])
        gap = F.size(F.filter(F.lit([a for a, _ in spans]), lambda a: a < F.col("end")))
        slices = ends.where(inside).groupBy(gap.alias("gap"), F.floor(F.col("end") / step).alias("slice"))
        found = slices.agg(F.min("end").alias("first"), F.max("end").alias("last"), F.count("*").alias("n")).collect()
        outline.refine(gaps, [(r.first, r.last, r.n) for r in found])


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard, and place within it, of every document.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard (from 0) and slot
    (from 0 without gaps, by doc_id).  A null text counts as an empty one; rows with a null or
    repeated doc_id are placed like any other.  Shards can stay empty when there are fewer groups
    of equal texts than shards, and one can't be smaller than the largest such group.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    same = ["text_key", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.sum("size").alias("group_size"))
    groups = in_order(groups, ["first_id", *same], "shard-groups")
    before = part_offsets(groups, F.col("group_size"))
    running = F.sum("group_size").over(
        Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ends = groups.withColumn("end", running).join(F.broadcast(before), "part").withColumn("end", F.col("end") + F.col("before"))
    ends = ends.select(*same, "end").checkpoint()
    total = ends.agg(F.max("end")).first()[0]
    cuts = smallest_capacity(ends, total, shards)[1] if total else []
    shard = F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("end"))) if cuts else F.lit(0)
    placed = rows.join(ends.select(*same, shard.alias("shard")), same)
    placed = in_order(placed.drop("text_key"), ["shard", "doc_id", "text_crc32"], "sharded")
    placed = placed.join(F.broadcast(part_offsets(placed, F.lit(1))), "part").withColumn("row", F.col("seq") + F.col("before"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
