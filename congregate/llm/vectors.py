"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves and each half is quantised by its own centroids; a pair of centroids
is a cell.  A query visits cells by the sum of its halves' distances to them, taken from a heap, until
the visited cells hold enough of the vectors, and the entries there are ranked by their true distance.
How much is enough is measured on the training sample, so scattered vectors get a wider search.

Of equal vectors only those with the smallest ids can be among the nearest, one more than asked for
as the query may be one of them; the rest stay out of the index, so a vector that repeats a million
times costs what a few do.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from congregate.llm.stored import written

#: Vectors the centroids are fitted on, at most, and queries among them that set the search's width.
SAMPLE, PROBES = 20_000, 200
#: Entries per cell aimed at, and centroids per half at most.
CELL_ENTRIES, MOST_CENTROIDS = 8, 512
#: Share of true neighbours that the width must reach on the sample.
RECALL = 0.97
#: Entries and queries that meet in one task, at most about.
TASK_ENTRIES, TASK_QUERIES = 8192, 2048


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row of ``x`` to each of ``y``."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T, 0)


def centroids(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centroids of ``x`` by k-means; as many as asked for unless there are fewer rows."""
    found = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = distances(x, found).argmin(1)
        sums, sizes = np.zeros_like(found), np.bincount(nearest, minlength=len(found))
        np.add.at(sums, nearest, x)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, entries per cell, and the share of entries that a query visits."""

    first: np.ndarray
    second: np.ndarray
    entries: np.ndarray
    share: float

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return distances(x[:, :half], self.first).argmin(1), distances(x[:, half:], self.second).argmin(1)

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """All cells, nearest first by the summed distance of the query's halves to their centroids."""
        half = self.first.shape[1]
        a, b = distances(query[None, :half], self.first)[0], distances(query[None, half:], self.second)[0]
        by_a, by_b = a.argsort().tolist(), b.argsort().tolist()
        a, b = a[by_a].tolist(), b[by_b].tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield by_a[i], by_b[j]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def visited(self, query: np.ndarray) -> np.ndarray:
        """Flags of the cells that a query visits: nearest first, until they hold ``share`` of the entries."""
        flags, enough, held = np.zeros(self.entries.shape, bool), self.share * self.entries.sum(), 0
        for cell in self.walk(query):
            flags[cell] = True
            held += self.entries[cell]
            if held >= enough:
                break
        return flags


def fit(sample: np.ndarray, total: int, neighbours: int, seed: int = 11) -> MultiIndex:
    """Fit centroids on ``sample`` and measure on it how widely to search an index of ``total`` vectors."""
    rng = np.random.default_rng(seed)
    count = int(min(MOST_CENTROIDS, max(1, round((total / CELL_ENTRIES) ** 0.5))))
    half = sample.shape[1] // 2
    index = MultiIndex(centroids(sample[:, :half], count, rng), centroids(sample[:, half:], count, rng), np.zeros(0), 1.0)
    first, second = index.cells(sample)
    held = np.zeros((len(index.first), len(index.second)), np.int64)
    np.add.at(held, (first, second), 1)
    shares = []
    for q in rng.choice(len(sample), min(PROBES, len(sample)), replace=False) if len(sample) > 1 else []:
        apart = distances(sample[q : q + 1], sample)[0]
        apart[q] = np.inf
        near = apart.argsort()[: min(neighbours, len(sample) - 1)]
        wanted, passed = Counter(zip(first[near].tolist(), second[near].tolist(), strict=True)), 0
        for cell in index.walk(sample[q]):
            passed += held[cell]
            shares += [passed / len(sample)] * wanted.pop(cell, 0)
            if not wanted:
                break
    return replace(index, entries=held, share=float(np.quantile(shares, RECALL)) if shares else 1.0)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components of the usual length."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("vector")).where(fine & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each query, without the query itself.

    Both tables have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score, the
    Euclidean distance in double precision; ties go to the smaller vec_id.  Vectors that are null,
    zero, hold null or non-finite components, or differ in length from most take no part.
    """
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = usable(vectors).withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).drop("copy")
    entries = written(entries.withColumn("key", F.xxhash64("vec_id", "vector")), "index-vectors")
    total = entries.count()
    if not total:
        return entries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    sample = entries.select("vector").orderBy("key").limit(SAMPLE).toArrow()
    index = fit(as_matrix(sample["vector"]), total, neighbours)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = [pa.array(c, pa.int32()) for c in index.cells(as_matrix(batch.column("vector")))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *cells], [*batch.schema.names, "first", "second"])

    placed = entries.mapInArrow(place, "vec_id long, vector array<double>, key long, first int, second int")
    placed = written(placed, "placed-vectors")
    counts, held = placed.groupBy("first", "second").count().toPandas(), np.zeros_like(index.entries)
    held[counts["first"], counts["second"]] = counts["count"]
    index = replace(index, entries=held)
    wanted = usable(queries).select(F.col("vec_id").alias("query_id"), "vector")
    query_blocks = wanted.count() // TASK_QUERIES + 1
    entry_blocks = F.lit((held.sum(1) // TASK_ENTRIES + 1).tolist())[F.col("first")]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, query in enumerate(as_matrix(batch.column("vector")) if batch.num_rows else []):
                visited = index.visited(query)
                rows = np.flatnonzero(visited.any(1))
                own = batch.take(pa.array(np.full(len(rows), at)))
                seconds = pa.array([np.flatnonzero(visited[r]).astype(np.int32) for r in rows], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(rows, pa.int32()), seconds], [*own.schema.names, "first", "seconds"])

    # Entries of one centroid of the first half and the queries that visit it meet in blocks of bounded size.
    probes = wanted.mapInArrow(route, "query_id long, vector array<double>, first int, seconds array<int>").withColumns({
        "entry_block": F.explode(F.sequence(F.lit(0).cast("long"), entry_blocks - 1)),
        "query_block": F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)),
    })
    stock = placed.withColumns({
        "entry_block": F.pmod("key", entry_blocks),
        "query_block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))),
    })

    def rank(asked: pa.Table, stocked: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and stocked.num_rows:
            x, y = as_matrix(asked["vector"]), as_matrix(stocked["vector"])
            second, ids, apart = stocked["second"].to_numpy(), stocked["vec_id"].to_numpy(), distances(x, y)
            for i, (query, seconds) in enumerate(zip(asked["query_id"].to_pylist(), asked["seconds"].to_pylist(), strict=True)):
                open_cells = np.zeros(len(index.second), bool)
                open_cells[seconds] = True
                near = np.flatnonzero(open_cells[second] & (ids != query))
                if len(near) > neighbours:
                    least = np.partition(apart[i, near], neighbours - 1)[neighbours - 1]
                    near = near[apart[i, near] <= least + 1e-9 * (1 + least)]
                exact = np.sqrt(((x[i] - y[near]) ** 2).sum(1))
                found += zip([query] * len(near), ids[near].tolist(), exact.tolist(), strict=True)
        columns = list(zip(*found, strict=True)) or [()] * 3
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())
        })

    by = ["first", "entry_block", "query_block"]
    found = probes.groupBy(*by).cogroup(stock.groupBy(*by)).applyInArrow(rank, "query_id long, vec_id long, score double")
    place_of = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place_of).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
