"""Sinks: full-replace tables, published views, and versioned keyed tables.

A :class:`VersionedTable` keeps one row per key, in parts by a hash of the key.
A merge writes new files for the parts that its batch touches, under a new
path, and then records a small commit row under ``_commits``: the version, the
cursor, and which version each part was last written by.  Readers follow the
greatest commit.  A crash before the commit leaves the previous version
current, and a step that runs again starts from the same base, so replays are
harmless.  Everything goes through Spark's own readers and writers, so the
folder can live on any storage the cluster shares.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from congregate.operators.joins import unfold_pairs
from congregate.operators.rows import greatest_per_key


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, spread_by: Sequence[str] = ()
) -> str:
    """Replace the table at ``path`` in full (optionally partitioned by columns such as a day).

    Before a partitioned write the rows are range-partitioned on the partition
    columns and then ``spread_by`` (a high-cardinality column): small days share
    a task and a file, while a day holding a large share of the rows is still
    split across several tasks.  Without this every task would write one small
    file per day it happens to hold.  The partition count is the session's
    shuffle partition count, given explicitly so that adaptive execution keeps
    the writers parallel instead of coalescing a small table into one task.
    """
    if partition_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *partition_by, *spread_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Write ``df`` into the table at ``path``; of what is there, only partitions that ``df`` has rows for are replaced."""
    rows = df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.partitionBy(*partition_by).parquet(path)
    return path


def publish_views(spark: SparkSession, tables: dict[str, DataFrame | str]) -> list[str]:
    """Expose tables by name for SQL; a path is read lazily, so the view re-reads its source.

    Where a written table lists ids that all pair with each other, the view has a row for each pair.
    """
    names = []
    for name, table in tables.items():
        df = unfold_pairs(spark.read.parquet(table)) if isinstance(table, str) else table
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def save_views(spark: SparkSession, tables: dict[str, str], path: str) -> None:
    """Keep the names and paths of written tables at ``path``, so that later sessions can publish them again."""
    spark.createDataFrame(list(tables.items()), "name string, path string").coalesce(1).write.mode("overwrite").json(path)


def publish_saved_views(spark: SparkSession, path: str) -> list[str]:
    """Expose all tables that :func:`save_views` listed at ``path``; returns their names."""
    saved = spark.read.schema("name string, path string").json(path)
    return publish_views(spark, {row.name: row.path for row in saved.collect()})


PART = "_part"
#: Rows per part of a new table; a table that outgrows its parts is dealt anew.
PART_ROWS = 2_000_000
OUTGROWN = 4
_COMMIT_SCHEMA = (
    "version long, cursor string, columns string, parts int, written array<struct<part: int, version: long, rows: long>>"
)


class VersionedTable:
    """One row per key, the greatest by ``order``; a merge rewrites only the parts that its batch touches.

    Files of replaced parts stay, so that running readers can finish; :meth:`unused` lists them.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], part_rows: int = PART_ROWS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.part_rows = part_rows

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def latest_commit(self, before: int | None = None) -> Row | None:
        """The greatest committed version (optionally only versions below ``before``)."""
        commits = self._commits()
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        return commits.agg(F.max_by(F.struct("*"), "version")).first()[0]

    def _path(self, version: int, part: int) -> str:
        return f"{self.root}/v{version:08d}/{PART}={part}"

    def _read(self, commit: Row, parts: Collection[int] | None = None) -> DataFrame:
        paths = [self._path(w.version, w.part) for w in commit.written if parts is None or w.part in parts]
        columns = T.StructType.fromJson(json.loads(commit.columns))
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def paths(self) -> list[str]:
        """Folders that hold the current rows."""
        commit = self.latest_commit()
        return [self._path(w.version, w.part) for w in commit.written] if commit else []

    def unused(self) -> list[str]:
        """Folders of replaced parts, which can be removed once no reader needs them."""
        written = self._commits().select(F.explode("written").alias("w")).select("w.version", "w.part").distinct()
        return sorted({self._path(*row) for row in written.collect()} - set(self.paths()))

    def current(self) -> DataFrame | None:
        commit = self.latest_commit()
        return self._read(commit) if commit else None

    def cursor(self) -> str | None:
        commit = self.latest_commit()
        return commit.cursor if commit else None

    def merge(self, batch: DataFrame, version: int | None = None, cursor_column: str | None = None) -> DataFrame:
        """Merge ``batch`` into the version before ``version`` (by default the newest) and return the table.

        With ``cursor_column`` only batch rows at or past the saved cursor are
        taken, and the greatest value seen is saved.  Merging a batch again
        gives the same rows; a version that is committed isn't written again.
        """
        base = self.latest_commit(version + 1 if version is not None else None)
        if base and base.version == version:
            return self._read(base)
        version = version if version is not None else base.version + 1 if base else 0
        if base:
            batch = batch.select(*[f["name"] for f in json.loads(base.columns)["fields"]])
            if cursor_column and base.cursor:
                batch = batch.filter(F.col(cursor_column) >= F.lit(base.cursor).cast(batch.schema[cursor_column].dataType))
        kept, rows = {w.part: w for w in base.written} if base else {}, batch
        held = sum(w.rows for w in kept.values())
        if base and held <= OUTGROWN * base.parts * self.part_rows:
            parts = base.parts
            part = F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int")
            touched = {r[0] for r in batch.select(part).distinct().collect()} if parts > 1 else {0}
        else:
            parts = (held or batch.count()) // self.part_rows + 1
            part, touched = F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int"), set(kept)
        if base:
            rows = self._read(base, touched).unionByName(batch)
        rows = greatest_per_key(rows, self.keys, self.order).withColumn(PART, part)
        folder = f"{self.root}/v{version:08d}"
        (rows.hint("rebalance", PART) if parts > 1 else rows).write.mode("overwrite").partitionBy(PART).parquet(folder)
        newest = F.max(cursor_column).cast("string") if cursor_column else F.lit(None).cast("string")
        found = self.spark.read.schema(rows.schema).parquet(folder).groupBy(PART).agg(F.count("*").alias("rows"), newest.alias("newest"))
        found = found.collect()
        kept = {p: (w.part, w.version, w.rows) for p, w in kept.items() if p not in touched}
        kept |= {r[PART]: (r[PART], version, r.rows) for r in found}
        cursor = max((r.newest for r in found if r.newest), default=None) or (base.cursor if base else None)
        commit = (version, cursor, batch.schema.json(), parts, [kept[p] for p in sorted(kept)])
        self.spark.createDataFrame([commit], _COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{self.root}/_commits/version={version:08d}"
        )
        return self.current()
