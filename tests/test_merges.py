"""Keyed tables merged batch by batch: nothing is lost, and only touched parts are written."""

import os

import pytest
from pyspark.sql import functions as F
from congregate.sources.tables import VersionedTable

COLUMNS = "id string, seen int, note string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(spark, source, folder, days):
    """The landings of ``source`` before a share of all days, as a landing folder of its own."""
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(source):
        table = spark.read.parquet(f"{source}/{name}")
        if "_extracted_at" in table.columns:
            table = table.filter(F.col("_extracted_at") < F.lit(days).cast("timestamp"))
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    return str(folder)


@pytest.fixture()
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "keyed"), ["id"], ["seen"], part_rows=20)


def batch(spark, ids, seen, note="x"):
    return spark.createDataFrame([(str(i), seen, note) for i in ids], COLUMNS)


def test_one_record_rewrites_one_part(spark, table):
    table.merge(batch(spark, range(200), 1), cursor_column="seen")
    before = set(table.paths())
    assert len(before) == 11
    merged = table.merge(batch(spark, [7], 2, "new"), cursor_column="seen")
    after = set(table.paths())
    assert len(after - before) == len(before - after) == 1
    assert table.unused() == list(before - after)
    assert rows(merged) == sorted([(str(i), 1, "x") for i in range(200) if i != 7] + [("7", 2, "new")])


def test_merging_again_and_older_landings_change_nothing(spark, table):
    newer = batch(spark, range(50), 5)
    once = rows(table.merge(newer, cursor_column="seen"))
    assert rows(table.merge(newer, cursor_column="seen")) == once
    assert rows(table.merge(batch(spark, range(50), 4, "late"), cursor_column="seen")) == once
    assert rows(table.merge(batch(spark, [], 0), cursor_column="seen")) == once
    assert table.cursor() == "5"


def test_a_committed_version_is_not_written_again(spark, table):
    first = rows(table.merge(batch(spark, [1], 1), 3))
    assert rows(table.merge(batch(spark, [2], 9), 3)) == first


def test_a_table_that_outgrows_its_parts_is_dealt_anew(spark, table):
    table.merge(batch(spark, range(10), 1))
    assert len(table.paths()) == 1
    table.merge(batch(spark, range(10, 300), 1))
    table.merge(batch(spark, [5], 2))
    assert len(table.paths()) == 16
    assert table.current().count() == table.current().select("id").distinct().count() == 300


def test_empty_tables_and_null_keys(spark, table):
    assert table.current() is None
    assert rows(table.merge(batch(spark, [], 0))) == []
    table.merge(spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("k", None, None)], COLUMNS))
    assert sorted(table.current().collect(), key=str) == sorted([(None, 2, "b"), ("k", None, None)], key=str)
