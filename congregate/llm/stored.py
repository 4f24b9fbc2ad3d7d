"""Tables written to the shared folder, and numbering of rows in a global order.

Intermediate results that several later steps read are written once as Parquet under the
session's checkpoint folder, which every executor sees; losing an executor then costs only the
tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from congregate.session import run_folder

#: ``monotonically_increasing_id`` keeps a row's number within its partition in the low 33 bits.
ROW_BITS = 33


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return the written table."""
    folder = run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by ``order``.

    Adds ``part`` (number of the range, ascending) and ``seq`` (row number within the range).
    The ranges come from a sample, so they are only stable once written.
    """
    ranged = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in order]
    )
    row = F.monotonically_increasing_id()
    return written(
        ranged.withColumn("part", F.spark_partition_id()).withColumn("seq", row.bitwiseAND((1 << ROW_BITS) - 1)), name
    )


def part_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Per range of :func:`in_order`, the sum of ``amount`` over all earlier ranges as ``before``.

    One row per range, so the running sum over them is small whatever the table's size.
    """
    totals = df.groupBy("part").agg(F.sum(amount).alias("total"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("part", (F.sum("total").over(upto) - F.col("total")).alias("before"))
