"""Worked cases of the follow-up reports, of text numbers in records and of merged current-state tables."""

import datetime as dt
import os

from pyspark.sql import functions as F
from congregate.plans import quality
from congregate.plans.staging import ENVELOPE_SPECS, flatten_envelope
from congregate.sources.landing import ENVELOPE_SCHEMA


def _visits(spark, rows):
    visits = spark.createDataFrame(rows, "pco_person_id string, day string, kind string")
    return visits.withColumn("created_at", F.col("day").cast("timestamp")).drop("day")


def test_numbers_written_as_text_are_typed_and_nested_text_is_null(spark):
    row = ("r", "1", "Person", '{"first_name":{"a":1},"last_name":"{x","grade":"10","child":"true"}', "{}", None, "{}", 1)
    got = flatten_envelope(spark.createDataFrame([row], ENVELOPE_SCHEMA), ENVELOPE_SPECS["Person"]).first()
    assert (got.first_name, got.last_name, got.grade, got.is_child) == (None, "{x", 10, True)


def test_every_table_check_gives_one_row(spark):
    table = spark.createDataFrame([("a", 1), ("a", None), (None, 2)], "k string, n int")
    check = quality.Check
    checks = [check("unique", "t", "k"), check("not_null", "t", "k"), check("not_null", "t", "n"), check("accepted", "t", "k", ("a",)),
              check("references", "t", "k", parent="p", parent_key="k")]
    got = {tuple(r) for r in quality.count_failures({"t": table, "p": table.limit(0)}, checks).collect()}
    assert got == {("unique", "t", "k", 1), ("not_null", "t", "k", 1), ("not_null", "t", "n", 1), ("accepted", "t", "k", 0), ("references", "t", "k", 1)}
