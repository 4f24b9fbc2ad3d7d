"""Laws that tie the attendance models together, checked on a landing folder, and join rewrites."""

import os
import random

import pytest

from congregate.operators.joins import salted_pair_join
from congregate.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "odd"))


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    rng = random.Random(7)
    # A made-up key distribution where one key holds a third of each side.
    left = [(f"p{i}", "hot" if i % 3 == 0 else f"k{rng.randrange(40)}") for i in range(600)]
    right = [(f"u{i}", "hot" if i % 3 == 0 else f"k{rng.randrange(40)}") for i in range(300)]
    ldf = spark.createDataFrame(left, "pid string, key string")
    rdf = spark.createDataFrame(right, "uid string, key string")
    salted = salted_pair_join(ldf, rdf, ["key"], "pid", "uid", rows_per_salt=16)
    plain = ldf.join(rdf, "key")
    cols = ["pid", "uid", "key"]
    assert sorted(map(tuple, salted.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
