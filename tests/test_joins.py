"""Joins on conditions other than equality give what the plain condition gives, without a nested loop."""

import datetime as dt
import itertools
import re

import pytest
from pyspark.sql import functions as F

from congregate.operators.joins import folded_pair_join, join_in_window, join_like, pair_count, pairs_without_id, unfold_pairs
from congregate.plans import marts

NAMES = ["Village A", "Village A2", "A, B", "A_B", "%lage", "V%2", "a\\b", ",", "_,", " B", "é", "A", "Oak, Elm", "%_A%B_%", "x"]
TEXTS = ["Village A, Village A2", "A, B", "AxB,C", "a\\b", "", ",,", "Oak, Elm, Ash", "Elm, Oak", "é", "village a", "A\nB", None, "A, B"]


def like(text, name):
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in name)
    return text is not None and re.search(pattern, text, re.DOTALL) is not None


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_patterns_match_as_like_does(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    names = spark.createDataFrame([(n,) for n in NAMES], "n string")
    found = join_like(texts, "t", names, "n")
    want = {(t, n) for t, n in itertools.product(TEXTS, NAMES) if like(t, n)}
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert "NestedLoop" not in plan_of(found) and "Cartesian" not in plan_of(found)


def test_members_are_counted_for_names_of_any_kind(spark):
    names = [*NAMES, "", "%", "_", "___%", "________________"]
    groups = spark.createDataFrame([(str(i), n, "7 , 8") for i, n in enumerate([*names, None])], "es_group_id string, group_name string, sites string")
    users = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "es_user_id string, current_groups string")
    campuses = spark.createDataFrame([("1", "Alder", "7")], "pco_campus_id string, campus_name string, es_location_id string")
    summary = marts.group_summary(groups, campuses, users)
    want = {(str(i), n, "Alder", sum(like(t, n) for t in TEXTS)) for i, n in enumerate(names)} | {(str(len(names)), None, "Alder", 0)}
    assert {tuple(r) for r in summary.collect()} == want
    assert "NestedLoop" not in plan_of(summary) and "Cartesian" not in plan_of(summary)


@pytest.mark.parametrize("rows_per_salt", [1, 1000])
def test_points_meet_the_windows_that_hold_them(spark, rows_per_salt):
    day = lambda n: None if n is None else dt.date(2025, 1, 1) + dt.timedelta(n)
    points = [(i, "ab"[i % 2], day(i * 13 % 400)) for i in range(60)] + [(60, None, day(1)), (61, "a", None), (62, "c", day(3))]
    spans = [(0, 30), (31, 31), (40, None), (None, 90), (200, 100), (None, None), (350, 900), (-400, 58), (0, 0)]
    windows = [(i, k, day(a), day(b)) for i, (k, (a, b)) in enumerate(itertools.product("abd", spans))]
    found = join_in_window(
        spark.createDataFrame(points, "point int, k string, at date"),
        spark.createDataFrame(windows, "member int, k string, opens date, closes date"),
        ["k"], "at", "opens", "closes", "point", "member", rows_per_salt,
    )
    want = {
        (p, w) for (p, k, at), (w, j, a, b) in itertools.product(points, windows)
        if k == j and at and a and a <= at and (b is None or at <= b)
    }
    assert sorted(map(tuple, found.select("point", "member").collect())) == sorted(want)


def test_folded_pairs_are_those_of_a_plain_join_and_spread_over_tasks(spark):
    # Made-up ids: many share one key, some are null, and rows of a key differ in another column.
    left = spark.range(60).selectExpr("if(id = 7, null, id) AS a", "if(id < 50, 'x', 'y') AS k", "id % 3 AS p")
    right = spark.range(40).selectExpr("if(id = 3, null, id) AS b", "if(id < 30, 'x', 'z') AS k", "id % 2 AS q")
    pairs = unfold_pairs(folded_pair_join(left, right, ["k"], "a", "b", rows_per_salt=5), "a", "b")
    columns = ["k", "p", "q", "a", "b"]
    want = left.join(right, "k").select(columns)
    assert pairs.select(columns).exceptAll(want).isEmpty() and want.exceptAll(pairs.select(columns)).isEmpty()
    assert pairs.select(F.spark_partition_id()).distinct().count() > 4


def test_folded_pairs_are_counted_and_searched_for_null_ids_without_forming_them(spark):
    # Made-up ids, one of them null on either side.
    left = spark.range(30).selectExpr("if(id = 7, null, id) AS a", "if(id < 20, 'x', 'y') AS k")
    right = spark.range(20).selectExpr("if(id = 3, null, id) AS b", "if(id < 15, 'x', 'z') AS k")
    folded = folded_pair_join(left, right, ["k"], "a", "b", rows_per_salt=5)
    assert folded.agg(pair_count(folded)).first()[0] == 20 * 15
    assert folded.filter("false").agg(pair_count(folded)).first()[0] == 0
    assert left.agg(pair_count(left)).first()[0] == 30
    want = left.join(right, "k").filter("a IS NULL OR b IS NULL").select("a", "b", "k")
    found = pairs_without_id(folded, "a", "b").select("a", "b", "k")
    assert found.count() == 20 + 15 - 1 and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
