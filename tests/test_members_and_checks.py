"""Worked cases of member links, the roster's first line, group membership by name and declared checks."""

import os

import pytest

from congregate.plans import marts, quality


def test_members_are_counted_for_every_kind_of_group_name(spark):
    names = ["Hill", "Hill 2", "Hill 2, West", "100%", "", "a_c", None, "back\\slash"]
    groups = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "es_group_id int, group_name string, sites string")
    texts = ["Hill 2, West", "Hill", "xHillx, abc", "1000, back\\slash", None, ""]
    users = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "es_user_id int, current_groups string")
    campuses = spark.createDataFrame([], "es_location_id string, campus_name string")
    got = {r.group_name: r.member_count for r in marts.group_summary(groups, campuses, users).collect()}
    assert got == {"Hill": 3, "Hill 2": 1, "Hill 2, West": 1, "100%": 1, "": 5, "a_c": 1, None: 0, "back\\slash": 1}


def test_every_check_reports_and_a_missing_table_is_an_error(spark):
    tables = {"t": spark.createDataFrame([("a",), ("a",), (None,)], "k string")}
    checks = [quality.Check("unique", "t", "k"), quality.Check("not_null", "t", "k"), quality.Check("accepted", "t", "k", ("a",))]
    got = {(r.check, r.value, r.occurrences) for r in quality.run_checks(tables, checks).collect()}
    assert got == {("unique:t.k", "a", 2), ("not_null:t.k", None, 1), ("accepted:t.k", None, 0)}
    with pytest.raises(KeyError):
        quality.run_checks(tables, [quality.Check("unique", "absent", "k")])
