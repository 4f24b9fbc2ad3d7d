"""Data checks: one case that passes and one that fails for each, with the rows they report."""

import datetime as dt

from congregate.plans import quality
from congregate.plans.quality import Check

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_villages_need_a_campus_while_their_church_is_active(spark):
    villages = spark.createDataFrame(
        [("v1", "A", "Alder", "active", None), ("v2", "A", "Alder", "active", "7"), ("v3", "B", "Birch", "closed", None),
         ("v4", "C", "Cedar", "not_built", None), ("v5", None, None, None, None)],
        "village_id string, church_code string, church_name string, church_status string, pco_campus_id string",
    )
    assert rows(quality.check_campus_resolved(villages)) == [("v1", "A", "Alder"), ("v4", "C", "Cedar")]
    assert rows(quality.check_campus_resolved(villages.filter("village_id = 'v2'"))) == []


def test_attendance_lies_within_the_membership_window(spark):
    present = spark.createDataFrame(
        [("v", d, p) for d in (JAN, FEB, MAR) for p in ("open", "closed", "unknown", "unset")], "village_id string, gathering_date date, person_local_id string"
    )
    windows = spark.createDataFrame(
        [("open", FEB, None), ("closed", JAN, FEB), ("unset", None, None)], "person_local_id string, window_start date, window_end date"
    )
    assert rows(quality.check_within_window(present, windows)) == [
        ("v", JAN, "open", FEB, None), ("v", JAN, "unknown", None, None), ("v", FEB, "unknown", None, None),
        ("v", MAR, "closed", JAN, FEB), ("v", MAR, "unknown", None, None),
    ]
    assert rows(quality.check_within_window(present.filter("person_local_id = 'open' AND gathering_date > '2025-01-31'"), windows)) == []


def test_log_lines_and_attendance_rows_come_once(spark):
    log = spark.createDataFrame([("s1", "p"), ("s1", "p"), ("s1", "q"), ("s2", "p"), ("s2", None), ("s2", None)], "submission_id string, person_local_id string")
    assert rows(quality.check_log_unique(log)) == [("s1", "p", 2), ("s2", None, 2)]
    facts = log.withColumnRenamed("submission_id", "gathering_key")
    assert rows(quality.check_attendance_grain(facts)) == [("s1", "p", 2), ("s2", None, 2)]
    assert rows(quality.check_attendance_grain(facts.distinct())) == []


def test_attendance_never_exceeds_who_could_come(spark):
    counts = [(4, 5, 0.8), (5, 5, 1.0), (6, 5, 1.2), (1, 0, None), (0, 0, None), (None, 3, None)]
    held = spark.createDataFrame(
        [(str(i), "v", JAN, *c) for i, c in enumerate(counts)],
        "gathering_key string, village_id string, gathering_date date, attendee_count int, eligible_count int, attendance_rate double",
    )
    assert rows(quality.check_rate_bounds(held)) == [("2", "v", JAN, 6, 5, 1.2), ("3", "v", JAN, 1, 0, None)]


def test_all_checks_read_every_table_once(spark):
    children = spark.createDataFrame([("a", "x", 1), ("b", "x", None), ("c", "gone", None), ("c", None, 2), (None, "gone", 3)], "k string, p string, n int")
    parents = spark.createDataFrame([("x",), ("y",), (None,), ("y",)], "id string")
    checks = [
        Check("unique", "children", "k"), Check("not_null", "children", "k"), Check("not_null", "children", "n"), Check("accepted", "children", "n", (1, 2)),
        Check("references", "children", "p", parent="parents", parent_key="id"), Check("unique", "parents", "id"),
        Check("references", "parents", "id", parent="children", parent_key="p"), Check("accepted", "children", "p", ("x", "gone")),
    ]
    tables = {"children": children, "parents": parents}
    found = quality.run_checks(tables, checks, {"rare": children.filter("n > 2"), "never": children.filter("n > 9")})
    assert rows(found) == sorted(
        [
            ("unique:children.k", "c", 2), ("not_null:children.k", None, 1), ("not_null:children.n", None, 2), ("accepted:children.n", "3", 1),
            ("references:children.p", "gone", 2), ("unique:parents.id", "y", 2), ("references:parents.id", "y", 2),
            ("accepted:children.p", None, 0), ("rare", None, 1), ("never", None, 0),
        ],
        key=str,
    )
    counted = [r.failures for r in quality.count_failures(tables, checks).orderBy("table_name", "check_kind", "column_name").collect()]
    assert counted == [1, 0, 1, 2, 1, 1, 1, 1]


def test_stored_tables_are_searched_for_nulls_by_their_statistics(spark, tmp_path):
    spark.createDataFrame([("1",), (None,)], "id string").write.parquet(str(tmp_path / "t"))
    failed = quality.failing_values({"t": spark.read.parquet(str(tmp_path / "t"))}, [quality.Check("not_null", "t", "id")])
    assert [tuple(r) for r in failed.collect()] == [(0, None, 1)]
    assert "PushedFilters: [IsNull(id)]" in failed._jdf.queryExecution().toString()
