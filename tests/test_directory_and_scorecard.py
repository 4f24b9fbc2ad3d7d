"""Worked cases of the contact directory, the campus scorecard and the list of unreadable workbook cells."""

import datetime as dt

from pyspark.sql import functions as F

from congregate.plans import directory, scorecard
from congregate.plans.staging import rejected_cells
from congregate.sources.landing import sheet_schema

DAY = dt.date


def test_contacts_come_whole_from_the_first_usable_source(spark):
    # Made-up people and addresses.
    people = spark.createDataFrame(
        [("pco", "1", "10", "exact"), ("pco", "2", "20", "ambiguous"), ("pco", "3", None, None), ("es_only", None, "40", None)],
        "primary_source string, pco_person_id string, es_user_id string, match_confidence string",
    )
    contacts = spark.createDataFrame(
        [("1", "Ann@Example.org ", " ", None, " ", "TX", "75001", "US"), ("2", None, "555-2", "2 Elm St", None, None, None, None)],
        "pco_person_id string, email_address string, phone_number string, street string, city string, state string, zip string, country string",
    )
    users = spark.createDataFrame(
        [(10, "ann@work.example", "555-10", "1 Oak St", "Dallas", None, "", "USA"), (20, "bo@example.org", "555-20", "9 Ash St", "Waco", "TX", "1", "USA"),
         (40, "off@example.org", " ", None, "Waco", None, None, None)],
        "ID long, UserName string, Phone string, Address_Line_1 string, City string, State_Province string, Zip_Postal_Code string, Country string",
    )
    emails = spark.createDataFrame(
        [(" ann@example.ORG", True), ("off@example.org", True), ("ann@work.example", False), (None, True), ("bo@example.org", None)],
        "email_address string, is_blocked boolean",
    )
    rows = directory.contact_directory(people, contacts, users, emails).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [
        ("pco", "1", "ann@work.example", "es", "555-10", "es", "1 Oak St", "Dallas", None, "", "USA", "es"),
        ("pco", "2", None, None, "555-2", "pco", "2 Elm St", None, None, None, None, "pco"),
        ("pco", "3", None, None, None, None, None, None, None, None, None, None),
        ("es_only", "40", None, None, None, None, None, "Waco", None, None, None, "es"),
    ]


def test_scorecard_counts_people_once_a_period_and_pools_rates(spark):
    persons = spark.createDataFrame([("a", "c1"), ("b", "c1"), ("n", None)], "pco_person_id string, pco_campus_id string")
    check_ins = spark.createDataFrame(
        # 30 December 2024 and 1 January 2025 are in one week, but not in one month or year.
        [("a", "2024-12-30", "Regular"), ("a", "2025-01-01", "Volunteer"), ("a", "2025-01-01", None), ("b", "2025-01-02", "volunteer"),
         ("n", "2025-01-05", "Volunteer"), ("stranger", "2025-01-05", "Regular"), (None, "2025-01-05", "Guest"), ("b", None, "Volunteer")],
        "pco_person_id string, created_at string, kind string",
    ).withColumn("created_at", F.col("created_at").cast("timestamp"))
    milestones = spark.createDataFrame(
        [("a", "first_visit", DAY(2024, 12, 30)), ("a", "baptised", DAY(2025, 1, 3)), ("n", "ownership", DAY(2023, 5, 1))],
        "pco_person_id string, milestone string, milestone_date date",
    )
    gatherings = spark.createDataFrame(
        [("v1", DAY(2025, 1, 1), 3, 4), ("v1", DAY(2025, 1, 2), 1, 4), ("v2", DAY(2025, 1, 2), 2, 0), (None, DAY(2025, 1, 2), 9, 9)],
        "village_id string, gathering_date date, attendee_count long, eligible_count long",
    )
    villages = spark.createDataFrame([("v1", "c2"), ("v1", "c1"), ("v2", None)], "village_id string, pco_campus_id string")
    rows = scorecard.campus_scorecard(persons, check_ins, milestones, gatherings, villages).collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(got) == len(rows) == 13
    week = DAY(2024, 12, 30)
    assert got["campus", "c1", "week", week] == (2, 1, 1, 0, 1, 0, 1, 0.5)
    assert got["network", None, "week", week] == (3, 2, 1, 0, 1, 0, 2, 0.75)
    assert got["campus", "c1", "month", DAY(2024, 12, 1)] == (1, 0, 1, 0, 0, 0, 0, None)
    assert got["campus", "c1", "year", DAY(2025, 1, 1)] == (2, 1, 0, 0, 1, 0, 1, 0.5)
    assert got["network", None, "year", DAY(2023, 1, 1)] == (0, 0, 0, 0, 0, 1, 0, None)


def test_unreadable_cells_are_listed_once_with_their_lines(spark):
    # Made-up log lines with cells that can't be read.
    schema = sheet_schema("shep_attendance_log")
    cells = [("s1", " p1 ", "TRUE", "2025-01-01 10:00:00"), ("s1", "p1", " TRUE ", "soon"), ("s1", "p2", "1.0", " "), ("s1", " ", "yes", "never"),
             ("s2", "p1", "0", "2025-01-01 10:00")]
    names = ("submission_id", "person_local_id", "attended_flag", "loaded_at")
    raw = spark.createDataFrame([{**dict.fromkeys(schema.names), **dict(zip(names, c, strict=True))} for c in cells], schema)
    rows = rejected_cells(raw, "shep_attendance_log").collect()
    assert sorted(map(tuple, rows)) == [
        ("attendance_log", "s1|p1", "attended_flag", "TRUE", 2),
        ("attendance_log", "s1|p1", "loaded_at", "soon", 1),
        ("attendance_log", "s2|p1", "loaded_at", "2025-01-01 10:00", 1),
    ]
