"""Data-quality checks.  Each returns the offending rows; an empty result passes.

The generic checks (unique, not NULL, accepted values, references) take a
table and column names, so the declared checks of the warehouse are data
(:data:`DECLARED_CHECKS`) and :func:`run_checks` evaluates them all in one
aggregation that reads every table once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Repeated combinations of ``columns``, with their counts."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows where ``column`` is NULL (``keep`` columns identify them)."""
    return df.filter(F.col(column).isNull()).select(*(keep or df.columns))


def check_accepted(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Non-NULL values outside ``values``, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_references(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with their line counts."""
    parents = parent.select(F.col(key).alias("_ref")).filter(F.col("_ref").isNotNull())
    return (
        child.filter(F.col(column).isNotNull())
        .join(parents, F.col(column) == F.col("_ref"), "left_anti")
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_campus_resolved(village_dim: DataFrame) -> DataFrame:
    """Villages of active or not-yet-built churches that resolve to no campus."""
    return village_dim.filter(
        F.col("church_status").isin("active", "not_built") & F.col("pco_campus_id").isNull()
    ).select("village_id", "church_code", "church_name")


def check_within_window(resolved: DataFrame, windows: DataFrame) -> DataFrame:
    """Attendance with no membership window, or outside it."""
    w = windows.select("person_local_id", "window_start", "window_end", F.lit(True).alias("_has_window"))
    joined = resolved.select("village_id", "gathering_date", "person_local_id").join(w, "person_local_id", "left")
    bad = (
        F.col("_has_window").isNull()
        | (F.col("gathering_date") < F.col("window_start"))
        | (F.col("window_end").isNotNull() & (F.col("gathering_date") > F.col("window_end")))
    )
    return joined.filter(F.coalesce(bad, F.lit(False))).select(
        "village_id", "gathering_date", "person_local_id", "window_start", "window_end"
    )


def check_log_unique(log: DataFrame) -> DataFrame:
    """Repeated (submission, person) lines in the staged attendance log."""
    return check_unique_combination(log, ["submission_id", "person_local_id"], "lines")


def check_attendance_grain(facts: DataFrame) -> DataFrame:
    """Repeated (gathering, person) rows in member-level attendance."""
    return check_unique_combination(facts, ["gathering_key", "person_local_id"])


def check_rate_bounds(gathering_rows: DataFrame) -> DataFrame:
    """Gatherings with more attendees than eligible, attendees with nobody eligible, or rate above one."""
    bad = (
        (F.col("attendee_count") > F.col("eligible_count"))
        | ((F.col("eligible_count") == 0) & (F.col("attendee_count") > 0))
        | (F.col("attendance_rate") > 1)
    )
    return gathering_rows.filter(F.coalesce(bad, F.lit(False))).select(
        "gathering_key", "village_id", "gathering_date", "attendee_count", "eligible_count", "attendance_rate"
    )


@dataclass(frozen=True)
class Check:
    """A declared check: its kind, table, column and arguments."""

    kind: str
    table: str
    column: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_key: str | None = None
    name: str = field(default="")

    @property
    def label(self) -> str:
        return self.name or f"{self.kind}:{self.table}.{self.column}"


# The declared checks on the staged workbook tabs and the core tables.
DECLARED_CHECKS = (
    Check("unique", "churches", "church_code"),
    Check("not_null", "churches", "church_code"),
    Check("unique", "churches", "church_sk"),
    Check("not_null", "churches", "church_sk"),
    Check("accepted", "churches", "status", ("not_built", "active", "paused", "closed")),
    Check("unique", "villages", "village_id"),
    Check("not_null", "villages", "village_id"),
    Check("not_null", "villages", "church_code"),
    Check("references", "villages", "church_code", parent="churches", parent_key="church_code"),
    Check("unique", "roster", "person_local_id"),
    Check("not_null", "roster", "person_local_id"),
    Check("not_null", "roster", "village_id"),
    Check("not_null", "roster", "choice_label"),
    Check("accepted", "roster", "name_completeness", ("full", "partial")),
    Check("references", "roster", "village_id", parent="villages", parent_key="village_id"),
    Check("references", "roster", "superseded_by", parent="roster", parent_key="person_local_id"),
    Check("unique", "submissions", "submission_id"),
    Check("not_null", "submissions", "submission_id"),
    Check("not_null", "submissions", "village_id"),
    Check("not_null", "submissions", "gathering_date"),
    Check("accepted", "submissions", "status", ("processed", "pending", "error")),
    Check("references", "submissions", "village_id", parent="villages", parent_key="village_id"),
    Check("not_null", "attendance_log", "submission_id"),
    Check("not_null", "attendance_log", "person_local_id"),
    Check("references", "attendance_log", "submission_id", parent="submissions", parent_key="submission_id"),
    Check("references", "attendance_log", "person_local_id", parent="roster", parent_key="person_local_id"),
    Check("unique", "gathering_facts", "gathering_key"),
    Check("not_null", "gathering_facts", "gathering_key"),
    Check("unique", "attendance_facts", "attendance_key"),
    Check("not_null", "attendance_facts", "attendance_key"),
    Check("unique", "membership_windows", "person_local_id"),
    Check("unique", "roster_chains", "person_local_id"),
    Check("unique", "submission_facts", "submission_id"),
    Check("unique", "campuses", "pco_campus_id"),
    Check("not_null", "campuses", "pco_campus_id"),
    Check("not_null", "person_links", "pco_person_id"),
    Check("not_null", "person_links", "es_user_id"),
    Check("not_null", "member_engagement", "person_local_id"),
    Check("not_null", "member_engagement", "village_id"),
    Check("not_null", "member_engagement", "status"),
    Check("accepted", "member_engagement", "status", ("retired", "no_data", "drifting", "watch", "engaged")),
)


def failing_values(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Values that fail each check, as (place in ``checks``, value, occurrences).

    Every table is read once: its rows are laid out as the values that each check counts, and one aggregation
    over all tables counts them.  Parent keys take part with no rows of their own, so a value fails a reference
    check if none of them came with it.  A check on a table that is not in ``tables`` is an error.  Rows that no
    check counts are filtered out first, so stored tables are searched for nulls by their statistics.
    """
    marks: dict[str, list[Column]] = {}
    wanted: dict[str, Column] = {}

    def mark(table: str, column: str, place: int, counted: Column, known: bool = False) -> None:
        entry = F.struct(
            F.lit(place).alias("place"),
            F.col(column).cast("string").alias("value"),
            F.lit(int(not known)).cast("long").alias("rows"),
            F.lit(known).alias("known"),
        )
        marks.setdefault(table, []).append(F.when(counted, entry))
        wanted[table] = wanted[table] | counted if table in wanted else counted

    for place, check in enumerate(checks):
        value = F.col(check.column)
        counted = {
            "unique": value.isNotNull(),
            "not_null": value.isNull(),
            "accepted": value.isNotNull() & ~value.isin(list(check.values)),
            "references": value.isNotNull(),
        }[check.kind]
        mark(check.table, check.column, place, counted)
        if check.kind == "references":
            mark(check.parent, check.parent_key, place, F.col(check.parent_key).isNotNull(), known=True)
    laid_out = [tables[t].filter(wanted[t]).select(F.inline(F.array_compact(F.array(*entries)))) for t, entries in marks.items()]
    counts = reduce(DataFrame.unionByName, laid_out).groupBy("place", "value").agg(F.sum("rows").alias("occurrences"), F.max("known").alias("known"))
    allowed = F.col("place").isin([i for i, c in enumerate(checks) if c.kind == "unique"]).cast("int")
    return counts.filter(~F.col("known") & (F.col("occurrences") > allowed)).select("place", "value", "occurrences")


def run_checks(
    tables: dict[str, DataFrame],
    checks: Sequence[Check] = DECLARED_CHECKS,
    extra: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Every failing value of every check, and one row with 0 occurrences for each check that passes.

    ``extra`` names further checks by their failing rows, which are counted.
    """
    names = [*[c.label for c in checks], *(extra or {})]
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame(list(enumerate(names)), "place int, check string")
    failed = [failing_values(tables, checks)]
    for place, rows in enumerate((extra or {}).values(), len(checks)):
        counted = rows.agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 0")
        failed.append(counted.select(F.lit(place).alias("place"), F.lit(None).cast("string").alias("value"), "occurrences"))
    return every.join(reduce(DataFrame.unionByName, failed), "place", "left").select(
        "check", "value", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences")
    )


def _core_checks(spec: str, kinds: tuple[str, ...]) -> list[Check]:
    return [Check(kind, *item.split(".")) for item in spec.split() for kind in kinds]


# The declared checks on identity tables, core tables and marts.
TABLE_CHECKS = (
    *_core_checks(
        "campus_dimension.pco_campus_id campus_group_summary.pco_campus_id group_summary.es_group_id "
        "weekly_trends.week_start roster_chains.person_local_id membership_windows.person_local_id "
        "village_dimension.village_id submission_facts.submission_id gathering_facts.gathering_key "
        "attendance_facts.attendance_key village_trends.gathering_key member_engagement.person_local_id",
        ("unique", "not_null"),
    ),
    *_core_checks(
        "person_links.pco_person_id person_links.es_user_id person_engagement.person_id "
        "roster_chains.current_person_local_id membership_windows.window_start village_dimension.church_code "
        "gathering_facts.village_id gathering_facts.gathering_date attendance_facts.person_local_id "
        "attendance_facts.attended village_trends.village_id village_trends.gathering_date "
        "member_engagement.village_id member_engagement.status",
        ("not_null",),
    ),
    Check("references", "gathering_facts", "village_id", parent="village_dimension", parent_key="village_id"),
    Check("references", "attendance_facts", "person_local_id", parent="roster_chains", parent_key="person_local_id"),
    Check("accepted", "member_engagement", "status", ("retired", "no_data", "drifting", "watch", "engaged")),
)


def count_failures(tables: dict[str, DataFrame], checks: Sequence[Check] = TABLE_CHECKS) -> DataFrame:
    """One row per check: how many values fail it (for ``not_null``: how many rows), 0 if it passes."""
    spark = next(iter(tables.values())).sparkSession
    listed = [(place, c.kind, c.table, c.column) for place, c in enumerate(checks)]
    every = spark.createDataFrame(listed, "place int, check_kind string, table_name string, column_name string")
    failed = failing_values(tables, checks).groupBy("place").agg(F.count(F.lit(1)).alias("values"), F.sum("occurrences").alias("rows"))
    failures = F.coalesce(F.when(F.col("check_kind") == "not_null", F.col("rows")).otherwise(F.col("values")), F.lit(0))
    return every.join(failed, "place", "left").select("check_kind", "table_name", "column_name", failures.alias("failures"))
