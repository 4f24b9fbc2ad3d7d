"""Campus scorecard: people, serving, milestones and village attendance per week, month and year.

Each measure is first reduced to one row per person (or village) and period.  A person and a village
have one campus, so distinct people of a campus, and of the network, are then plain sums: no set of
people is ever gathered in one place, and the final shuffle carries one partial row per task and period.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from congregate.functions.keys import week_start

MILESTONES = {"first_visit": "first_visits", "first_served": "first_served", "baptised": "baptised", "ownership": "new_owners"}
COUNTS = ("people_checked_in", "people_served", *MILESTONES.values(), "villages_met")


def _periods(day: Column) -> Column:
    """The week (from Monday), month and year that a day belongs to, one row each."""
    starts = {"week": week_start(day), "month": F.trunc(day, "month"), "year": F.trunc(day, "year")}
    return F.inline(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()]))


def _one(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def campus_scorecard(
    persons: DataFrame, check_ins: DataFrame, milestones: DataFrame, gatherings: DataFrame, villages: DataFrame
) -> DataFrame:
    """One row per campus, and for the whole network, and period in which anything happened.

    ``persons`` and ``check_ins`` are current rows; check-ins of people who aren't among ``persons``
    don't count.  The network counts people and villages without a campus too.
    """
    home = persons.select("pco_person_id", "pco_campus_id")
    days = check_ins.select("pco_person_id", F.to_date("created_at").alias("day"), (F.col("kind") == "Volunteer").alias("served"))
    visits = (
        days.filter("day IS NOT NULL").groupBy("pco_person_id", "day").agg(F.max("served").alias("served"))
        .select("pco_person_id", "served", _periods(F.col("day")))
        .groupBy("pco_person_id", "period", "period_start").agg(F.max("served").alias("served"))
        .join(home, "pco_person_id")
        .select("pco_campus_id", "period", "period_start", F.lit(1).alias("people_checked_in"), _one(F.col("served")).alias("people_served"))
    )
    steps = milestones.join(home, "pco_person_id").select(
        "pco_campus_id", *[_one(F.col("milestone") == step).alias(name) for step, name in MILESTONES.items()], _periods(F.col("milestone_date"))
    )
    campus = villages.groupBy("village_id").agg(F.min("pco_campus_id").alias("pco_campus_id"))
    met = (
        gatherings.filter("village_id IS NOT NULL AND gathering_date IS NOT NULL")
        .select("village_id", "attendee_count", "eligible_count", _periods(F.col("gathering_date")))
        .groupBy("village_id", "period", "period_start")
        .agg(F.sum("attendee_count").alias("attendees"), F.sum("eligible_count").alias("eligible"))
        .join(campus, "village_id", "left")
        .drop("village_id")
        .withColumn("villages_met", F.lit(1))
    )
    measured = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [visits, steps, met])
    scopes = F.array(
        F.struct(F.lit("network").alias("scope"), F.lit(None).cast("string").alias("scope_id")),
        F.struct(F.lit("campus").alias("scope"), F.col("pco_campus_id").alias("scope_id")),
    )
    scopes = F.filter(scopes, lambda s: (s["scope"] == "network") | s["scope_id"].isNotNull())
    scored = measured.select("*", F.inline(scopes)).groupBy("scope", F.col("scope_id").alias("pco_campus_id"), "period", "period_start")
    return scored.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        F.try_divide(F.sum("attendees"), F.sum("eligible")).alias("attendance_rate"),
    )
