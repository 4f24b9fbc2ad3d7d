"""Engagement, trend and summary marts built from the core tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from congregate.functions.keys import week_start
from congregate.operators.joins import first_list_item, join_like, split_list


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def person_engagement(people: DataFrame, check_ins: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per unified person: check-in totals by kind, distinct days, first/last check-in and days since.

    Check-ins are folded per person before the join (the join then moves one
    row per person, not one per check-in).
    """
    per_person = (
        check_ins.withColumn("_day", F.to_date("created_at"))
        .groupBy("pco_person_id")
        .agg(
            F.count(F.lit(1)).alias("total_check_ins"),
            F.count_if(F.col("kind") == "Regular").alias("regular_check_ins"),
            F.count_if(F.col("kind") == "Volunteer").alias("volunteer_check_ins"),
            F.count_distinct("_day").alias("distinct_days"),
            F.min("_day").alias("first_check_in"),
            F.max("_day").alias("last_check_in"),
        )
        .filter(F.col("pco_person_id").isNotNull())
    )
    joined = people.select("primary_source", "pco_person_id", "es_user_id").join(
        per_person, "pco_person_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.coalesce("pco_person_id", "es_user_id").alias("person_id"),
        "primary_source",
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in ("total_check_ins", "regular_check_ins", "volunteer_check_ins", "distinct_days")
        ],
        "first_check_in",
        "last_check_in",
        F.datediff(_date(as_of), F.col("last_check_in")).cast("bigint").alias("days_since_last"),
    )


def campus_group_summary(campus_dim: DataFrame, groups: DataFrame) -> DataFrame:
    """Per campus row: distinct groups whose site list contains its location id exactly."""
    sites = (
        groups.select("es_group_id", F.explode(split_list(F.col("sites"))).alias("es_location_id"))
        .groupBy("es_location_id")
        .agg(F.count_distinct("es_group_id").alias("group_count"))
    )
    return campus_dim.join(sites, "es_location_id", "left").select(
        "pco_campus_id",
        "campus_name",
        "es_location_id",
        F.coalesce(F.col("group_count"), F.lit(0)).cast("bigint").alias("group_count"),
    )


def group_summary(groups: DataFrame, campus_dim: DataFrame, users: DataFrame, mode: str = "like") -> DataFrame:
    """Per group: campus of its first listed site, and users whose group list mentions its name.

    ``mode="like"`` (default) is SQL ``LIKE '%name%'`` on the users' group text,
    so ``Village A`` also matches ``Village A2`` and ``_``/``%`` in a name are
    wildcards (:func:`congregate.operators.joins.join_like`).  A name of nothing
    but wildcards counts the users whose text is long enough.
    ``mode="token"`` splits each user's list on commas and equi-joins whole,
    trimmed names: exact membership, and a plain hash join on both sides.
    """
    campus_of_location = campus_dim.filter(F.col("es_location_id").isNotNull()).select(
        F.col("es_location_id").alias("_first_site"), "campus_name"
    )
    base = groups.select("es_group_id", "group_name", first_list_item(F.col("sites")).alias("_first_site")).join(
        campus_of_location, "_first_site", "left"
    )
    texts = users.filter(F.col("current_groups").isNotNull()).select("es_user_id", "current_groups")
    names = groups.select("es_group_id", "group_name").filter(F.col("group_name").isNotNull())
    if mode == "token":
        tokens = texts.select("es_user_id", F.explode(split_list(F.col("current_groups"))).alias("group_name"))
        members = (
            tokens.join(names, "group_name", "inner")
            .groupBy("es_group_id")
            .agg(F.count_distinct("es_user_id").alias("member_count"))
        )
    elif mode == "like":
        open_name = F.regexp_replace("group_name", "[%_]", "") == ""
        named, unnamed = names.filter(~open_name), names.filter(open_name)
        matches = join_like(texts, "current_groups", named, "group_name")
        by_name = texts.join(matches, "current_groups").groupBy("group_name").agg(F.count_distinct("es_user_id").alias("member_count"))
        by_length = texts.groupBy(F.char_length("current_groups").alias("length")).agg(F.count_distinct("es_user_id").alias("users"))
        asked = unnamed.select("es_group_id", F.regexp_count("group_name", F.lit("_")).alias("length"), F.lit(0).alias("users"))
        longer = F.sum("users").over(Window.orderBy(F.desc("length")))
        lengths = by_length.unionByName(asked, allowMissingColumns=True).withColumn("member_count", longer)
        members = named.join(by_name, "group_name").select("es_group_id", "member_count").unionByName(
            lengths.filter("es_group_id IS NOT NULL").select("es_group_id", "member_count")
        )
    else:
        raise ValueError(f"unknown membership mode {mode!r}")
    return base.join(members, "es_group_id", "left").select(
        "es_group_id",
        "group_name",
        "campus_name",
        F.coalesce(F.col("member_count"), F.lit(0)).cast("bigint").alias("member_count"),
    )


def weekly_trends(headcounts: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Per Monday week of the UTC creation date: positive headcounts beside check-in counts.

    Each side is aggregated on its own, then the two small per-week results are
    stacked and folded, so a week missing on one side keeps NULLs, not zeros.
    """
    hc = (
        headcounts.filter(F.col("total") > 0)
        .groupBy(week_start(F.to_date("created_at")).alias("week_start"))
        .agg(
            F.sum("total").cast("bigint").alias("headcount_total"),
            F.avg("total").alias("headcount_avg"),
            F.count(F.lit(1)).alias("headcount_events"),
        )
    )
    ci = check_ins.groupBy(week_start(F.to_date("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("check_ins"),
        F.count_distinct("pco_person_id").alias("distinct_people"),
        F.count_if(F.col("kind") == "Regular").alias("regular_check_ins"),
        F.count_if(F.col("kind") == "Volunteer").alias("volunteer_check_ins"),
        F.count_if(F.col("is_one_time_guest")).alias("guest_check_ins"),
    )
    columns = [
        "headcount_total",
        "headcount_avg",
        "headcount_events",
        "check_ins",
        "distinct_people",
        "regular_check_ins",
        "volunteer_check_ins",
        "guest_check_ins",
    ]
    stacked = hc.unionByName(ci, allowMissingColumns=True)
    folded = stacked.groupBy("week_start").agg(*[F.max(c).alias(c) for c in columns])
    return folded.select(
        "week_start",
        *[F.col(c).cast("double" if c == "headcount_avg" else "bigint").alias(c) for c in columns],
    )


def activity_totals(headcounts: DataFrame, check_ins: DataFrame) -> DataFrame:
    """One row of network totals, from one pass over both record kinds (no join)."""
    rows = headcounts.select(
        F.lit(True).alias("_hc"), F.col("total"), F.lit(None).cast("string").alias("pco_person_id")
    ).unionByName(
        check_ins.select(F.lit(False).alias("_hc"), F.lit(None).cast("bigint").alias("total"), "pco_person_id")
    )
    return rows.agg(
        F.sum(F.when(F.col("_hc"), F.col("total"))).cast("bigint").alias("headcount_total"),
        F.count_if("_hc").cast("bigint").alias("headcount_events"),
        F.count_if(~F.col("_hc")).cast("bigint").alias("check_ins"),
        F.count_distinct(F.when(~F.col("_hc"), F.col("pco_person_id"))).cast("bigint").alias("distinct_people"),
    )


# What the published series of a village holds; reports read further columns of the gathering.
VILLAGE_TREND_COLUMNS = (
    "gathering_key village_id gathering_date attendee_count gathering_number previous_date previous_count "
    "days_since_previous attendee_change trailing_avg is_latest days_since_village_met differs_from_reported"
).split()


def village_trends(gathering_rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each gathering's place in its village's series (one partitioning, one sort)."""
    by_village = Window.partitionBy("village_id")
    ordered = by_village.orderBy("gathering_date", "gathering_key")
    trailing = ordered.rowsBetween(-3, 0)
    latest = F.max("gathering_date").over(by_village)
    prev_date = F.lag("gathering_date").over(ordered)
    prev_count = F.lag("attendee_count").over(ordered)
    return gathering_rows.select(
        "gathering_key",
        "village_id",
        "gathering_date",
        "attendee_count",
        F.row_number().over(ordered).cast("bigint").alias("gathering_number"),
        prev_date.alias("previous_date"),
        prev_count.alias("previous_count"),
        F.datediff("gathering_date", prev_date).cast("bigint").alias("days_since_previous"),
        (F.col("attendee_count") - prev_count).alias("attendee_change"),
        F.round(F.avg("attendee_count").over(trailing), 1).alias("trailing_avg"),
        (F.col("gathering_date") == latest).alias("is_latest"),
        F.datediff(_date(as_of), latest).cast("bigint").alias("days_since_village_met"),
        F.coalesce(
            F.col("reported_max").isNotNull() & (F.col("attendee_count") != F.col("reported_max")), F.lit(False)
        ).alias("differs_from_reported"),
        "eligible_count",
        "attendance_rate",
        "church_code",
        "week_start",
    )


def member_engagement(
    facts: DataFrame,
    chains: DataFrame,
    as_of: dt.date | str,
    watch: int = 2,
    drifting: int = 3,
    days: int = 28,
) -> DataFrame:
    """Per current member: eligibility, attendance, recent rate, miss streak and status.

    The miss streak counts rows after the latest attended one (all rows if never
    attended), computed with one window over (person, village) whose
    partitioning the following aggregate reuses.
    """
    since = F.date_sub(_date(as_of), days)
    group = Window.partitionBy("person_local_id", "village_id")
    last_hit = F.max(F.when(F.col("attended"), F.col("gathering_date"))).over(group)
    rows = facts.select("person_local_id", "village_id", "gathering_date", "attended").withColumn("_last_hit", last_hit)
    recent = F.col("gathering_date") >= since
    agg = rows.groupBy("person_local_id", "village_id").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if("attended").alias("attended"),
        F.count_if(recent).alias("_recent_rows"),
        F.count_if(recent & F.col("attended")).alias("_recent_hits"),
        F.min("gathering_date").alias("first_eligible"),
        F.max("gathering_date").alias("last_eligible"),
        F.max(F.when(F.col("attended"), F.col("gathering_date"))).alias("last_attended"),
        F.count_if(F.col("_last_hit").isNull() | (F.col("gathering_date") > F.col("_last_hit"))).alias("miss_streak"),
    )
    members = chains.filter("is_current").select("person_local_id", "village_id", "retired_date")
    joined = members.join(agg.withColumnRenamed("village_id", "_fact_village"), "person_local_id", "left")
    zero = F.lit(0).cast("bigint")
    eligible = F.coalesce(F.col("eligible").cast("bigint"), zero)
    attended = F.coalesce(F.col("attended").cast("bigint"), zero)
    streak = F.coalesce(F.col("miss_streak").cast("bigint"), zero)
    status = (
        F.when(F.col("retired_date").isNotNull(), "retired")
        .when(eligible == 0, "no_data")
        .when(streak >= drifting, "drifting")
        .when(streak >= watch, "watch")
        .otherwise("engaged")
    )
    return joined.select(
        "person_local_id",
        "village_id",
        eligible.alias("eligible"),
        attended.alias("attended"),
        (eligible - attended).alias("missed"),
        F.when(eligible > 0, attended / eligible).alias("attendance_rate"),
        F.when(F.col("_recent_rows") > 0, F.col("_recent_hits") / F.col("_recent_rows")).alias("recent_rate"),
        "first_eligible",
        "last_eligible",
        "last_attended",
        streak.alias("miss_streak"),
        status.alias("status"),
    )
