"""Drift forecast: which current members will be on a miss streak within four weeks.

Member-level attendance is cut into 28-day periods counted back from the
as-of date.  For every (member, village) the running state after each
gathering (eligible, attended, miss streak, days since last attendance) comes
from one window over that member's own rows, and the state at the end of each
period is the period's last row.  A training example is a period's state for a
member not yet drifting, labelled by whether the member is drifting at the end
of the next period.  A logistic regression (Spark ML, trained on the cluster)
learns from all past periods; the latest state of every current member is then
scored.  Nothing here joins members to a list of dates: every step is a window
or an aggregate over the member's own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from congregate.session import checkpoint_root

PERIOD_DAYS = 28
FEATURES = ["eligible", "attended", "rate", "miss_streak", "days_since_attended", "period_rate"]


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def period_states(facts: DataFrame, as_of: dt.date | str, drifting: int = 3) -> DataFrame:
    """State of each (member, village) at the end of every 28-day period in which it had a gathering.

    ``period`` 0 ends on the as-of date, 1 ends 28 days earlier, and so on.
    ``drifting_next`` tells whether the member is drifting exactly one period
    later; a period without a gathering leaves the state as it was.
    """
    end = _date(as_of)
    rows = facts.filter(F.col("gathering_date") <= end).select(
        "person_local_id", "village_id", "gathering_date", F.col("attended").cast("int").alias("hit")
    )
    member = Window.partitionBy("person_local_id", "village_id")
    running = member.orderBy("gathering_date").rowsBetween(Window.unboundedPreceding, 0)
    last_hit = F.max(F.when(F.col("hit") == 1, F.col("gathering_date"))).over(running)
    with_state = rows.select(
        "person_local_id",
        "village_id",
        "gathering_date",
        F.floor(F.datediff(end, F.col("gathering_date")) / PERIOD_DAYS).cast("int").alias("period"),
        F.count(F.lit(1)).over(running).alias("eligible"),
        F.sum("hit").over(running).alias("attended"),
        last_hit.alias("last_hit"),
        F.col("hit"),
    )
    # Misses since the last hit: rows so far minus rows up to and including the last hit.
    with_state = with_state.withColumn(
        "_hit_rows", F.max(F.when(F.col("hit") == 1, F.col("eligible"))).over(running)
    ).withColumn("miss_streak", F.col("eligible") - F.coalesce(F.col("_hit_rows"), F.lit(0)))
    period_end = F.date_sub(end, F.col("period") * PERIOD_DAYS)
    states = (
        with_state.groupBy("person_local_id", "village_id", "period")
        .agg(
            F.max_by(
                F.struct("eligible", "attended", "miss_streak", "last_hit"), F.col("gathering_date")
            ).alias("s"),
            F.count(F.lit(1)).alias("period_rows"),
            F.sum("hit").alias("period_hits"),
        )
        .select(
            "person_local_id",
            "village_id",
            "period",
            F.col("s.eligible").cast("double").alias("eligible"),
            F.col("s.attended").cast("double").alias("attended"),
            (F.col("s.attended") / F.col("s.eligible")).alias("rate"),
            F.col("s.miss_streak").cast("double").alias("miss_streak"),
            F.coalesce(F.datediff(period_end, F.col("s.last_hit")), F.lit(365)).cast("double").alias(
                "days_since_attended"
            ),
            (F.col("period_hits") / F.col("period_rows")).alias("period_rate"),
        )
    )
    # Periods count backwards, so one period later is the number before.
    later = Window.partitionBy("person_local_id", "village_id").orderBy("period").rangeBetween(-1, -1)
    next_streak = F.max("miss_streak").over(later)
    return states.withColumn(
        "drifting_next", (F.coalesce(next_streak, F.col("miss_streak")) >= drifting).cast("double")
    )


def _model(max_iter: int = 50) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="drifting_next", maxIter=max_iter, regParam=0.01),
        ]
    )


def drift_forecast(
    facts: DataFrame, chains: DataFrame, as_of: dt.date | str, drifting: int = 3, threshold: float = 0.5
) -> DataFrame:
    """Probability that each current, unretired member not yet drifting is drifting four weeks on."""
    checkpoint_root(facts.sparkSession)
    states = period_states(facts, as_of, drifting).checkpoint()
    train = states.filter((F.col("period") >= 1) & (F.col("miss_streak") < drifting))
    model = _model().fit(train)
    members = chains.filter(F.col("is_current") & F.col("retired_date").isNull()).select("person_local_id")
    latest = (
        states.groupBy("person_local_id", "village_id")
        .agg(F.min_by(F.struct(*FEATURES), F.col("period")).alias("f"), F.min("period").alias("period"))
        .select("person_local_id", "village_id", "period", *[F.col(f"f.{c}").alias(c) for c in FEATURES])
        .filter(F.col("miss_streak") < drifting)
        .join(members, "person_local_id", "left_semi")
    )
    scored = model.transform(latest)
    probability = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "person_local_id",
        "village_id",
        F.col("miss_streak").cast("bigint").alias("miss_streak"),
        F.col("period").cast("bigint").alias("periods_since_seen"),
        probability.alias("drift_probability"),
        (probability >= threshold).alias("predicted_drifting"),
    )


def held_out_auc(facts: DataFrame, as_of: dt.date | str, drifting: int = 3) -> tuple[float, float, int]:
    """Area under ROC on the most recent labelled period, training on the periods before it.

    Returned for the model and for ranking members by their current streak alone, with the rows scored.
    """
    checkpoint_root(facts.sparkSession)
    states = period_states(facts, as_of, drifting).filter(F.col("miss_streak") < drifting).checkpoint()
    model = _model().fit(states.filter(F.col("period") >= 2))
    test = model.transform(states.filter(F.col("period") == 1))
    by_model = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="drifting_next")
    by_streak = BinaryClassificationEvaluator(rawPredictionCol="miss_streak", labelCol="drifting_next")
    return by_model.evaluate(test), by_streak.evaluate(test), test.count()
