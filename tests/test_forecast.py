import os

from congregate.plans import forecast
from congregate.plans.warehouse import Warehouse


def test_forecast_beats_chance_on_held_out_period(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    auc, by_streak, n = forecast.held_out_auc(wh.attendance_facts, wh.attendance_as_of())
    assert n > 50
    assert auc > 0.6
    assert auc > by_streak - 0.02


def test_label_is_the_state_one_period_later(spark):
    # Misses in a row at the end of periods 3 to 0 (28 days each, newest last): 0, 4, 8, 0; nothing in period 5.
    met = [("2026-01-05", 1)]
    met += [("2026-03-02", 1)] + [(f"2026-03-{d:02d}", 0) for d in (9, 10, 16, 23)]
    met += [(f"2026-04-{d:02d}", 0) for d in (6, 13, 14, 20)] + [("2026-05-11", 1)]
    facts = spark.createDataFrame([("p", "v", d, a) for d, a in met], "person_local_id string, village_id string, d string, attended int")
    facts = facts.selectExpr("person_local_id", "village_id", "cast(d as date) gathering_date", "attended")
    rows = {r.period: r for r in forecast.period_states(facts, "2026-05-24").collect()}
    assert {p: r.miss_streak for p, r in rows.items()} == {4: 0, 2: 4, 1: 8, 0: 0}
    assert {p: r.drifting_next for p, r in rows.items() if p} == {4: 0, 2: 1, 1: 0}


def test_forecast_scores_current_members(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    out = forecast.drift_forecast(wh.attendance_facts, wh.roster_chains, wh.attendance_as_of())
    rows = out.collect()
    assert rows
    assert all(0.0 <= r["drift_probability"] <= 1.0 for r in rows)
    assert all(r["miss_streak"] < 3 for r in rows)
    current = {r["person_local_id"] for r in wh.roster_chains.filter("is_current AND retired_date IS NULL").collect()}
    assert {r["person_local_id"] for r in rows} <= current
