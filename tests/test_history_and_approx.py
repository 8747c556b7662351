"""Backtests against brute force, approximations against exact values, history laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sendlens.config import CELL
from sendlens.operators.cube import build_cube, sum_counts
from sendlens.operators.enrich import enriched_sends
from sendlens.operators.states import current_sends
from sendlens.plans import approx, history
from sendlens.sources import read_source_tables

from .rows import send, sends_df
from .conftest import assert_same_rows, normalized, tables_dir


def _tables(spark, scale="sf0.1"):
    return read_source_tables(spark, tables_dir(scale))


def test_backtest_one_pass_equals_rebuild_per_cutoff(spark):
    t = _tables(spark)
    first, last = dt.date(2025, 9, 1), dt.date(2025, 12, 29)
    fast = history.alert_backtest(t.sends, t.leads, t.accounts, first, last, min_sends=20)
    slow = history.alert_backtest_by_rebuild(t.sends, t.leads, t.accounts, first, last, min_sends=20)
    got = normalized(tuple(r) for r in fast.collect())
    want = normalized(tuple(r) for r in slow.collect())
    assert got == want
    assert len(got) > 0


def test_backtest_matches_reference_sql(spark):
    t = _tables(spark)
    folder = tables_dir("sf0.1")
    first, last = dt.date(2025, 10, 6), dt.date(2025, 12, 29)
    fast = history.alert_backtest(t.sends, t.leads, t.accounts, first, last, min_sends=20)
    assert assert_same_rows(fast, history.alert_backtest_sql(20, first, last), folder) > 0


def test_cubes_at_cutoffs_equal_cubes_as_of_sync(spark):
    t = _tables(spark, "odd")
    cutoff = dt.date(2025, 11, 3)
    many = history.cubes_at_cutoffs(t.sends, t.leads, t.accounts, dt.date(2025, 10, 6), cutoff)
    at = many.where(F.col("as_of") == F.lit(cutoff)).drop("as_of")
    direct = history.cube_as_of_sync(t.sends, t.leads, t.accounts, dt.datetime(2025, 11, 3))
    assert normalized(map(tuple, at.collect())) == normalized(map(tuple, direct.collect()))


def test_cube_as_of_latest_sync_equals_cube(spark):
    t = _tables(spark, "odd")
    late = history.cube_as_of_sync(t.sends, t.leads, t.accounts, dt.datetime(2026, 1, 1))
    now = build_cube(t.sends, t.leads, t.accounts)
    assert normalized(map(tuple, late.collect())) == normalized(map(tuple, now.collect()))


def test_open_states_equal_current_sends(spark):
    t = _tables(spark, "odd")
    hist = history.send_state_history(t.sends)
    open_states = hist.where(F.col("valid_to").isNull()).drop("valid_from", "valid_to")
    cur = current_sends(t.sends).drop("synced_at")
    assert normalized(map(tuple, open_states.collect())) == normalized(map(tuple, cur.collect()))
    overlaps = hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
    assert overlaps.count() == 0


def test_append_history_equals_full_rebuild(spark):
    t = _tables(spark, "odd")
    cut = dt.datetime(2025, 11, 1)
    before = t.sends.where(F.col("synced_at") <= F.lit(cut))
    after = t.sends.where(F.col("synced_at") > F.lit(cut))
    incremental = history.append_history(history.send_state_history(before), before, after)
    full = history.send_state_history(t.sends)
    assert normalized(map(tuple, incremental.collect())) == normalized(map(tuple, full.collect()))


def test_late_row_between_unchanged_states(spark):
    """The latest state stays right when a late row falls between two equal ones."""
    rows = [send("s", synced_at=dt.datetime(2025, 12, d), is_bounced=False) for d in (1, 5)]
    late = [send("s", synced_at=dt.datetime(2025, 12, 3), is_bounced=True)]
    log, batch = sends_df(spark, rows), sends_df(spark, late)
    got = history.append_history(history.send_state_history(log), log, batch).orderBy("valid_from").collect()
    assert [(r.is_bounced, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [(False, 1, 3), (True, 3, 5), (False, 5, None)]


def test_leads_reached_within_five_percent(spark):
    t = _tables(spark)
    enriched = enriched_sends(t.sends, t.leads, t.accounts)
    est = approx.approx_leads_reached(enriched)
    exact = enriched.groupBy("cohort_type", "sender_esp", "send_week").agg(
        F.count_distinct("lead_id").alias("exact")
    )
    keys = ["cohort_type", "sender_esp", "send_week"]
    cond = [est[k].eqNullSafe(exact[k]) for k in keys]
    joined = est.join(exact, cond).select((F.abs(F.col("leads_reached") - F.col("exact")) / F.col("exact")).alias("err"))
    errs = [r.err for r in joined.collect()]
    assert len(errs) == est.count() > 0
    assert sum(e > 0.05 for e in errs) <= len(errs) / 20


def test_quantiles_within_one_percent_rank(spark):
    t = _tables(spark)
    cube = build_cube(t.sends, t.leads, t.accounts)
    got = {r.cohort_type: r for r in approx.approx_cell_hrr_quantiles(cube, min_sends=20).collect()}
    weekly = sum_counts(cube, [*CELL, "send_week"], ["sends", "human_replies"]).where(F.col("sends") >= 20)
    rates = {}
    for r in weekly.collect():
        rates.setdefault(r.cohort_type, []).append(100.0 * r.human_replies / r.sends)
    assert set(got) == set(rates)
    for cohort, values in rates.items():
        values.sort()
        n = len(values)
        assert got[cohort].cell_weeks == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= getattr(got[cohort], col) <= hi


def test_one_pass_restatement_equals_two_cubes(spark):
    for scale in ("odd", "sf0.01"):
        t = _tables(spark, scale)
        cut = dt.datetime(2025, 11, 17, 6)
        two = history.late_data_restatement(
            history.cube_as_of_sync(t.sends, t.leads, t.accounts, cut), build_cube(t.sends, t.leads, t.accounts)
        )
        one = history.restatement_from_log(t.sends, t.leads, t.accounts, cut)
        assert normalized(map(tuple, one.collect())) == normalized(map(tuple, two.collect()))


def test_sync_cut_does_not_depend_on_session_time_zone(spark):
    t = _tables(spark, "sf0.01")
    cut = dt.datetime(2025, 11, 3, 6, 30)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(normalized(map(tuple, history.cube_as_of_sync(t.sends, t.leads, t.accounts, cut).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
