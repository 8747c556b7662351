"""Every check passes on clean input and fires on its own fault (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sendlens.operators.cube import build_cube
from sendlens.plans import checks, report

from .rows import accounts_df, leads_df, send, sends_df

WEEK = dt.date(2025, 12, 8)


def clean_rows():
    days = [WEEK + dt.timedelta(days=i) for i in range(5)]
    rows = []
    for i, day in enumerate(days):
        rows.append(send(f"i{i}", lead_id="lead-1", send_date=day, has_human_reply=i == 0, has_opportunity=i == 1))
        rows.append(send(f"p{i}", lead_id="lead-2", send_date=day, recipient_email="x@gmail.com"))
    rows.append(send("w1", is_warmup=True))
    rows.append(send("t1", is_internal_test=True, send_status="failed"))
    return rows


def build(spark, rows, leads=None):
    log = sends_df(spark, rows)
    lead_table = leads_df(spark, leads)
    cube = build_cube(log, lead_table, accounts_df(spark))
    return log, lead_table, cube, checks.source_daily_totals(log)


def all_results(spark, rows, leads=None, cube=None):
    log, lead_table, built, source = build(spark, rows, leads)
    cube = built if cube is None else cube
    found = checks.all_checks(cube, source, log, lead_table)
    as_of = dt.date(2025, 12, 29)
    found["check_date_coverage"] = checks.check_date_coverage(cube, source, as_of=as_of)
    found["check_window_total"] = checks.check_window_total(cube, source, WEEK, WEEK + dt.timedelta(days=6))
    found["check_window_cohort_split"] = checks.check_window_cohort_split(cube, WEEK, WEEK + dt.timedelta(days=6))
    found["check_industry_coverage"] = checks.check_industry_coverage(cube, max_other=0.5)
    return {name: df.count() for name, df in found.items()}


def test_clean_input_passes_every_check(spark):
    assert all_results(spark, clean_rows()) == {name: 0 for name in checks.SUITE_ORDER}


def _fires(spark, name, rows=None, leads=None, cube_change=None):
    rows = rows or clean_rows()
    cube = None
    if cube_change is not None:
        _, _, built, _ = build(spark, rows, leads)
        cube = cube_change(built)
    results = all_results(spark, rows, leads, cube)
    assert results[name] > 0, results


def test_orphan_send_breaks_totals(spark):
    rows = clean_rows() + [send("o1", lead_id="nobody", send_date=WEEK)]
    for name in ("check_total_sends", "check_window_total", "check_outcome_totals"):
        _fires(spark, name, rows=rows)


@pytest.mark.parametrize("bad", [None, "unknown"])
def test_bad_cohort(spark, bad):
    def change(c):
        hit = F.col("lead_source") == "intent_vendor_a"
        return c.withColumn("cohort_type", F.when(hit, F.lit(bad)).otherwise(F.col("cohort_type")))

    for name in ("check_cohort_split", "check_cohort_domain", "check_window_cohort_split"):
        _fires(spark, name, cube_change=change)


def test_bad_recipient_class(spark):
    _fires(spark, "check_recipient_domain", cube_change=lambda c: c.withColumn("recipient_class", F.lit("unknown")))


def test_reused_send_id(spark):
    rows = clean_rows() + [send("i0", lead_id="lead-2", send_date=WEEK - dt.timedelta(days=3), send_status="failed", synced_at=dt.datetime(2025, 12, 20))]
    _fires(spark, "check_duplicate_sends", rows=rows)


def test_missing_week(spark):
    _fires(spark, "check_date_coverage", cube_change=lambda c: c.where(F.col("send_week") != F.lit(WEEK)))


def test_warmup_leak(spark):
    def leak(cube):
        extra = cube.limit(1).withColumn("sends", F.lit(100).cast("bigint"))
        return cube.unionByName(extra)

    _fires(spark, "check_warmup_excluded", cube_change=leak)


def test_rate_out_of_bounds(spark):
    _fires(spark, "check_rate_bounds", cube_change=lambda c: c.withColumn("human_replies", F.col("sends") + 1))


def test_industry_share_is_strict(spark):
    _, _, cube, _ = build(spark, clean_rows())
    share = cube.groupBy().agg(F.sum(F.when(F.col("industry") == "other", F.col("sends")).otherwise(0)) / F.sum("sends")).first()[0]
    assert checks.check_industry_coverage(cube, max_other=share).count() == 0
    assert checks.check_industry_coverage(cube, max_other=share - 0.01).count() == 1


def test_unmapped_recent_source(spark):
    leads = [
        ("lead-1", "intent_vendor_a", "saas", "intent", dt.datetime(2025, 11, 1)),
        ("lead-2", "prospecting_platform_a", "legal", "prospecting", dt.datetime(2025, 11, 1)),
        ("lead-3", "new_vendor", "legal", "prospecting", dt.datetime(2025, 12, 1)),
        ("lead-4", None, "legal", None, dt.datetime(2025, 12, 1)),
        ("lead-5", "old_vendor", "legal", None, dt.datetime(2024, 1, 1)),
    ]
    log, lead_table, _, _ = build(spark, clean_rows(), leads)
    found = {r.lead_source_raw for r in checks.check_source_mapping(lead_table).collect()}
    assert found == {"new_vendor", None}


def test_gate_stops_at_first_failure(spark):
    rows = clean_rows() + [send("o1", lead_id="nobody", send_date=WEEK)]
    log, _, cube, source = build(spark, rows)
    result = report.run_gate(report.publication_checks(cube, source, WEEK, WEEK + dt.timedelta(days=6)))
    assert (result.passed, result.first_failed_check, result.checks_run) == (False, "check_window_total", 1)
    with pytest.raises(report.ReconciliationError):
        report.enforce_gate(report.publication_checks(cube, source, WEEK, WEEK + dt.timedelta(days=6)))


WEEK_END = WEEK + dt.timedelta(days=6)


def test_mismatch_stops_the_report_and_leaves_earlier_ones(spark, scratch, monkeypatch):
    log = sends_df(spark, clean_rows())
    first = report.weekly_report(log, leads_df(spark), accounts_df(spark), WEEK, WEEK_END, f"{scratch}/report")
    before = first.count()
    build = report.build_cube
    monkeypatch.setattr(report, "build_cube", lambda *a: build(*a).limit(1))  # a cube that lost rows
    with pytest.raises(report.ReconciliationError):
        report.weekly_report(log, leads_df(spark), accounts_df(spark), WEEK, WEEK_END, f"{scratch}/report")
    assert len(os.listdir(f"{scratch}/report")) == 1
    assert first.count() == before > 0


def test_report_holds_every_section_and_counts_unmatched_sends(spark, scratch):
    rows = clean_rows() + [send("o1", lead_id="nobody", send_date=WEEK), send("o2", lead_id=None, send_date=WEEK)]
    log = sends_df(spark, rows)
    # The window begins and ends midweek and shrinks to the one whole week inside it.
    start, end = WEEK - dt.timedelta(days=3), WEEK_END + dt.timedelta(days=2)
    table = report.weekly_report(log, leads_df(spark), accounts_df(spark), start, end, f"{scratch}/report")
    found = table.collect()
    assert {r.section for r in found} >= {"reconciliation", "portfolio_snapshot", "cohort_split", "weekly_trend", "source_breakdown"}
    totals = {r.measure: r.value for r in found if r.section == "reconciliation"}
    assert totals["unmatched_sends"] == 2
    assert totals["source_sends"] == totals["cube_sends"] + 2
    assert {r.send_week for r in found if r.section == "weekly_trend"} == {WEEK}
    snapshot = {r.measure: r.value for r in found if r.section == "portfolio_snapshot"}
    assert snapshot["sends"] == totals["cube_sends"]


def test_active_only_suite_reconciles_like_with_like(spark):
    rows = clean_rows() + [send("x1", sender_account_id="acct-2", send_date=WEEK)]
    log = sends_df(spark, rows)
    both = checks.reconciliation_suite(log, leads_df(spark), accounts_df(spark), active_only=True)
    failed = {r.check_name for r in both.where(~F.col("passed")).collect()}
    assert "check_total_sends" not in failed and "check_outcome_totals" not in failed
    mixed = checks.check_total_sends(
        build_cube(log, leads_df(spark), accounts_df(spark), active_only=True), checks.source_daily_totals(log)
    )
    assert mixed.count() == 1


def test_full_gate_stops_at_reused_send_id_before_window_checks(spark, scratch):
    rows = clean_rows() + [send("i0", lead_id="lead-2", send_date=WEEK - dt.timedelta(days=3), send_status="failed", synced_at=dt.datetime(2025, 12, 20))]
    log = sends_df(spark, rows)
    _, _, cube, source = build(spark, rows)
    gate = report.full_gate_for(log, leads_df(spark))
    with pytest.raises(report.ReconciliationError, match="check_"):
        report.enforce_gate(gate(cube, source, WEEK, WEEK_END))
    _, _, cube, source = build(spark, clean_rows())
    clean_gate = report.full_gate_for(sends_df(spark, clean_rows()), leads_df(spark))
    assert report.run_gate(clean_gate(cube, source, WEEK, WEEK + dt.timedelta(days=6))).passed
