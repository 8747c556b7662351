"""Classification, eligibility, counting and rounding rules on hand-built edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendlens.functions import classify
from sendlens.functions.rates import emails_per_opp, pct
from sendlens.operators.cube import build_cube, rollup_metrics
from sendlens.operators.enrich import eligible_sends
from sendlens.operators.states import current_sends
from sendlens.plans import analyses
from sendlens.plans.monitoring import sends_per_arm
from sendlens.plans.report import full_weeks

from .rows import accounts_df, leads_df, send, sends_df


@pytest.mark.parametrize(
    "email, mx, expected",
    [
        ("A@GMAIL.COM", "microsoft", "gmail_personal"),
        ("a@outlook.com", "microsoft", "personal"),
        ("b@Yahoo.Com", None, "personal"),
        ("a@mail.gmail.com", "google", "gmail_workspace_business"),
        ("a@gmail.com ", "Google", "business"),
        (None, "microsoft", "ms_m365_business"),
        (None, None, "business"),
        ("jörg@gmail.com", "other", "gmail_personal"),
    ],
)
def test_recipient_class(spark, email, mx, expected):
    df = spark.createDataFrame([(email, mx)], "recipient_email string, recipient_mx_provider string")
    assert df.select(classify.recipient_class()).first()[0] == expected


@pytest.mark.parametrize(
    "source, cohort", [("intent_vendor_b", "intent"), (None, "prospecting"), ("Intent_Vendor_A", "prospecting"), ("intent_vendor_b ", "prospecting")]
)
def test_cohort(spark, source, cohort):
    df = spark.createDataFrame([(source,)], "lead_source_raw string")
    assert df.select(classify.cohort_type()).first()[0] == cohort


@pytest.mark.parametrize(
    "raw, vertical", [("saas", "tech_it"), ("SaaS", "other"), (" legal", "other"), (None, "other"), ("trucking", "transport_logistics")]
)
def test_industry(spark, raw, vertical):
    df = spark.createDataFrame([(raw,)], "industry_raw string")
    assert df.select(classify.industry()).first()[0] == vertical


def test_weeks_are_mondays_and_iso_weeks(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 5),), (dt.date(2024, 12, 30),)], "send_date date")
    rows = df.select(classify.send_week().alias("w"), classify.send_year().alias("y"), classify.send_iso_week().alias("i")).collect()
    assert {r.w for r in rows} == {dt.date(2024, 12, 30)}
    assert (rows[2].y, rows[2].i) == (2024, 1)


def test_latest_row_decides_eligibility(spark):
    rows = [
        send("s1", send_status="sent", synced_at=dt.datetime(2025, 12, 1, 9)),
        send("s1", send_status="failed", synced_at=dt.datetime(2025, 12, 2, 9)),
        send("s2", send_status="queued", synced_at=dt.datetime(2025, 12, 1, 9)),
        send("s2", send_status="sent", synced_at=dt.datetime(2025, 12, 3, 9)),
        send("s3", is_warmup=None),
        send("s4", send_status=None),
        send("s5"),
        send("s5"),
    ]
    kept = {r.send_id for r in eligible_sends(sends_df(spark, rows)).collect()}
    assert kept == {"s2", "s5"}
    assert current_sends(sends_df(spark, rows)).count() == 5


def test_reply_counting(spark):
    rows = [
        send("s1", has_human_reply=True, has_auto_reply=True),
        send("s2", has_human_reply=True, has_auto_reply=None),
        send("s3", has_human_reply=True, has_auto_reply=False, has_opportunity=True),
        send("s4", has_opportunity=None, is_bounced=True),
    ]
    cube = build_cube(sends_df(spark, rows), leads_df(spark), accounts_df(spark))
    r = cube.first()
    assert (r.sends, r.human_replies, r.auto_replies, r.opportunities, r.bounces) == (4, 1, 1, 1, 1)
    assert (r.hrr_pct, r.auto_rr_pct, r.opp_rate_pct, r.bounce_rate_pct, r.emails_per_opp) == (25.0, 25.0, 25.0, 25.0, 4)


def test_unmatched_and_null_ids_drop_out(spark):
    rows = [send("s1"), send("s2", lead_id=None), send("s3", lead_id="nobody"), send("s4", sender_account_id="ghost")]
    cube = build_cube(sends_df(spark, rows), leads_df(spark), accounts_df(spark))
    assert cube.agg(F.sum("sends")).first()[0] == 1


def test_exact_half_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(1, 128, 5, 2), (0, 5, 5, 0), (1, 3, 7, 2)], "n long, d long, s long, o long")
    got = df.select(pct("n", "d", 4).alias("r"), emails_per_opp("s", "o").alias("e")).collect()
    assert [g.r for g in got] == [0.7813, 0.0, 33.3333]
    assert [g.e for g in got] == [3, None, 4]


def _weekly_cube(spark, weekly):
    """A cube of one cell with the given (week, sends, human replies) rows."""
    rows = [
        (w, "intent", "platform_a", "business", "intent_vendor_a", "tech_it", s, h, 0, 0, 0, None, None, None, None, None)
        for w, s, h in weekly
    ]
    from sendlens.sources.schemas import CUBE_SCHEMA

    return spark.createDataFrame(rows, CUBE_SCHEMA)


def test_source_decay_skips_guarded_weeks(spark):
    w = [dt.date(2025, 11, 3), dt.date(2025, 11, 10), dt.date(2025, 11, 17)]
    cube = _weekly_cube(spark, [(w[0], 100, 10), (w[1], 5, 1), (w[2], 100, 5)])
    got = {r.send_week: r for r in analyses.source_decay(cube, min_sends=50).collect()}
    assert set(got) == {w[0], w[2]}
    assert got[w[2]].prev_week_hrr == 10.0 and got[w[2]].wow_change_pct == -50.0


@pytest.mark.parametrize("weeks, present", [(5, False), (6, True)])
def test_cell_variance_needs_min_weeks(spark, weeks, present):
    start = dt.date(2025, 10, 6)
    cube = _weekly_cube(spark, [(start + dt.timedelta(days=7 * i), 100, i + 1) for i in range(weeks)])
    assert (analyses.cell_variance(cube, min_sends=50).count() == 1) is present


def test_sample_size_reference_value():
    assert sends_per_arm(0.005) == 85859
    assert sends_per_arm(0.0) is None


def test_windows_shrink_to_whole_weeks():
    monday, sunday = dt.date(2025, 12, 1), dt.date(2025, 12, 21)
    assert full_weeks(monday, sunday) == (monday, sunday)
    assert full_weeks(dt.date(2025, 11, 26), dt.date(2025, 12, 24)) == (monday, sunday)
    assert full_weeks(dt.date(2025, 12, 2), dt.date(2025, 12, 20)) == (dt.date(2025, 12, 8), dt.date(2025, 12, 14))
    first, last = full_weeks(dt.date(2025, 12, 3), dt.date(2025, 12, 12))
    assert first > last  # no whole week


def test_rolled_up_rates_come_from_summed_counts(spark):
    rows = [send("a", has_human_reply=True), send("b"), send("c", lead_id="lead-2"), send("d", recipient_mx_provider="google")]
    cube = build_cube(sends_df(spark, rows), leads_df(spark), accounts_df(spark))
    by_cohort = {r.cohort_type: r for r in rollup_metrics(cube, ["cohort_type"]).collect()}
    assert {c: (r.sends, r.human_replies, r.hrr_pct) for c, r in by_cohort.items()} == {"intent": (3, 1, 33.3333), "prospecting": (1, 0, 0.0)}
    (whole,) = rollup_metrics(cube, []).collect()
    assert (whole.sends, whole.hrr_pct, whole.emails_per_opp) == (4, 25.0, None)
