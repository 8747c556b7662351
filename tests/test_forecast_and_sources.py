"""Hand-worked cases for the reply forecast and the reviews of sources and platforms."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sendlens.plans import forecast, lead_sources, migration
from sendlens.sources.schemas import CUBE_SCHEMA

from .rows import accounts_df, leads_df, send, sends_df

AS_OF = dt.date(2025, 12, 29)


def test_forecast_scales_up_young_weeks(spark):
    old, young, younger = (AS_OF - dt.timedelta(d) for d in (35, 7, 3))

    def replied(name, day, delay, **more):
        """Two states of one send: without a reply, then with it."""
        later = dt.datetime.combine(day + dt.timedelta(delay), dt.time(9))
        return [send(name, send_date=day), send(name, send_date=day, has_human_reply=True, synced_at=later, **more)]

    rows = replied("a", old, 1) + replied("b", old, 2) + replied("c", old, 5) + replied("d", old, 20)
    rows += [send(f"none{i}", send_date=old) for i in range(6)]
    rows += replied("e", young, 1) + [send(f"y{i}", send_date=young) for i in range(3)]
    rows += [send(f"z{i}", send_date=younger) for i in range(4)]
    rows += replied("auto", young, 1, has_auto_reply=True)  # counts as a send only
    rows += replied("late", young, 8)  # its reply was synced after the forecast's day
    got = {r.send_week: r for r in forecast.reply_rate_forecast(sends_df(spark, rows), leads_df(spark), accounts_df(spark), AS_OF).collect()}
    settled, current = got[dt.date(2025, 11, 24)], got[dt.date(2025, 12, 22)]
    assert (settled.sends, settled.known_replies, settled.known_hrr_pct, settled.forecast_hrr_pct) == (10, 4, 40.0, 40.0)
    # At 7 days 3 of 4 replies have arrived, at 3 days 2 of 4: 6 sends * 0.75 + 4 sends * 0.5 = 6.5.
    assert (current.sends, current.known_replies, current.known_hrr_pct) == (10, 1, 10.0)
    assert math.isclose(current.forecast_hrr_pct, 100 / 6.5)


def test_forecast_without_settled_replies_is_null(spark):
    rows = [send("a", send_date=AS_OF - dt.timedelta(40)), send("b", send_date=AS_OF - dt.timedelta(2), has_human_reply=True)]
    got = forecast.reply_rate_forecast(sends_df(spark, rows), leads_df(spark), accounts_df(spark), AS_OF).collect()
    assert [r.forecast_hrr_pct for r in got] == [None, None]


def test_overlap_counts_recipients_once_per_pair(spark):
    at = dt.datetime(2025, 11, 1)
    leads = [(f"l{s}", s, None, None, at) for s in ("intent_vendor_a", "B", "b", "c")] + [("l0", None, None, None, at)]
    mailed = {
        "intent_vendor_a": ["Ann@x.example", " ann@X.example ", "ÉVA@x.example", "only@x.example", "", "  ", None],
        "B": ["ANN@x.example", "éva@x.example"],
        "b": ["ann@x.example", "b@x.example"],
        "c": ["c@x.example"],
    }
    pairs = [(f"l{s}", address) for s, found in mailed.items() for address in found] + [("l0", "ann@x.example")]
    rows = [send(f"s{i}", lead_id=lead, recipient_email=address) for i, (lead, address) in enumerate(pairs * 2)]
    got = lead_sources.source_overlap(sends_df(spark, rows), leads_df(spark, leads), accounts_df(spark)).collect()
    assert sorted(map(tuple, got)) == [
        ("B", "b", 2, 2, 1, 50.0, False),
        ("B", "intent_vendor_a", 2, 3, 2, 100.0, True),
        ("b", "intent_vendor_a", 2, 3, 1, 50.0, True),
    ]


def cube_rows(spark, rows, week=dt.date(2025, 12, 22)):
    """Cube rows from (source, platform, class, sends, opportunities)."""
    full = [(week, "intent", esp, kind, source, "saas", n, 0, 0, o, 0, 0.0, 0.0, 0.0, 0.0, None) for source, esp, kind, n, o in rows]
    return spark.createDataFrame(full, CUBE_SCHEMA)


def test_drag_with_ties_and_single_rows(spark):
    rows = [("s", "a", "business", 100, 1), ("s", "b", "business", 100, 1), ("s", None, None, 100, 7), ("alone", "a", "business", 50, 2), (None, "a", "x", 1, 0)]
    got = {(r.lead_source, r.sender_esp): r for r in lead_sources.source_drag(cube_rows(spark, rows)).collect()}
    assert [(got["s", e].rate_without_pct, got["s", e].drag_rank) for e in ("a", "b", None)] == [(4.0, 1), (4.0, 1), (1.0, 3)]
    assert {got["s", e].source_opp_rate_pct for e in ("a", "b", None)} == {3.0}
    alone = got["alone", "a"]
    assert (alone.opp_rate_pct, alone.source_opp_rate_pct, alone.rate_without_pct, alone.drag_rank) == (4.0, 4.0, None, 1)


def test_migration_compares_like_for_like(spark):
    rows = [
        ("s", "a", "business", 200, 2), ("s", "b", "business", 100, 10),
        (None, "a", None, 50, 1), (None, "b", None, 400, 4),
        ("t", "a", "business", 30, 0), ("t", "b", "business", 99, 9),  # too few sends on b
        ("u", "a", "business", 7, 7), ("u", None, "business", 500, 5),
    ]
    got = {(r.from_esp, r.to_esp): r for r in migration.sender_migration_impact(cube_rows(spark, rows)).collect()}
    assert set(got) == {("a", "b"), ("b", "a")}
    r = got["a", "b"]
    assert (r.from_sends, r.comparable_sends, r.actual_opps) == (287, 250, 3)
    margin = 2 * math.sqrt(200**2 * 0.1 * 0.9 / 100 + 50**2 * 0.01 * 0.99 / 400)
    assert (r.expected_opps, r.expected_low, r.expected_high) == pytest.approx((20.5, 20.5 - margin, 20.5 + margin))
    back = got["b", "a"]  # only the first segment has 100 sends on a
    assert (back.from_sends, back.comparable_sends, back.actual_opps, back.expected_opps) == (599, 100, 10, pytest.approx(1.0))
    assert back.expected_low == 0.0
