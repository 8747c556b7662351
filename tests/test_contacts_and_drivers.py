"""Contact pressure, drivers of reply rates and yield of lead deliveries: hand-worked and brute-force cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sendlens.operators.cube import CUBE_COLUMNS
from sendlens.operators.states import latest_state
from sendlens.plans import contacts, jobs, lead_sources, reply_drivers
from sendlens.sources.schemas import CUBE_SCHEMA

from .conftest import tables_dir
from .rows import accounts_df, leads_df, send, sends_df

DAY = dt.date(2025, 10, 6)


def day(n):
    return DAY + dt.timedelta(n)


def test_sends_after_a_reply_to_another_send(spark):
    known = lambda n: dt.datetime.combine(day(n), dt.time(9))
    reply = lambda name, n, **more: send(name, send_date=DAY, has_human_reply=True, synced_at=known(n), **more)
    rows = [
        reply("r1", 2), reply("r1", 5),  # known from the second day on, whatever later rows say
        reply("r2", 3, lead_id="lead-2", recipient_email=" PERSON@corp.example "),
        reply("auto", 1, has_auto_reply=True),
        send("same-day", send_date=day(2)),
        send("late", send_date=day(4)), send("late", send_date=day(4)),
        send("by-address", lead_id="lead-2", send_date=day(3)),
        send("stranger", lead_id="lead-2", recipient_email=None, send_date=day(3)),
        send("by-lead", lead_id="lead-2", recipient_email="", send_date=day(5)),
        send("r3", lead_id="lead-2", recipient_email="x@y.example", send_date=day(6), has_human_reply=True, synced_at=known(9)),
    ]
    got = contacts.sends_after_reply(sends_df(spark, rows), leads_df(spark), accounts_df(spark)).collect()
    assert {r.send_id: (r.reply_send_id, r.reply_known_at, r.days_late) for r in got} == {
        "late": ("r1", known(2), 2),
        "by-address": ("r1", known(2), 1),
        "by-lead": ("r2", known(3), 2),
        "r3": ("r2", known(3), 3),
    }
    assert len(got) == 4


def test_only_keeps_sends_by_their_latest_row(spark):
    at = lambda n: dt.datetime.combine(day(n), dt.time(9))
    rows = [
        send("replied", lead_id=None, synced_at=at(1)), send("replied", lead_id=None, has_human_reply=True, synced_at=at(2)),
        send("replied", has_human_reply=True, synced_at=at(3)),
        send("corrected", has_human_reply=True, synced_at=at(1)), send("corrected", synced_at=at(2)),
        send("silent"),
    ]
    got = latest_state(sends_df(spark, rows), ["lead_id", "has_human_reply"], first_reply=True, only=F.col("has_human_reply"))
    assert [tuple(r) for r in got.collect()] == [("replied", "lead-1", True, at(2))]


def test_company_saturation_counts_others_within_four_weeks(spark):
    at = dt.datetime(2025, 6, 1)
    leads = leads_df(spark, [(f"l{i}", "intent_vendor_a", None, None, at) for i in range(4)])
    mailed = [("l0", "a@Firm.example", 0), ("l1", "b@firm.example ", 28), ("l2", "c@firm.example", 29), ("l2", "c@firm.example", 30)]
    mailed += [("l3", "d@mail.firm.example", 30), ("l3", "d@gmail.com", 30), ("l3", "no address", 30), ("l3", None, 30), ("l3", "d@", 30)]
    rows = [send(f"s{i}", lead_id=lead, recipient_email=address, send_date=day(n)) for i, (lead, address, n) in enumerate(mailed)]
    got = contacts.company_saturation(sends_df(spark, rows), leads, accounts_df(spark)).collect()
    # The send of day 28 has one before it; those of days 29 and 30 only that of day 28.
    assert sorted((r.prior_sends, r.sends) for r in got) == [(0, 2), (1, 3)]


def test_yield_counts_every_lead_once(spark):
    at = dt.datetime(2025, 10, 12, 23)
    leads = leads_df(spark, [("a", "v", None, None, at), ("b", "v", None, None, at), ("c", "v", None, None, at), ("d", None, None, None, at)])
    rows = [send("1", lead_id="a", has_human_reply=True), send("2", lead_id="a", has_opportunity=True), send("3", lead_id="b")]
    rows += [send("4", lead_id="c", is_warmup=True), send("5", lead_id="c", sender_account_id="unknown"), send("6", lead_id=None)]
    got = lead_sources.lead_batch_yield(sends_df(spark, rows), leads, accounts_df(spark)).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("v", DAY, "prospecting", 3, 2, 1, 1, 1, 50.0, 50.0),
        (None, DAY, "prospecting", 1, 0, 1, 0, 0, None, None),
    ]


def cube_rows(spark, rows):
    """Cube rows from (week, source, sends, replies)."""
    full = [(week, "intent", "a", "business", source, "saas", n, h, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, None) for week, source, n, h in rows]
    return spark.createDataFrame(full, CUBE_SCHEMA).select(*CUBE_COLUMNS)


def test_drivers_add_up_to_the_change(spark):
    rows = [(day(0), "s", 100, 10), (day(0), None, 100, 2), (day(7), "s", 50, 10), (day(7), "new", 150, 3), (day(21), "s", 9, 9)]
    got = reply_drivers.rate_change_drivers(cube_rows(spark, rows)).collect()
    assert {(r.send_week, r.lead_source, r.sends_before, r.sends) for r in got} == {
        (day(7), "s", 100, 50), (day(7), None, 100, 0), (day(7), "new", 0, 150)
    }
    assert sum(r.mix_effect + r.rate_effect for r in got) == pytest.approx(100 * (13 / 200 - 12 / 200))
    steady = next(r for r in got if r.lead_source == "s")
    assert steady.rate_effect == pytest.approx(100 * 0.1 * (0.5 + 0.25) / 2)


def test_resilience_tells_trends_from_scatter(spark):
    series = {
        "falling": [100, 90, 80, 70, 60, 50, 40, 30], "rising": [30, 40, 50, 60, 70, 80, 90, 100], "wild": [20, 120, 20, 120, 120, 20, 120, 20],
        "steady": [50, 52, 49, 50, 51, 50, 49, 50], "short": [9, 8, 7], "silent": [0] * 8, "certain": [1000] * 8,
    }
    rows = [(day(7 * k), source, 1000, h) for source, found in series.items() for k, h in enumerate(found)]
    got = {r.lead_source: r for r in reply_drivers.source_resilience(cube_rows(spark, rows)).collect()}
    assert {s: r.status for s, r in got.items()} == {
        "falling": "degrading", "rising": "improving", "wild": "volatile", "steady": "steady", "short": "grace", "silent": "grace", "certain": "grace"
    }
    assert (got["falling"].weekly_change, got["falling"].noise_ratio) == pytest.approx((-1.0, 0.0), abs=1e-9)
    assert got["silent"].trend_score is None and got["short"].weeks == 3


def test_findings_equal_a_search_by_hand(spark):
    cube = jobs.build_cube(spark, tables_dir("sf0.1"))
    sums, whole = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    dims = reply_drivers.PATTERN_DIMENSIONS
    for row in cube.where("send_week <= '2025-12-15'").collect():
        for k in range(5):
            for some in combinations(dims, k):
                key = (row.cohort_type, "+".join(some), *(row[d] if d in some else None for d in dims))
                for held in (sums[key] if k else whole[row.cohort_type],):
                    held[0] += row.sends
                    held[1] += row.human_replies
    tested = defaultdict(list)
    for key, (n, h) in sums.items():
        total, replies = whole[key[0]]
        p = replies / total
        if n * p >= 10 and (total - n) * p >= 10 and p < 1:
            z = (h / n - (replies - h) / (total - n)) / math.sqrt(p * (1 - p) * (1 / n + 1 / (total - n)))
            tested[key[0]].append((math.erfc(abs(z) / math.sqrt(2)), key, z))
    want = {}
    for found in tested.values():
        found.sort(key=lambda f: f[0])
        last = max((i for i, f in enumerate(found, 1) if f[0] <= 0.05 * i / len(found)), default=0)
        want |= {key: z for _, key, z in found[:last]}
    got = {(r.cohort_type, r.dimensions, *(r[d] for d in dims)): r.z for r in reply_drivers.pattern_findings(cube).collect()}
    assert want and got == pytest.approx(want)
