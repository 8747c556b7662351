"""Accounting for sends: outcomes by current state, and whole rows of unmatched sends only."""

from __future__ import annotations

import datetime as dt

from sendlens.plans import accounting
from sendlens.sources.schemas import SEND_LOG_COLUMNS

from .rows import accounts_df, leads_df, send, sends_df


def test_only_unmatched_sends_carry_their_whole_row(spark, scratch):
    later = dt.datetime(2025, 12, 9)
    rows = [
        send("matched"), send("found", lead_id="lost"), send("found", synced_at=later),
        send("no-lead", lead_id=None), send("lost", synced_at=dt.datetime(2025, 12, 2)), send("lost", lead_id="lost", synced_at=later),
        send("no-sender", sender_account_id="lost"), send("warm", lead_id="lost", is_warmup=True),
    ]
    outcomes = accounting.send_outcomes(sends_df(spark, rows), leads_df(spark), accounts_df(spark))
    got = {r.send_id: (r.outcome, r.details is not None) for r in outcomes.collect()}
    assert got == {
        "matched": ("in_cube", False),
        "found": ("in_cube", False),
        "no-lead": ("unmatched_lead", True),
        "lost": ("unmatched_lead", True),
        "no-sender": ("unmatched_sender", True),
        "warm": ("warmup", False),
    }
    accounting.set_aside(outcomes, f"{scratch}/unmatched")
    aside = spark.read.parquet(f"{scratch}/unmatched")
    assert {tuple(r) for r in aside.select(*SEND_LOG_COLUMNS).collect()} == {rows[3], rows[5], rows[6]}
    assert {(r.send_week, r.outcome) for r in aside.collect()} == {(dt.date(2025, 12, 1), o) for o in accounting.UNMATCHED}
