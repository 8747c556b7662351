"""Small hand-built tables for rule and check tests.

All identifiers, addresses and sources below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from sendlens.sources.schemas import LEADS_SCHEMA, SEND_LOG_SCHEMA, SENDER_ACCOUNTS_SCHEMA

SEND_DEFAULTS = dict(
    lead_id="lead-1",
    campaign_id="camp-1",
    sender_account_id="acct-1",
    recipient_email="person@corp.example",
    recipient_mx_provider="other",
    send_date=dt.date(2025, 12, 1),
    send_status="sent",
    has_human_reply=False,
    has_auto_reply=False,
    has_opportunity=False,
    is_bounced=False,
    is_warmup=False,
    is_internal_test=False,
    synced_at=None,
)


def send(send_id: str, **overrides) -> tuple:
    row = dict(SEND_DEFAULTS, **overrides)
    if row["synced_at"] is None:
        row["synced_at"] = dt.datetime.combine(row["send_date"], dt.time(12))
    return tuple([send_id] + [row[f] for f in SEND_LOG_SCHEMA.fieldNames()[1:]])


def sends_df(spark, rows):
    return spark.createDataFrame(rows, SEND_LOG_SCHEMA)


def leads_df(spark, rows=None):
    rows = rows or [
        ("lead-1", "intent_vendor_a", "saas", "intent", dt.datetime(2025, 11, 1)),
        ("lead-2", "prospecting_platform_a", "legal", "prospecting", dt.datetime(2025, 11, 1)),
    ]
    return spark.createDataFrame(rows, LEADS_SCHEMA)


def accounts_df(spark, rows=None):
    rows = rows or [("acct-1", "platform_a", "a.example", True), ("acct-2", "platform_b", "b.example", False)]
    return spark.createDataFrame(rows, SENDER_ACCOUNTS_SCHEMA)
