"""Eligible sends and their enrichment with the six cube dimensions.

Plan shape at scale: one scan of the send log with the classification computed before the
shuffle (the dedup then moves a short class string instead of the address); one shuffle on
``send_id`` with a partial aggregate for the latest state; a shuffle join to the leads on
``lead_id`` (adaptive execution splits a hot lead and broadcasts the side that turns out
small); a broadcast join to the sender registry, whose size is checked first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TAXONOMY, Taxonomy
from ..functions import classify
from ..functions.sqltext import current_sends_sql, eligible_sql, enriched_sql
from .dimensions import cube_lead_columns
from .joins import bounded_broadcast
from .states import latest_state

OUTCOME_FLAGS = ("has_human_reply", "has_auto_reply", "has_opportunity", "is_bounced")

ENRICHED_COLUMNS = (
    "send_id",
    "lead_id",
    "campaign_id",
    "sender_account_id",
    "send_date",
    "send_week",
    "cohort_type",
    "sender_esp",
    "recipient_class",
    "lead_source",
    "industry",
    *OUTCOME_FLAGS,
)


def eligible_sends(log: DataFrame, sync_time: dt.datetime | None = None) -> DataFrame:
    """Sends whose current state is sent, not warm-up and not internal test.

    Eligibility is judged on the latest row only: an earlier eligible row does not rescue
    a send, and an earlier ineligible row does not drop one.  All log columns are kept.
    """
    return (
        latest_state(log, [*_all_but_key(log), classify.is_eligible().alias("_eligible")], sync_time)
        .where(F.col("_eligible"))
        .drop("_eligible")
    )


def _all_but_key(log: DataFrame) -> list[str]:
    return [c for c in log.columns if c != "send_id"]


def send_states(
    log: DataFrame,
    carry: tuple[str, ...] = (),
    sync_time: dt.datetime | None = None,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    first_reply: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Each send's latest state, reduced to what the cube and the reconciliation need.

    Status and test flags travel as three derived booleans (eligible, sent, warm-up or
    test) rather than as the raw columns, which keeps the shuffle narrow.

    The cube and the source-side check totals both start from this one relation, so in a
    query that needs both, Spark shuffles the log once and reuses the exchange.
    """
    columns = [
        "lead_id",
        *carry,
        "sender_account_id",
        "send_date",
        classify.recipient_class(taxonomy=taxonomy).alias("recipient_class"),
        *OUTCOME_FLAGS,
        classify.is_eligible().alias("_eligible"),
        classify.is_true(F.col("send_status") == F.lit("sent")).alias("_sent"),
        classify.is_true(F.col("is_warmup") | F.col("is_internal_test")).alias("_warmup_or_test"),
    ]
    return latest_state(log, columns, sync_time, first_reply, only)


def eligible_states(
    log: DataFrame,
    carry: tuple[str, ...] = ("campaign_id",),
    sync_time: dt.datetime | None = None,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    current: bool = False,
) -> DataFrame:
    """Latest eligible state of each send, reduced to what enrichment needs.

    With ``current=True`` the input is already one row per send (a stored current send
    table, or ``send_states`` output) and the latest-state aggregation is skipped.
    """
    if current:
        states = log
    else:
        states = send_states(log, carry, sync_time, taxonomy)
    if "recipient_class" not in states.columns:
        states = states.withColumn("recipient_class", classify.recipient_class(taxonomy=taxonomy))
    eligible = F.col("_eligible") if "_eligible" in states.columns else classify.is_eligible()
    keep = ["send_id", "lead_id", *carry, "sender_account_id", "send_date", "recipient_class", *OUTCOME_FLAGS]
    return states.where(eligible).select(*keep)


def sender_dimension(accounts: DataFrame, active_only: bool = False) -> DataFrame:
    """sender_account_id -> sender_esp; with ``active_only`` only accounts marked active."""
    if active_only:
        accounts = accounts.where(F.col("is_active"))
    return accounts.select("sender_account_id", "sender_esp")


def enriched_sends(
    sends: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    *,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    sync_time: dt.datetime | None = None,
    active_only: bool = False,
    carry_campaign: bool = True,
    current: bool = False,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Eligible sends at send grain with all six cube dimensions attached.

    Inner joins on lead_id and sender_account_id drop sends whose id is NULL or matches
    nothing; each remaining send appears once.  ``also`` names further columns to keep.
    """
    carry = (*(("campaign_id",) if carry_campaign else ()), *also)
    states = eligible_states(sends, carry, sync_time, taxonomy, current)
    joined = states.join(cube_lead_columns(leads, taxonomy), "lead_id").join(
        bounded_broadcast(sender_dimension(accounts, active_only)), "sender_account_id"
    )
    columns = [c for c in ENRICHED_COLUMNS if carry_campaign or c != "campaign_id"]
    return joined.withColumn("send_week", classify.send_week()).select(*columns, *also)


def _reference_sql():
    eligible = f"SELECT * FROM ({current_sends_sql()}) cur WHERE {eligible_sql()}"
    return eligible, enriched_sql()


# Reference statements: eligible current sends; eligible sends with the six dimensions.
ELIGIBLE_SENDS_SQL, ENRICHED_SENDS_SQL = _reference_sql()
