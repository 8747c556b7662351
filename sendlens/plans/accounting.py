"""Account for every logged send: in the cube, or the reason why it is missing from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import classify
from ..functions.sqltext import current_sends_sql
from ..operators.joins import bounded_broadcast
from ..operators.states import latest_state
from ..session import materialize
from ..sources.schemas import SEND_LOG_COLUMNS

UNMATCHED = ("unmatched_lead", "unmatched_sender")
# Up to so many unknown lead ids (some 100 MB) are broadcast; more are joined by shuffle.
UNKNOWN_LEAD_LIMIT = 1_000_000


def _outcome() -> Column:
    """The first reason that holds, in this order."""
    unknown = F.col("is_warmup").isNull() | F.col("is_internal_test").isNull() | F.col("send_status").isNull()
    return (
        F.when(F.col("is_warmup"), "warmup")
        .when(F.col("is_internal_test"), "internal_test")
        .when(F.col("send_status") != "sent", "not_sent")
        .when(unknown, "unknown")
        .when(F.col("lead_id").isNull() | F.col("_unknown_lead").isNotNull(), "unmatched_lead")
        .when(F.col("_sender").isNull(), "unmatched_sender")
        .otherwise("in_cube")
    )


def send_outcomes(log: DataFrame, leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each send's ``send_week``, ``outcome`` and reply flags by its current state.

    ``details`` holds all other columns of the log for unmatched sends, and NULL for the rest.
    The log's rows are judged before the latest one of each send is taken, so that whole rows
    cross the network for unmatched sends only.
    """
    mailed = log.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    unknown_leads = materialize(mailed.join(leads.select("lead_id"), "lead_id", "left_anti"))
    unknown_leads = bounded_broadcast(unknown_leads.withColumn("_unknown_lead", F.lit(True)), UNKNOWN_LEAD_LIMIT)
    known_senders = bounded_broadcast(accounts.select("sender_account_id", F.lit(True).alias("_sender")))
    known = log.join(unknown_leads, "lead_id", "left").join(known_senders, "sender_account_id", "left")
    judged = known.withColumn("outcome", _outcome())
    details = F.when(F.col("outcome").isin(*UNMATCHED), F.struct(*[c for c in SEND_LOG_COLUMNS if c != "send_id"]))
    flags = ("has_human_reply", "has_auto_reply", "has_opportunity")
    return latest_state(judged, [classify.send_week().alias("send_week"), "outcome", *flags, details.alias("details")])


def set_aside(outcomes: DataFrame, path: str) -> None:
    """Store the sends without a known lead or mailbox, one folder for each reason."""
    unmatched = outcomes.where(F.col("outcome").isin(*UNMATCHED)).select("send_id", "details.*", "send_week", "outcome")
    unmatched.write.mode("overwrite").partitionBy("outcome").parquet(path)


def send_accounting(outcomes: DataFrame) -> DataFrame:
    """Sends, human replies and opportunities by week and outcome."""
    return outcomes.groupBy("send_week", "outcome").agg(
        F.count("*").alias("sends"),
        F.count_if(classify.is_human_reply()).alias("human_replies"),
        F.count_if(classify.is_true("has_opportunity")).alias("opportunities"),
    )


SEND_ACCOUNTING_SQL = f"""
SELECT CAST(date_trunc('week', send_date) AS DATE) AS send_week,
       CASE WHEN is_warmup THEN 'warmup' WHEN is_internal_test THEN 'internal_test'
            WHEN send_status <> 'sent' THEN 'not_sent'
            WHEN is_warmup IS NULL OR is_internal_test IS NULL OR send_status IS NULL THEN 'unknown'
            WHEN lead_id IS NULL OR lead_id NOT IN (SELECT lead_id FROM leads WHERE lead_id IS NOT NULL) THEN 'unmatched_lead'
            WHEN sender_account_id IS NULL OR sender_account_id NOT IN
                 (SELECT sender_account_id FROM sender_accounts WHERE sender_account_id IS NOT NULL) THEN 'unmatched_sender'
            ELSE 'in_cube' END AS outcome,
       count(*) AS sends,
       count(*) FILTER (WHERE has_human_reply AND has_auto_reply = false) AS human_replies,
       count(*) FILTER (WHERE has_opportunity) AS opportunities
FROM ({current_sends_sql()}) c GROUP BY ALL
"""
