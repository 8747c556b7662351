"""Send-grain roll-ups: campaigns, sequence positions, leads, mailboxes, reply latency.

These need the send grain that the cube has aggregated away.  All are aggregations of
enriched sends (map-side combined, so a hot campaign, lead or pool mailbox is reduced
before the shuffle) plus the skew-safe sequence positions of ``operators.positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import classify
from ..functions.rates import emails_per_opp, pct
from ..functions.sqltext import (
    HUMAN_REPLY_SQL,
    eligible_sql,
    per_sql,
    pct_sql,
    week_sql,
    with_enriched,
)
from ..operators.cube import outcome_counts
from ..operators.positions import sequence_positions


def _human():
    return classify.is_human_reply()


def send_rollup(enriched: DataFrame, by, extra=()) -> DataFrame:
    """Enriched sends rolled up by any columns (campaign, lead, mailbox, position...).

    The five outcome counts of the cube, plus any ``extra`` aggregate columns; rates are
    left to the caller, which knows which ones its report shows.
    """
    return enriched.groupBy(*by).agg(*outcome_counts(), *extra)


def campaign_metrics(enriched: DataFrame) -> DataFrame:
    """Per campaign: volume, outcomes, distinct leads and rates."""
    counts = send_rollup(enriched, ["campaign_id"], [F.count_distinct("lead_id").alias("leads")])
    return counts.select(
        "campaign_id",
        "sends",
        "human_replies",
        "auto_replies",
        "opportunities",
        "bounces",
        "leads",
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
        pct("bounces", "sends", 4).alias("bounce_rate_pct"),
        emails_per_opp().alias("emails_per_opp"),
    )


def sequence_position_metrics(enriched: DataFrame) -> DataFrame:
    """Reply and opportunity rates by position in the lead's sequence within a campaign."""
    positioned = sequence_positions(enriched, ["lead_id", "campaign_id"])
    counts = positioned.groupBy("cohort_type", "position").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(_human()).alias("human_replies"),
        F.count_if(classify.is_true("has_opportunity")).alias("opportunities"),
    )
    return counts.select(
        "cohort_type",
        "position",
        "sends",
        "human_replies",
        "opportunities",
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
    )


def lead_engagement(enriched: DataFrame) -> DataFrame:
    """Per lead: sends, first and last send date, outcomes, and the step that first got a reply.

    Positions count all the lead's sends, whatever the campaign.
    """
    positioned = sequence_positions(enriched, ["lead_id"])
    return positioned.groupBy("lead_id", "cohort_type").agg(
        F.count(F.lit(1)).alias("sends"),
        F.min("send_date").alias("first_send_date"),
        F.max("send_date").alias("last_send_date"),
        F.count_if(_human()).alias("human_replies"),
        F.count_if(classify.is_true("has_opportunity")).alias("opportunities"),
        F.min(F.when(_human(), F.col("position"))).alias("first_reply_position"),
    )


def sender_account_weekly(enriched: DataFrame) -> DataFrame:
    """Per mailbox and week: volume, bounce rate and reply rate, for deliverability."""
    counts = enriched.groupBy("sender_account_id", "send_week", "sender_esp").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(classify.is_true("is_bounced")).alias("bounces"),
        F.count_if(_human()).alias("human_replies"),
    )
    return counts.select(
        "sender_account_id",
        "send_week",
        "sender_esp",
        "sends",
        "bounces",
        "human_replies",
        pct("bounces", "sends", 4).alias("bounce_rate_pct"),
        pct("human_replies", "sends", 4).alias("hrr_pct"),
    )


LATENCY_DAYS = (1, 3, 7, 14)


def reply_latency_profile(log: DataFrame, days=LATENCY_DAYS) -> DataFrame:
    """Per send week: how many replied sends had their reply visible within 1, 3, 7, 14 days.

    The first-reply sync time is taken in the same aggregation as the current state, so the
    log is shuffled once.
    """
    states = (
        log.groupBy("send_id")
        .agg(
            F.max_by(
                F.struct(
                    "send_date",
                    classify.is_eligible().alias("eligible"),
                    _human().alias("human"),
                ),
                F.col("synced_at"),
            ).alias("_s"),
            F.min(F.when(F.col("has_human_reply"), F.col("synced_at"))).alias("_first_reply"),
        )
        .where(F.col("_s.eligible") & F.col("_s.human"))
    )
    latency = F.datediff(F.to_date(F.col("_first_reply")), F.col("_s.send_date"))
    return (
        states.select(classify.send_week(F.col("_s.send_date")).alias("send_week"), latency.alias("_days"))
        .groupBy("send_week")
        .agg(
            F.count(F.lit(1)).alias("replied_sends"),
            *[F.count_if(F.col("_days") <= d).alias(f"known_by_day_{d}") for d in days],
        )
    )


CAMPAIGN_METRICS_SQL = with_enriched(f"""
, c AS (SELECT campaign_id, count(*) AS sends, count(*) FILTER (WHERE {HUMAN_REPLY_SQL}) AS human_replies,
               count(*) FILTER (WHERE has_auto_reply = true) AS auto_replies,
               count(*) FILTER (WHERE has_opportunity = true) AS opportunities,
               count(*) FILTER (WHERE is_bounced = true) AS bounces,
               count(DISTINCT lead_id) AS leads
        FROM enriched GROUP BY campaign_id)
SELECT *, {pct_sql('human_replies', 'sends', 3)} AS hrr_pct, {pct_sql('opportunities', 'sends', 4)} AS opp_rate_pct,
       {pct_sql('bounces', 'sends', 4)} AS bounce_rate_pct, {per_sql('sends', 'opportunities')} AS emails_per_opp
FROM c
""")

SEQUENCE_POSITION_METRICS_SQL = with_enriched(f"""
, p AS (SELECT *, CAST(row_number() OVER (PARTITION BY lead_id, campaign_id ORDER BY send_date, send_id) AS INTEGER)
                    AS position FROM enriched),
c AS (SELECT cohort_type, position, count(*) AS sends,
             count(*) FILTER (WHERE {HUMAN_REPLY_SQL}) AS human_replies,
             count(*) FILTER (WHERE has_opportunity = true) AS opportunities
      FROM p GROUP BY cohort_type, position)
SELECT *, {pct_sql('human_replies', 'sends', 3)} AS hrr_pct, {pct_sql('opportunities', 'sends', 4)} AS opp_rate_pct
FROM c
""")

LEAD_ENGAGEMENT_SQL = with_enriched(f"""
, p AS (SELECT *, CAST(row_number() OVER (PARTITION BY lead_id ORDER BY send_date, send_id) AS INTEGER)
                    AS position FROM enriched)
SELECT lead_id, cohort_type, count(*) AS sends, min(send_date) AS first_send_date,
       max(send_date) AS last_send_date, count(*) FILTER (WHERE {HUMAN_REPLY_SQL}) AS human_replies,
       count(*) FILTER (WHERE has_opportunity = true) AS opportunities,
       min(position) FILTER (WHERE {HUMAN_REPLY_SQL}) AS first_reply_position
FROM p GROUP BY lead_id, cohort_type
""")

SENDER_ACCOUNT_WEEKLY_SQL = with_enriched(f"""
, c AS (SELECT sender_account_id, send_week, sender_esp, count(*) AS sends,
               count(*) FILTER (WHERE is_bounced = true) AS bounces,
               count(*) FILTER (WHERE {HUMAN_REPLY_SQL}) AS human_replies
        FROM enriched GROUP BY sender_account_id, send_week, sender_esp)
SELECT *, {pct_sql('bounces', 'sends', 4)} AS bounce_rate_pct, {pct_sql('human_replies', 'sends', 4)} AS hrr_pct
FROM c
""")

REPLY_LATENCY_PROFILE_SQL = f"""
WITH cur AS (SELECT * FROM email_send_events
             QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY synced_at DESC) = 1),
first_reply AS (SELECT send_id, min(synced_at) AS t FROM email_send_events
                WHERE has_human_reply = true GROUP BY send_id),
r AS (SELECT {week_sql('c.send_date')} AS send_week,
             datediff('day', c.send_date, CAST(f.t AS DATE)) AS d
      FROM cur c JOIN first_reply f ON c.send_id = f.send_id
      WHERE {eligible_sql('c')} AND c.has_human_reply = true AND c.has_auto_reply = false)
SELECT send_week, count(*) AS replied_sends,
       count(*) FILTER (WHERE d <= 1) AS known_by_day_1, count(*) FILTER (WHERE d <= 3) AS known_by_day_3,
       count(*) FILTER (WHERE d <= 7) AS known_by_day_7, count(*) FILTER (WHERE d <= 14) AS known_by_day_14
FROM r GROUP BY send_week
"""
