"""Reviews of lead sources: yield of their deliveries, recipients bought twice, what drags a source down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULTS
from ..functions import classify
from ..functions.rates import pct, ratio
from ..functions.sqltext import HUMAN_REPLY_SQL, cohort_sql, current_sends_sql, eligible_sql, pct_sql, ratio_sql, with_cube, with_enriched
from ..operators.cube import sum_counts
from ..operators.enrich import eligible_states, enriched_sends, sender_dimension
from ..operators.joins import bounded_broadcast


def source_overlap(log: DataFrame, leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairs of lead sources that share recipients, with how many.

    A recipient is an address without outer spaces and whatever its letter case.  Recipients are
    first reduced to their set of sources, and equal sets are counted.  Pairs are then formed
    within these few sets, so neither recipients nor sends are ever paired.
    """
    sends = enriched_sends(log, leads, accounts, carry_campaign=False, also=("recipient_email",))
    recipient = F.lower(F.trim("recipient_email"))
    # Cohorts follow from the source alone, so they add no rows.
    source = F.struct(F.col("lead_source").alias("source"), F.col("cohort_type").alias("cohort"))
    sets = (
        sends.select(recipient.alias("recipient"), "lead_source", source.alias("source"))
        .where("recipient != '' and lead_source is not null")
        .groupBy("recipient")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"))
        .groupBy("sources")
        .agg(F.count("*").alias("recipients"))
    )
    # A source paired with itself gives its own number of recipients.
    pairs = (
        sets.select("sources", "recipients", F.explode("sources").alias("a"))
        .select("recipients", "a", F.explode("sources").alias("b"))
        .where("a.source <= b.source")
        .groupBy("a", "b")
        .agg(F.sum("recipients").alias("shared"))
    )
    own = pairs.where("a.source = b.source")
    of = lambda side: own.select(F.col("a.source").alias(f"source_{side}"), F.col("shared").alias(f"recipients_{side}"))
    return (
        pairs.where("a.source < b.source")
        .select(
            F.col("a.source").alias("source_a"),
            F.col("b.source").alias("source_b"),
            "shared",
            (F.col("a.cohort") != F.col("b.cohort")).alias("crosses_cohorts"),
        )
        .join(of("a"), "source_a")
        .join(of("b"), "source_b")
        .select(
            "source_a",
            "source_b",
            "recipients_a",
            "recipients_b",
            "shared",
            pct("shared", F.least("recipients_a", "recipients_b"), 2).alias("shared_pct"),
            "crosses_cohorts",
        )
    )


# Reference statement: distinct recipients of each source, joined with themselves.
SOURCE_OVERLAP_SQL = f"""
    WITH mailed AS (
        SELECT DISTINCT lower(trim(e.recipient_email, ' ')) AS recipient, l.lead_source_raw AS source,
               {cohort_sql('l.lead_source_raw')} AS cohort
        FROM ({current_sends_sql()}) e
        JOIN leads l ON e.lead_id = l.lead_id JOIN sender_accounts a ON e.sender_account_id = a.sender_account_id
        WHERE {eligible_sql('e')} AND l.lead_source_raw IS NOT NULL AND trim(e.recipient_email, ' ') != ''
    ), own AS (SELECT source, count(*) AS recipients FROM mailed GROUP BY source)
    SELECT x.source AS source_a, y.source AS source_b, any_value(p.recipients) AS recipients_a,
           any_value(q.recipients) AS recipients_b, count(*) AS shared,
           {pct_sql('count(*)', 'least(any_value(p.recipients), any_value(q.recipients))', 2)} AS shared_pct,
           any_value(x.cohort != y.cohort) AS crosses_cohorts
    FROM mailed x JOIN mailed y ON x.recipient = y.recipient AND x.source < y.source
    JOIN own p ON p.source = x.source JOIN own q ON q.source = y.source
    GROUP BY x.source, y.source
"""


def source_drag(cube: DataFrame, start: dt.date = DEFAULTS.all_time_start) -> DataFrame:
    """Each source's platform and recipient class combinations, and its rate without each.

    ``drag_rank`` 1 is the combination whose removal leaves the source's opportunity rate
    highest.  The rate without a combination follows from the source's totals, so no row is
    compared with another.
    """
    source = ["cohort_type", "lead_source"]
    keys = [*source, "sender_esp", "recipient_class"]
    counts = sum_counts(cube.where(F.col("send_week") >= F.lit(start)), keys, ["sends", "opportunities"])
    whole = Window.partitionBy(*source)
    totals = counts.withColumns({f"all_{c}": F.sum(c).over(whole) for c in ("sends", "opportunities")})
    other_sends = F.col("all_sends") - F.col("sends")
    other_opportunities = F.col("all_opportunities") - F.col("opportunities")
    best_first = whole.orderBy(ratio(other_opportunities, other_sends).desc_nulls_last())
    return totals.select(
        *keys,
        "sends",
        "opportunities",
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
        pct("all_opportunities", "all_sends", 4).alias("source_opp_rate_pct"),
        pct(other_opportunities, other_sends, 4).alias("rate_without_pct"),
        F.rank().over(best_first).alias("drag_rank"),
    )


SOURCE_DRAG_SQL = with_cube(f"""
    , cells AS (
        SELECT cohort_type, lead_source, sender_esp, recipient_class, sum(sends) AS s, sum(opportunities) AS o
        FROM cube WHERE send_week >= DATE '{DEFAULTS.all_time_start}' GROUP BY ALL
    ), rest AS (
        SELECT c.*, (SELECT sum(s) FROM cells d WHERE d.cohort_type = c.cohort_type AND d.lead_source IS NOT DISTINCT FROM c.lead_source) AS ts,
               (SELECT sum(o) FROM cells d WHERE d.cohort_type = c.cohort_type AND d.lead_source IS NOT DISTINCT FROM c.lead_source) AS tos
        FROM cells c
    )
    SELECT cohort_type, lead_source, sender_esp, recipient_class, s AS sends, o AS opportunities,
           {pct_sql('o', 's', 4)} AS opp_rate_pct, {pct_sql('tos', 'ts', 4)} AS source_opp_rate_pct,
           {pct_sql('(tos - o)', '(ts - s)', 4)} AS rate_without_pct,
           CAST(rank() OVER (PARTITION BY cohort_type, lead_source ORDER BY {ratio_sql('(tos - o)', '(ts - s)')} DESC NULLS LAST) AS INTEGER) AS drag_rank
    FROM rest
""")


def lead_batch_yield(log: DataFrame, leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many leads of each source's weekly delivery were mailed, replied and led to an opportunity.

    Sends are first reduced to one row per lead, so every lead counts once, mailed or not.
    """
    senders = bounded_broadcast(sender_dimension(accounts).select("sender_account_id"))
    mailed = (
        eligible_states(log, ())
        .join(senders, "sender_account_id")
        .groupBy("lead_id")
        .agg(F.max(classify.is_human_reply()).alias("replied"), F.max(classify.is_true("has_opportunity")).alias("converted"))
    )
    return (
        leads.select(
            "lead_id",
            F.col("lead_source_raw").alias("lead_source"),
            classify.send_week(F.col("created_at").cast("date")).alias("delivery_week"),
            classify.cohort_type("lead_source_raw").alias("cohort_type"),
        )
        .join(mailed, "lead_id", "left")
        .groupBy("lead_source", "delivery_week", "cohort_type")
        .agg(
            F.count("*").alias("leads"),
            F.count("replied").alias("contacted"),
            F.count_if(F.col("replied").isNull()).alias("uncontacted"),
            F.count_if("replied").alias("replied"),
            F.count_if("converted").alias("converted"),
        )
        .withColumns({"replied_pct": pct("replied", "contacted", 3), "converted_pct": pct("converted", "contacted", 4)})
    )


LEAD_BATCH_YIELD_SQL = with_enriched(f"""
    , found AS (
        SELECT l.lead_source_raw AS lead_source, CAST(date_trunc('week', l.created_at) AS DATE) AS delivery_week,
               {cohort_sql('l.lead_source_raw')} AS cohort_type,
               l.lead_id IN (SELECT lead_id FROM enriched) AS contacted,
               l.lead_id IN (SELECT lead_id FROM enriched WHERE {HUMAN_REPLY_SQL}) AS replied,
               l.lead_id IN (SELECT lead_id FROM enriched WHERE has_opportunity) AS converted
        FROM leads l
    )
    SELECT lead_source, delivery_week, cohort_type, count(*) AS leads, count(*) FILTER (WHERE f.contacted) AS contacted,
           count(*) FILTER (WHERE NOT f.contacted) AS uncontacted, count(*) FILTER (WHERE f.replied) AS replied,
           count(*) FILTER (WHERE f.converted) AS converted,
           {pct_sql('count(*) FILTER (WHERE f.replied)', 'count(*) FILTER (WHERE f.contacted)', 3)} AS replied_pct,
           {pct_sql('count(*) FILTER (WHERE f.converted)', 'count(*) FILTER (WHERE f.contacted)', 4)} AS converted_pct
    FROM found f GROUP BY lead_source, delivery_week, cohort_type
""")
