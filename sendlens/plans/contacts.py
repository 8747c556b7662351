"""Whether people and companies are mailed too often: after their reply, or too many at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_TAXONOMY, DEFAULTS, Taxonomy
from ..functions import classify
from ..functions.rates import pct
from ..functions.sqltext import HUMAN_REPLY_SQL, current_sends_sql, enriched_sql, pct_sql, quote_list
from ..operators.enrich import enriched_sends, send_states
from ..session import materialize

# Days over which earlier sends to a company count.
HISTORY_DAYS = 28
# The first day with a full history, and the last whose replies have settled.
SATURATION_START = dt.date(2025, 7, 28)
SATURATION_END = DEFAULTS.as_of - dt.timedelta(7)


def sends_after_reply(log: DataFrame, leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sends to people whose reply to another send was known on an earlier day.

    A person is a lead, or an address without outer spaces and whatever its letter case.  Only
    the two earliest replies of each are kept, as a send does not count as late for its own
    reply; sends are never paired with all replies.  Replies are few, so the log is read for
    them alone first: that pass moves whole rows of replied sends only.
    """

    def enriched(only: Column, *also: str) -> DataFrame:
        states = send_states(log, ("campaign_id", "recipient_email"), first_reply=bool(also), only=only)
        sends = enriched_sends(states, leads, accounts, current=True, also=("recipient_email", *also))
        return sends.withColumn("recipient", F.nullif(F.lower(F.trim("recipient_email")), F.lit("")))

    sends = enriched(classify.is_eligible())
    reply = F.struct(F.col("first_reply_at").alias("at"), "send_id")
    replied = enriched(classify.is_eligible() & classify.is_human_reply(), "first_reply_at")
    replies = materialize(replied.select("lead_id", "recipient", reply.alias("reply")))

    def earliest(person: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(person).orderBy("reply"))
        two = replies.where(F.col(person).isNotNull()).withColumn("place", place).where("place <= 2")
        return two.groupBy(person).agg(F.min("reply").alias(f"{person}_first"), F.max("reply").alias(f"{person}_next"))

    def of_others(person: str):
        first, following = F.col(f"{person}_first"), F.col(f"{person}_next")
        return F.when(first["send_id"] != F.col("send_id"), first).when(following["send_id"] != F.col("send_id"), following)

    known = F.col("known.at")
    return (
        sends.join(earliest("lead_id"), "lead_id", "left")
        .join(earliest("recipient"), "recipient", "left")
        .withColumn("known", F.least(of_others("lead_id"), of_others("recipient")))
        .where(F.col("send_date") > known.cast("date"))
        .select(
            "send_id",
            "lead_id",
            "campaign_id",
            "sender_account_id",
            "send_date",
            F.col("known.send_id").alias("reply_send_id"),
            known.alias("reply_known_at"),
            F.datediff("send_date", known.cast("date")).alias("days_late"),
        )
    )


# Reference statement: every send joined with every reply of the same lead or address.
SENDS_AFTER_REPLY_SQL = f"""
    WITH enriched AS (
        SELECT e.*, nullif(lower(trim(c.recipient_email, ' ')), '') AS recipient
        FROM ({enriched_sql()}) e JOIN ({current_sends_sql()}) c USING (send_id)
    ), replies AS (
        SELECT send_id, lead_id, recipient, known_at FROM enriched
        JOIN (SELECT send_id, min(synced_at) AS known_at FROM email_send_events WHERE has_human_reply GROUP BY send_id) k USING (send_id)
        WHERE {HUMAN_REPLY_SQL}
    ), pairs AS (
        SELECT e.*, r.send_id AS reply_send_id, r.known_at FROM enriched e JOIN replies r ON e.lead_id = r.lead_id
        UNION ALL
        SELECT e.*, r.send_id, r.known_at FROM enriched e JOIN replies r ON e.recipient = r.recipient
    )
    SELECT send_id, lead_id, campaign_id, sender_account_id, send_date, reply_send_id, known_at AS reply_known_at,
           CAST(date_diff('day', CAST(known_at AS DATE), send_date) AS INTEGER) AS days_late
    FROM pairs WHERE send_id != reply_send_id AND send_date > CAST(known_at AS DATE)
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY known_at, reply_send_id) = 1
"""


def company_saturation(
    log: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    start: dt.date = SATURATION_START,
    end: dt.date = SATURATION_END,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Replies by the number of sends that others at the same company had in the last four weeks.

    Earlier sends are running sums over days: those to the company less those to the lead
    itself.  A company has one row a day there, however many of its people are mailed.
    """
    sends = enriched_sends(log, leads, accounts, taxonomy=taxonomy, carry_campaign=False, also=("recipient_email",))
    address = F.col("recipient_email")
    company = F.when(address.contains("@"), F.lower(F.trim(F.substring_index(address, "@", -1))))
    private = [suffix.lstrip("@").lower() for suffix in (taxonomy.gmail_suffix, *taxonomy.personal_suffixes)]
    daily = (
        sends.withColumn("company", company)
        .where((F.col("company") != "") & ~F.col("company").isin(*private))
        .groupBy("company", "lead_id", "cohort_type", "send_date")
        .agg(
            F.count("*").alias("sends"),
            F.count_if(classify.is_human_reply()).alias("human_replies"),
            F.count_if(classify.is_true("has_opportunity")).alias("opportunities"),
        )
    )

    def earlier(*of: str):
        days = Window.partitionBy(*of).orderBy(F.unix_date("send_date")).rangeBetween(-HISTORY_DAYS, -1)
        return F.coalesce(F.sum("sends").over(days), F.lit(0))

    companies = daily.groupBy("company", "send_date").agg(F.sum("sends").alias("sends"))
    companies = companies.select("company", "send_date", earlier("company").alias("to_company"))
    return (
        daily.withColumn("to_lead", earlier("company", "lead_id"))
        .where(F.col("send_date").between(F.lit(start), F.lit(end)))
        .join(companies, ["company", "send_date"])
        .groupBy("cohort_type", (F.col("to_company") - F.col("to_lead")).alias("prior_sends"))
        .agg(*[F.sum(c).alias(c) for c in ("sends", "human_replies", "opportunities")])
        .withColumn("hrr_pct", pct("human_replies", "sends", 3))
    )


_PRIVATE = [s.lstrip("@") for s in (DEFAULT_TAXONOMY.gmail_suffix, *DEFAULT_TAXONOMY.personal_suffixes)]

# Reference statement: each send joined with the earlier ones to its company.
COMPANY_SATURATION_SQL = f"""
    WITH enriched AS (
        SELECT e.*, lower(trim(split_part(c.recipient_email, '@', -1), ' ')) AS company
        FROM ({enriched_sql()}) e JOIN ({current_sends_sql()}) c USING (send_id) WHERE contains(c.recipient_email, '@')
    ), mailed AS (SELECT * FROM enriched WHERE company != '' AND company NOT IN ({quote_list(_PRIVATE)})
    ), daily AS (SELECT company, lead_id, send_date, count(*) AS n FROM mailed GROUP BY ALL
    ), counted AS (
        SELECT d.company, d.lead_id, d.send_date, coalesce(sum(p.n), 0) AS prior_sends
        FROM daily d LEFT JOIN daily p ON p.company = d.company AND p.lead_id != d.lead_id
         AND p.send_date BETWEEN d.send_date - {HISTORY_DAYS} AND d.send_date - 1
        WHERE d.send_date BETWEEN DATE '{SATURATION_START}' AND DATE '{SATURATION_END}' GROUP BY ALL
    )
    SELECT cohort_type, CAST(prior_sends AS BIGINT) AS prior_sends, count(*) AS sends,
           count(*) FILTER (WHERE {HUMAN_REPLY_SQL}) AS human_replies, count(*) FILTER (WHERE has_opportunity) AS opportunities,
           {pct_sql(f'count(*) FILTER (WHERE {HUMAN_REPLY_SQL})', 'count(*)', 3)} AS hrr_pct
    FROM mailed JOIN counted USING (company, lead_id, send_date) GROUP BY cohort_type, prior_sends
"""
