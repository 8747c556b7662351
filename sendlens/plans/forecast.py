"""Final reply rates of weeks whose replies are still arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULTS
from ..functions.sqltext import HUMAN_REPLY_SQL, enriched_sql
from ..operators.enrich import enriched_sends, send_states
from ..operators.states import sync_literal
from ..session import materialize

SETTLED_DAYS = 28


def reply_rate_forecast(
    log: DataFrame, leads: DataFrame, accounts: DataFrame, as_of: dt.date = DEFAULTS.as_of, settled_days: int = SETTLED_DAYS
) -> DataFrame:
    """Known and forecast human reply rate of each cohort and send week.

    Sends of at least ``settled_days`` ago have had nearly all their replies.  Their delays say
    what share of replies has arrived at each age, in days, and a week's known replies are
    scaled up by the share that its own sends can have had by ``as_of``.

    The log is read once, to one row per send with the time of its first reply.  All else works
    on counts by day, whose number does not grow with the log.
    """
    states = send_states(log, first_reply=True)
    sends = enriched_sends(states, leads, accounts, carry_campaign=False, current=True, also=("first_reply_at",))
    replied = F.col("has_human_reply") & ~F.col("has_auto_reply")
    reply_at = F.when(replied, F.col("first_reply_at"))
    days = materialize(
        sends.select(
            "cohort_type",
            "send_week",
            "send_date",
            F.datediff(reply_at.cast("date"), "send_date").alias("delay"),
            (reply_at < sync_literal(dt.datetime.combine(as_of, dt.time()))).alias("known"),
        )
        .groupBy("cohort_type", "send_week", "send_date", "delay", "known")
        .agg(F.count("*").alias("sends"))
        .withColumn("age", F.datediff(F.lit(as_of), "send_date"))
    )

    # Replies with a delay below each age: one running sum over delays and ages together.
    settled = days.filter((F.col("age") >= settled_days) & F.col("delay").isNotNull())
    points = settled.select(F.col("delay").alias("day"), F.col("sends").alias("replies")).unionByName(
        days.select(F.col("age").alias("day"), F.lit(0).cast("long").alias("replies"))
    )
    below = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    curve = (
        points.groupBy("day")
        .agg(F.sum("replies").alias("replies"))
        .select(
            F.col("day").alias("age"),
            F.coalesce(F.sum("replies").over(below), F.lit(0)).alias("arrived"),
            F.sum("replies").over(Window.partitionBy()).alias("all_replies"),
        )
    )
    known = F.coalesce(F.sum(F.when(F.col("known"), F.col("sends"))), F.lit(0))
    # In whole numbers: the sum over the sends of the replies that had arrived at their age.
    expected = F.sum(F.col("sends").cast("decimal(19,0)") * F.col("arrived")).cast("double")
    return (
        days.join(curve, "age", "left")
        .groupBy("cohort_type", "send_week")
        .agg(F.sum("sends").alias("sends"), known.alias("known_replies"), expected.alias("_expected"), F.max("all_replies").alias("_all"))
        .select(
            "cohort_type",
            "send_week",
            "sends",
            "known_replies",
            (100.0 * F.col("known_replies") / F.col("sends")).alias("known_hrr_pct"),
            (100.0 * F.col("known_replies") * F.col("_all") / F.nullif("_expected", F.lit(0.0))).alias("forecast_hrr_pct"),
        )
    )


# Reference statement: the arrival curve as a join of every age with the settled replies.
REPLY_RATE_FORECAST_SQL = f"""
    WITH replies AS (
        SELECT send_id, min(synced_at) AS first_reply_at FROM email_send_events WHERE has_human_reply GROUP BY send_id
    ), enriched AS (
        SELECT e.*, CASE WHEN {HUMAN_REPLY_SQL} THEN r.first_reply_at END AS reply_at,
               date_diff('day', send_date, DATE '{DEFAULTS.as_of}') AS age
        FROM ({enriched_sql()}) e LEFT JOIN replies r USING (send_id)
    ), settled AS (
        SELECT date_diff('day', send_date, CAST(reply_at AS DATE)) AS delay
        FROM enriched WHERE reply_at IS NOT NULL AND age >= {SETTLED_DAYS}
    ), curve AS (
        SELECT age, (SELECT avg(CASE WHEN delay < a.age THEN 1.0 ELSE 0.0 END) FROM settled) AS arrived
        FROM (SELECT DISTINCT age FROM enriched) a
    )
    SELECT cohort_type, send_week, count(*) AS sends,
           count(*) FILTER (WHERE reply_at < TIMESTAMP '{DEFAULTS.as_of} 00:00:00') AS known_replies,
           100.0::DOUBLE * known_replies / count(*) AS known_hrr_pct,
           100.0::DOUBLE * known_replies / nullif(sum(arrived), 0) AS forecast_hrr_pct
    FROM enriched JOIN curve USING (age) GROUP BY cohort_type, send_week
"""
