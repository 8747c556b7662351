"""Comparisons of products stay exact with a hundred billion sends a week."""

import datetime as dt

from sendlens.operators.cube import with_cube_rates
from sendlens.plans import monitoring
from sendlens.sources.schemas import CUBE_SCHEMA

BILLION = 10**9


def cube(spark, rows):
    """A made-up cube from (week number, cohort, source, sends, replies, opportunities)."""
    first = dt.date(2025, 10, 6)
    data = [(first + dt.timedelta(weeks=w), c, "platform_a", "google", s, "saas", n, r, 0, o, 0) for w, c, s, n, r, o in rows]
    columns = "send_week date, cohort_type string, sender_esp string, recipient_class string, lead_source string, industry string"
    counts = ", ".join(f"{c} bigint" for c in ("sends", "human_replies", "auto_replies", "opportunities", "bounces"))
    return with_cube_rates(spark.createDataFrame(data, f"{columns}, {counts}")).select(*CUBE_SCHEMA.fieldNames())


def test_outliers_and_gap(spark):
    rows = [(0, "intent", "best", BILLION, 0, 100_000_000), (0, "intent", "rest", 99 * BILLION, 0, 100_000_000)]
    rows += [(0, "prospecting", "other", 100 * BILLION, 0, 50_000_000)]
    df = cube(spark, rows)
    # 200 million of 100 billion in the cohort, 100 million of one billion in the cell.
    assert [(r.lead_source, r.efficiency_ratio) for r in monitoring.efficiency_outliers(df).collect()] == [("best", 50.0)]
    gap = monitoring.cohort_gap_trend(df).first()
    assert (gap.intent_emails_per_opp, gap.prospecting_emails_per_opp, gap.gap_ratio) == (500, 2000, 4.0)


def test_sustained_decay(spark):
    rows = [(w, "intent", "falling", 100 * BILLION, (20 - w) * BILLION, 1) for w in range(8)]
    found = monitoring.sustained_decay(cube(spark, rows)).collect()
    assert found and any(r.declined for r in found)


def test_bounce_alert(spark):
    weeks = [dt.date(2025, 10, 6) + dt.timedelta(weeks=w) for w in range(5)]
    product = monitoring.product
    df = spark.createDataFrame([(100 * BILLION, 100 * BILLION)], "a bigint, b bigint")
    assert int(df.select(product("a", "b").alias("p")).first().p) == 10**22
    rows = [("m", "platform_a", w, n < (60 if i == 4 else 4)) for i, w in enumerate(weeks) for n in range(200)]
    sends = spark.createDataFrame(rows, "sender_account_id string, sender_esp string, send_week date, is_bounced boolean")
    statuses = {r.send_week: r.status for r in monitoring.mailbox_bounce_alerts(sends).collect()}
    assert statuses[weeks[4]] == "spike" and "spike" not in {statuses[w] for w in weeks[:4]}
