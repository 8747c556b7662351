"""Hot keys: one lead and one mailbox with a third of the sends, one send copied thousands
of times.  Results must be exactly those of the reference statements (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendlens.operators import cube as cube_ops
from sendlens.plans import checks, jobs, sendgrain
from sendlens.sources.schemas import SEND_LOG_SCHEMA

from .conftest import assert_same_rows
from .rows import accounts_df, leads_df


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    n = 30_000
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    sends = ids.select(
        F.concat(F.lit("s-"), F.col("id").cast("string")).alias("send_id"),
        F.when(hot, F.lit("lead-1")).otherwise(F.concat(F.lit("lead-"), (F.col("id") % 500 + 2).cast("string"))).alias("lead_id"),
        F.concat(F.lit("camp-"), (F.col("id") % 7).cast("string")).alias("campaign_id"),
        F.when(hot, F.lit("acct-1")).otherwise(F.lit("acct-2")).alias("sender_account_id"),
        F.concat(F.lit("p"), F.col("id").cast("string"), F.lit("@gmail.com")).alias("recipient_email"),
        F.lit("google").alias("recipient_mx_provider"),
        F.date_add(F.lit(dt.date(2025, 9, 1)), (F.col("id") % 100).cast("int")).alias("send_date"),
        F.lit("sent").alias("send_status"),
        (F.col("id") % 11 == 0).alias("has_human_reply"),
        (F.col("id") % 13 == 0).alias("has_auto_reply"),
        (F.col("id") % 17 == 0).alias("has_opportunity"),
        (F.col("id") % 19 == 0).alias("is_bounced"),
        F.lit(False).alias("is_warmup"),
        F.lit(False).alias("is_internal_test"),
    ).withColumn("synced_at", F.col("send_date").cast("timestamp_ntz") + F.expr("INTERVAL 6 HOURS"))
    copies = sends.where(F.col("send_id") == "s-3").select("*", F.explode(F.sequence(F.lit(1), F.lit(10_000))).alias("_c")).drop("_c")
    log = sends.unionByName(copies)
    log.select(*SEND_LOG_SCHEMA.fieldNames()).write.parquet(f"{folder}/email_send_events.parquet")
    leads = [(f"lead-{i}", "intent_vendor_a" if i % 4 == 0 else "prospecting_platform_b", "saas", None, dt.datetime(2025, 8, 1)) for i in range(1, 503)]
    leads_df(spark, leads).write.parquet(f"{folder}/leads.parquet")
    accounts_df(spark).write.parquet(f"{folder}/sender_accounts.parquet")
    return folder


def test_hot_cube(spark, hot_folder):
    assert assert_same_rows(jobs.build_cube(spark, hot_folder, target=f"{hot_folder}/out-cube"), cube_ops.CUBE_SQL, hot_folder) > 0


def test_hot_sequence_positions(spark, hot_folder):
    assert assert_same_rows(jobs.sequence_position_metrics(spark, hot_folder), sendgrain.SEQUENCE_POSITION_METRICS_SQL, hot_folder) > 0
    assert assert_same_rows(jobs.lead_engagement(spark, hot_folder), sendgrain.LEAD_ENGAGEMENT_SQL, hot_folder) > 0


def test_hot_checks(spark, hot_folder):
    for name, sql in checks.CHECK_SQL.items():
        assert_same_rows(getattr(jobs, name)(spark, hot_folder), sql, hot_folder)
