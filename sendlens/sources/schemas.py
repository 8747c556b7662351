"""Explicit schemas of the three source tables.

Every column is nullable: the upstream systems document keys but enforce nothing, so the
readers never infer types and never trust a NOT NULL.
"""

from pyspark.sql import types as T

SEND_LOG_SCHEMA = T.StructType(
    [
        T.StructField("send_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("sender_account_id", T.StringType()),
        T.StructField("recipient_email", T.StringType()),
        T.StructField("recipient_mx_provider", T.StringType()),
        T.StructField("send_date", T.DateType()),
        T.StructField("send_status", T.StringType()),
        T.StructField("has_human_reply", T.BooleanType()),
        T.StructField("has_auto_reply", T.BooleanType()),
        T.StructField("has_opportunity", T.BooleanType()),
        T.StructField("is_bounced", T.BooleanType()),
        T.StructField("is_warmup", T.BooleanType()),
        T.StructField("is_internal_test", T.BooleanType()),
        T.StructField("synced_at", T.TimestampNTZType()),
    ]
)

LEADS_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("lead_source_raw", T.StringType()),
        T.StructField("industry_raw", T.StringType()),
        T.StructField("cohort_flag", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SENDER_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("sender_account_id", T.StringType()),
        T.StructField("sender_esp", T.StringType()),
        T.StructField("sender_domain", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SEND_LOG_COLUMNS = tuple(SEND_LOG_SCHEMA.fieldNames())
# The send's content columns: everything except its key and its sync time.
SEND_STATE_COLUMNS = tuple(c for c in SEND_LOG_COLUMNS if c not in ("send_id", "synced_at"))

CUBE_SCHEMA = T.StructType(
    [
        T.StructField("send_week", T.DateType()),
        T.StructField("cohort_type", T.StringType()),
        T.StructField("sender_esp", T.StringType()),
        T.StructField("recipient_class", T.StringType()),
        T.StructField("lead_source", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("sends", T.LongType()),
        T.StructField("human_replies", T.LongType()),
        T.StructField("auto_replies", T.LongType()),
        T.StructField("opportunities", T.LongType()),
        T.StructField("bounces", T.LongType()),
        T.StructField("hrr_pct", T.DoubleType()),
        T.StructField("auto_rr_pct", T.DoubleType()),
        T.StructField("opp_rate_pct", T.DoubleType()),
        T.StructField("bounce_rate_pct", T.DoubleType()),
        T.StructField("emails_per_opp", T.LongType()),
    ]
)
