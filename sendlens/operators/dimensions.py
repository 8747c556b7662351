"""Lead, recipient and week dimensions derived from raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TAXONOMY, Taxonomy
from ..functions import classify
from ..functions.sqltext import (
    cohort_sql,
    current_sends_sql,
    industry_sql,
    recipient_class_sql,
    week_sql,
)


def lead_dimension(leads: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Each lead with its derived cohort and normalized industry; raw columns unchanged.

    The cohort is recomputed from the source text on every read; the ingestion-time
    ``cohort_flag`` is carried for audits but decides nothing.
    """
    return leads.select(
        "lead_id",
        "lead_source_raw",
        classify.cohort_type("lead_source_raw", taxonomy).alias("cohort_type"),
        "industry_raw",
        classify.industry("industry_raw", taxonomy).alias("industry"),
        "cohort_flag",
        "created_at",
    )


def cube_lead_columns(leads: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The three cube dimensions a lead contributes, keyed by lead_id."""
    return leads.select(
        "lead_id",
        classify.cohort_type("lead_source_raw", taxonomy).alias("cohort_type"),
        F.col("lead_source_raw").alias("lead_source"),
        classify.industry("industry_raw", taxonomy).alias("industry"),
    )


def recipient_classes(current: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Each send with its recipient class."""
    return current.select(
        "send_id",
        "recipient_email",
        "recipient_mx_provider",
        classify.recipient_class(taxonomy=taxonomy).alias("recipient_class"),
    )


def send_weeks(current: DataFrame) -> DataFrame:
    """Each send with its Monday-start week, calendar year and ISO week number."""
    return current.select(
        "send_id",
        "send_date",
        classify.send_week().alias("send_week"),
        classify.send_year().alias("send_year"),
        classify.send_iso_week().alias("send_iso_week"),
    )


def _reference_sql():
    leads = f"""SELECT lead_id, lead_source_raw, {cohort_sql()} AS cohort_type, industry_raw,
        {industry_sql()} AS industry, cohort_flag, created_at FROM leads"""
    classes = f"""SELECT send_id, recipient_email, recipient_mx_provider,
        {recipient_class_sql()} AS recipient_class FROM ({current_sends_sql()}) cur"""
    weeks = f"""SELECT send_id, send_date, {week_sql()} AS send_week,
        CAST(year(send_date) AS INTEGER) AS send_year,
        CAST(weekofyear(send_date) AS INTEGER) AS send_iso_week FROM ({current_sends_sql()}) cur"""
    return leads, classes, weeks


# Reference statements for the lead, recipient and week dimensions.
LEAD_DIMENSION_SQL, RECIPIENT_CLASSES_SQL, SEND_WEEKS_SQL = _reference_sql()
