"""The cube under one catalog name that every session can query.

The name stands for a view over the files of the three source tables, not for a copy: each query
lists the files anew and so sees all rows delivered by then.  The view is stored in the session
catalog.  With a metastore behind the catalog the name outlives the application; Spark's
built-in catalog keeps it for all sessions of one application.

A stored view needs SQL text, so the cube is stated here once more, in the form that Spark runs
fastest: latest states by one aggregate per send, the address reduced to its class before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_TAXONOMY, Taxonomy
from ..functions.sqltext import COUNTS_SQL, DIMS_SQL, cohort_sql, eligible_sql, industry_sql, recipient_class_sql, week_sql
from ..sources.tables import LEADS_TABLE, SEND_LOG_TABLE, SENDER_ACCOUNTS_TABLE, table_path

SHARED_CUBE = "shared_email_cube"


def _files(folder: str, table: str) -> str:
    return "parquet.`" + table_path(folder, table).replace("`", "``") + "`"


def _rate(count: str, places: int) -> str:
    """100 * count / sends, exact in decimals and rounded half away from zero."""
    return f"cast(round(cast(100 * {count} AS decimal(18,0)) / cast(sends AS decimal(18,0)), {places}) AS double)"


def shared_cube_sql(folder: str, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> str:
    """The cube over the files in ``folder``, as Spark SQL."""
    recipient = recipient_class_sql(taxonomy=taxonomy).replace("ends_with(", "endswith(")
    flags = "has_human_reply, has_auto_reply, has_opportunity, is_bounced"
    return f"""
        WITH logged AS (
            SELECT send_id, synced_at, lead_id, sender_account_id, send_date, {flags},
                   {recipient} AS recipient_class, {eligible_sql()} AS eligible
            FROM {_files(folder, SEND_LOG_TABLE)}
        ), current AS (
            SELECT max_by(struct(lead_id, sender_account_id, send_date, {flags}, recipient_class, eligible), synced_at) AS s
            FROM logged GROUP BY send_id
        ), enriched AS (
            SELECT {week_sql("s.send_date")} AS send_week, {cohort_sql("l.lead_source_raw", taxonomy)} AS cohort_type,
                   a.sender_esp, s.recipient_class, l.lead_source_raw AS lead_source,
                   {industry_sql("l.industry_raw", taxonomy)} AS industry,
                   s.has_human_reply, s.has_auto_reply, s.has_opportunity, s.is_bounced
            FROM current
            JOIN {_files(folder, LEADS_TABLE)} l ON s.lead_id = l.lead_id
            JOIN {_files(folder, SENDER_ACCOUNTS_TABLE)} a ON s.sender_account_id = a.sender_account_id
            WHERE s.eligible
        ), counted AS (
            SELECT {DIMS_SQL}, {COUNTS_SQL} FROM enriched GROUP BY {DIMS_SQL}
        )
        SELECT *, {_rate("human_replies", 4)} AS hrr_pct, {_rate("auto_replies", 4)} AS auto_rr_pct,
               {_rate("opportunities", 6)} AS opp_rate_pct, {_rate("bounces", 4)} AS bounce_rate_pct,
               cast(round(cast(sends AS decimal(18,0)) / cast(nullif(opportunities, 0) AS decimal(18,0)), 0) AS bigint)
                   AS emails_per_opp
        FROM counted
    """


def publish_shared_cube(spark: SparkSession, folder: str, name: str = SHARED_CUBE, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> str:
    """Store the view under ``name`` in the catalog's default database; returns the full name.

    Publishing again replaces the view by the same one.  The full name cannot be hidden by an
    analyst's temporary view of the same name.
    """
    full = f"spark_catalog.default.{name}"
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {shared_cube_sql(folder, taxonomy)}")
    return full


def read_shared_cube(spark: SparkSession, name: str = SHARED_CUBE) -> DataFrame:
    """The published cube as a session of its own sees it now."""
    return spark.newSession().table(f"spark_catalog.default.{name}")
