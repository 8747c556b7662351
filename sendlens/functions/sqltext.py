"""Snippets of portable SQL used by the reference queries that accompany each job.

Each job ships a SQL statement stating what it returns over the three source tables
(``email_send_events``, ``leads``, ``sender_accounts``), written for DuckDB.  The tests run
it next to the Spark job and compare.  Rates are rounded with integer arithmetic,
``(2*100*10^s*n + d) // (2*d) / 10^s``, which is exact half-away-from-zero rounding for
non-negative counts and gives the same double as Spark's decimal rounding.
"""

from __future__ import annotations

from ..config import (
    DEFAULT_TAXONOMY,
    OTHER_INDUSTRY,
)


def quote_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def pct_sql(n: str, d: str, scale: int) -> str:
    """100*n/d rounded half away from zero to ``scale`` places, NULL when d is 0 or NULL."""
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(((CAST({n} AS HUGEINT) * {2 * 100 * 10**scale}"
        f" + ({d})) // (2 * CAST({d} AS HUGEINT))) AS DOUBLE) / {10**scale} END"
    )


def scaled_pct_sql(n: str, d: str, scale: int) -> str:
    """The same rate as an integer count of 10^-scale units (for exact follow-up arithmetic)."""
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(((CAST({n} AS HUGEINT) * {2 * 100 * 10**scale}"
        f" + ({d})) // (2 * CAST({d} AS HUGEINT))) AS BIGINT) END"
    )


def per_sql(n: str, d: str) -> str:
    """n/d rounded half away from zero to a whole number, NULL when d is 0 or NULL."""
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST((2 * CAST({n} AS HUGEINT) + ({d}))"
        f" // (2 * CAST({d} AS HUGEINT)) AS BIGINT) END"
    )


def signed_round_sql(num: str, den: str) -> str:
    """num/den (den > 0, num any sign) rounded half away from zero to an integer."""
    return (
        f"CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den}))"
        f" ELSE -((-2 * ({num}) + ({den})) // (2 * ({den}))) END"
    )


def ratio_sql(n: str, d: str) -> str:
    return f"CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0)"


def cohort_sql(source: str = "lead_source_raw", taxonomy=DEFAULT_TAXONOMY) -> str:
    return (
        f"CASE WHEN {source} IN ({quote_list(taxonomy.intent_sources)}) "
        "THEN 'intent' ELSE 'prospecting' END"
    )


def industry_sql(raw: str = "industry_raw", taxonomy=DEFAULT_TAXONOMY) -> str:
    branches = " ".join(
        f"WHEN {raw} IN ({quote_list(values)}) THEN '{vertical}'"
        for vertical, values in taxonomy.industry_verticals.items()
    )
    return f"CASE {branches} ELSE '{OTHER_INDUSTRY}' END"


def recipient_class_sql(
    email: str = "recipient_email", mx: str = "recipient_mx_provider", taxonomy=DEFAULT_TAXONOMY
) -> str:
    personal = " OR ".join(
        f"ends_with(lower({email}), '{s.lower()}')" for s in taxonomy.personal_suffixes
    )
    return (
        f"CASE WHEN ends_with(lower({email}), '{taxonomy.gmail_suffix.lower()}') THEN 'gmail_personal'"
        f" WHEN {personal} THEN 'personal'"
        f" WHEN {mx} = 'google' THEN 'gmail_workspace_business'"
        f" WHEN {mx} = 'microsoft' THEN 'ms_m365_business'"
        " ELSE 'business' END"
    )


def week_sql(d: str = "send_date") -> str:
    return f"CAST(date_trunc('week', {d}) AS DATE)"


def eligible_sql(alias: str = "") -> str:
    """Sent, not warm-up, not internal test; a NULL in any of them is not TRUE."""
    p = f"{alias}." if alias else ""
    return f"{p}is_warmup = false AND {p}is_internal_test = false AND {p}send_status = 'sent'"


ELIGIBLE_PREDICATE_SQL = eligible_sql()
HUMAN_REPLY_SQL = "has_human_reply = true AND has_auto_reply = false"


def current_sends_sql(where_sync: str = "") -> str:
    """Latest synced row per send_id (optionally of the log cut at a sync time)."""
    cut = f" WHERE {where_sync}" if where_sync else ""
    return (
        f"SELECT * FROM email_send_events{cut} "
        "QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY synced_at DESC) = 1"
    )


def enriched_sql(where_sync: str = "", active_only: bool = False) -> str:
    """Eligible current sends joined to leads and accounts, with the six dimensions."""
    active = " AND a.is_active = true" if active_only else ""
    return f"""
        SELECT e.send_id, e.lead_id, e.campaign_id, e.sender_account_id, e.send_date,
               {week_sql('e.send_date')} AS send_week,
               {cohort_sql('l.lead_source_raw')} AS cohort_type,
               a.sender_esp,
               {recipient_class_sql('e.recipient_email', 'e.recipient_mx_provider')} AS recipient_class,
               l.lead_source_raw AS lead_source,
               {industry_sql('l.industry_raw')} AS industry,
               e.has_human_reply, e.has_auto_reply, e.has_opportunity, e.is_bounced
        FROM ({current_sends_sql(where_sync)}) e
        JOIN leads l ON e.lead_id = l.lead_id
        JOIN sender_accounts a ON e.sender_account_id = a.sender_account_id{active}
        WHERE {eligible_sql('e')}
    """


COUNTS_SQL = f"""count(*) AS sends,
       count(*) FILTER (WHERE {HUMAN_REPLY_SQL}) AS human_replies,
       count(*) FILTER (WHERE has_auto_reply = true) AS auto_replies,
       count(*) FILTER (WHERE has_opportunity = true) AS opportunities,
       count(*) FILTER (WHERE is_bounced = true) AS bounces"""

CUBE_RATES_SQL = f"""{pct_sql('human_replies', 'sends', 4)} AS hrr_pct,
       {pct_sql('auto_replies', 'sends', 4)} AS auto_rr_pct,
       {pct_sql('opportunities', 'sends', 6)} AS opp_rate_pct,
       {pct_sql('bounces', 'sends', 4)} AS bounce_rate_pct,
       {per_sql('sends', 'opportunities')} AS emails_per_opp"""

DIMS_SQL = "send_week, cohort_type, sender_esp, recipient_class, lead_source, industry"
COUNT_NAMES_SQL = "sends, human_replies, auto_replies, opportunities, bounces"


def cube_sql(where_sync: str = "", active_only: bool = False) -> str:
    """The cube as one SELECT."""
    return f"""
        SELECT {DIMS_SQL}, {COUNT_NAMES_SQL}, {CUBE_RATES_SQL}
        FROM (SELECT {DIMS_SQL}, {COUNTS_SQL}
              FROM ({enriched_sql(where_sync, active_only)}) enr
              GROUP BY {DIMS_SQL}) counts
    """


def with_cube(body: str) -> str:
    """A statement over the cube, exposed to ``body`` as the relation ``cube``."""
    return f"WITH cube AS ({cube_sql()}) {body}"


def with_enriched(body: str) -> str:
    return f"WITH enriched AS ({enriched_sql()}) {body}"


def with_current(body: str) -> str:
    return f"WITH cur AS ({current_sends_sql()}) {body}"
