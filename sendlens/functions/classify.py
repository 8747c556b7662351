"""Classification rules as Column expressions.

All rules are first-match ``CASE`` chains of built-in expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_TAXONOMY, OTHER_INDUSTRY, Taxonomy


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cohort_type(source="lead_source_raw", taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """'intent' for an exact intent source; 'prospecting' for anything else, NULL included."""
    return F.when(_col(source).isin(*taxonomy.intent_sources), F.lit("intent")).otherwise(
        F.lit("prospecting")
    )


def industry(raw="industry_raw", taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Map exact raw industry text to a vertical; anything else is 'other'."""
    expr = None
    for vertical, values in taxonomy.industry_verticals.items():
        cond = _col(raw).isin(*values)
        expr = F.when(cond, F.lit(vertical)) if expr is None else expr.when(cond, F.lit(vertical))
    return expr.otherwise(F.lit(OTHER_INDUSTRY))


def _ends_with_any(lowered: Column, suffixes) -> Column:
    cond = None
    for suffix in suffixes:
        c = lowered.endswith(suffix.lower())
        cond = c if cond is None else (cond | c)
    return cond


def recipient_class(
    email="recipient_email",
    mx_provider="recipient_mx_provider",
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> Column:
    """Five recipient classes, first match wins.

    Suffix tests ignore case but not white space; provider tests are case-sensitive.  A
    NULL address skips the suffix rules, a NULL provider fails the provider rules.
    """
    lowered = F.lower(_col(email))
    mx = _col(mx_provider)
    return (
        F.when(lowered.endswith(taxonomy.gmail_suffix.lower()), F.lit("gmail_personal"))
        .when(_ends_with_any(lowered, taxonomy.personal_suffixes), F.lit("personal"))
        .when(mx == F.lit("google"), F.lit("gmail_workspace_business"))
        .when(mx == F.lit("microsoft"), F.lit("ms_m365_business"))
        .otherwise(F.lit("business"))
    )


def send_week(send_date="send_date") -> Column:
    """The Monday on or before the date (a date, independent of the session time zone)."""
    return F.trunc(_col(send_date), "week")


def send_year(send_date="send_date") -> Column:
    return F.year(_col(send_date))


def send_iso_week(send_date="send_date") -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(send_date))


def is_eligible(
    status="send_status", warmup="is_warmup", internal_test="is_internal_test"
) -> Column:
    """Sent, not warm-up, not internal test; a NULL in any of the three is not eligible."""
    return F.coalesce(
        (_col(status) == F.lit("sent")) & (~_col(warmup)) & (~_col(internal_test)),
        F.lit(False),
    )


def is_true(flag) -> Column:
    """TRUE only for TRUE; FALSE for FALSE and NULL."""
    return F.coalesce(_col(flag), F.lit(False))


def is_human_reply(human="has_human_reply", auto="has_auto_reply") -> Column:
    """A person replied and no automatic reply is recorded (a NULL auto flag disqualifies)."""
    return F.coalesce(_col(human) & ~_col(auto), F.lit(False))
