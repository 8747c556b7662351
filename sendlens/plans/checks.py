"""Reconciliation checks: each returns its violation rows, and no rows means it passed.

Source-side checks need counts over each send's current state.  Rather than deduplicating
the send log once per check, ``source_daily_totals`` reduces it once to a table of counts
per send date (a few hundred rows however large the log is); every source-side check
reads that table.  Cube-side checks read the cube.  Neither side joins the other: the
one-row comparisons are a single aggregate over a union of the two inputs, so no cross
join and no broadcast of anything unbounded is involved.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import COHORTS, DEFAULT_TAXONOMY, DEFAULTS, RECIPIENT_CLASSES, Taxonomy
from ..functions import classify
from ..functions.sqltext import (
    HUMAN_REPLY_SQL,
    cohort_sql,
    eligible_sql,
    pct_sql,
    quote_list,
    signed_round_sql,
    with_cube,
)
from ..functions.rates import pct
from ..operators.joins import bounded_broadcast
from ..operators.cube import build_cube
from ..operators.enrich import send_states
from ..session import materialize

# ---------------------------------------------------------------- source totals

SOURCE_MEASURES = (
    "eligible_sends",
    "eligible_human_replies",
    "eligible_auto_replies",
    "eligible_opportunities",
    "eligible_bounces",
    "sent",
    "sent_warmup_or_test",
)


def source_daily_totals(log: DataFrame, inactive_accounts: DataFrame | None = None) -> DataFrame:
    """Counts over each send's current state, per send_date, with no joins.

    One shuffle on send_id (with partial aggregation) and one tiny aggregate by date.
    ``inactive_accounts`` (sender_account_id) removes sends of those accounts, to reconcile
    a cube built with ``active_only``; sends of unknown accounts stay, so orphans still show.
    """
    return totals_from_states(send_states(log), inactive_accounts)


def totals_from_states(states: DataFrame, inactive_accounts: DataFrame | None = None) -> DataFrame:
    """``source_daily_totals`` from one-row-per-send states (``send_states`` output)."""
    state = states.select(
        "send_date",
        "sender_account_id",
        "_eligible",
        "_sent",
        "_warmup_or_test",
        classify.is_human_reply().alias("_human"),
        classify.is_true("has_auto_reply").alias("_auto"),
        classify.is_true("has_opportunity").alias("_opp"),
        classify.is_true("is_bounced").alias("_bounce"),
    )
    if inactive_accounts is not None:
        state = state.join(bounded_broadcast(inactive_accounts.select("sender_account_id")), "sender_account_id", "left_anti")
    e = F.col("_eligible")
    return state.groupBy("send_date").agg(
        F.count_if(e).alias("eligible_sends"),
        F.count_if(e & F.col("_human")).alias("eligible_human_replies"),
        F.count_if(e & F.col("_auto")).alias("eligible_auto_replies"),
        F.count_if(e & F.col("_opp")).alias("eligible_opportunities"),
        F.count_if(e & F.col("_bounce")).alias("eligible_bounces"),
        F.count_if(F.col("_sent")).alias("sent"),
        F.count_if(F.col("_sent") & F.col("_warmup_or_test")).alias("sent_warmup_or_test"),
    )


def _total(col: str) -> Column:
    return F.coalesce(F.sum(F.col(col)), F.lit(0)).cast("bigint")


def _side_by_side(cube: DataFrame, cube_cols: dict, source: DataFrame, source_cols: dict) -> DataFrame:
    """One row of totals: each ``cube_cols`` sum over the cube, each ``source_cols`` sum over
    ``source``.  Computed as one aggregate over a union of the two, so it always has one row
    (0 over no rows) and needs no join."""
    names = [*cube_cols, *source_cols, "_cube_rows"]
    zero = F.lit(0).cast("bigint")
    left = cube.select(
        *[F.col(c).cast("bigint").alias(n) for n, c in cube_cols.items()],
        *[zero.alias(n) for n in source_cols],
        F.lit(1).cast("bigint").alias("_cube_rows"),
    )
    right = source.select(
        *[zero.alias(n) for n in cube_cols],
        *[F.col(c).cast("bigint").alias(n) for n, c in source_cols.items()],
        zero.alias("_cube_rows"),
    )
    return left.unionByName(right).agg(*[_total(n).alias(n) for n in names])


def _in_window(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def _sum_or_zero(df: DataFrame, cond: Column, column: str = "sends") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(column)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- checks 1-10


def check_total_sends(cube: DataFrame, source: DataFrame, literal: bool = False) -> DataFrame:
    """CHECK 1: the cube's total sends against the eligible current sends in the source.

    ``source`` is ``source_daily_totals(log)``.  Sends with unmatched lead or account ids
    make a difference by design.  With ``literal=True`` an empty cube sums to NULL and the
    check passes, as a plain SUM comparison would.
    """
    totals = _side_by_side(cube, {"cube_sends": "sends"}, source, {"source_sends": "eligible_sends"})
    if literal:
        totals = totals.withColumn(
            "cube_sends", F.when(F.col("_cube_rows") > 0, F.col("cube_sends"))
        )
    return totals.where(F.col("cube_sends") != F.col("source_sends")).select(
        F.lit("CHECK 1: Total sends mismatch").alias("check_name"),
        "cube_sends",
        "source_sends",
        (F.col("source_sends") - F.col("cube_sends")).alias("difference"),
    )


def _cohort_sums(cube: DataFrame) -> DataFrame:
    return cube.agg(
        _sum_or_zero(cube, F.col("cohort_type") == F.lit("intent")).alias("intent_sends"),
        _sum_or_zero(cube, F.col("cohort_type") == F.lit("prospecting")).alias("prospecting_sends"),
        F.coalesce(F.sum("sends"), F.lit(0)).cast("bigint").alias("total_sends"),
    )


def check_cohort_split(cube: DataFrame) -> DataFrame:
    """CHECK 2: intent + prospecting sends must equal all sends."""
    sums = _cohort_sums(cube).withColumn(
        "sum_of_cohorts", F.col("intent_sends") + F.col("prospecting_sends")
    )
    return sums.where(F.col("sum_of_cohorts") != F.col("total_sends")).select(
        F.lit("CHECK 2: Cohort split leakage").alias("check_name"),
        "intent_sends",
        "prospecting_sends",
        "sum_of_cohorts",
        "total_sends",
        (F.col("total_sends") - F.col("sum_of_cohorts")).alias("leaked_sends"),
    )


def _outside(column: str, allowed) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*allowed)


def check_cohort_domain(cube: DataFrame) -> DataFrame:
    """CHECK 3: lead sources whose cube rows carry a missing or unknown cohort."""
    bad = cube.where(_outside("cohort_type", COHORTS))
    return (
        bad.groupBy("lead_source")
        .agg(F.count(F.lit(1)).alias("unclassified_rows"), F.sum("sends").cast("bigint").alias("unclassified_sends"))
        .select(
            F.lit("CHECK 3: Unclassified cohort").alias("check_name"),
            "lead_source",
            "unclassified_rows",
            "unclassified_sends",
        )
        .orderBy(F.col("unclassified_sends").desc_nulls_last())
    )


def check_recipient_domain(cube: DataFrame) -> DataFrame:
    """CHECK 4: recipient classes outside the five known classes (exact, case-sensitive)."""
    bad = cube.where(_outside("recipient_class", RECIPIENT_CLASSES))
    return bad.groupBy("recipient_class").agg(
        F.count(F.lit(1)).alias("rows_affected"), F.sum("sends").cast("bigint").alias("sends_affected")
    ).select(
        F.lit("CHECK 4: Unclassified recipient class").alias("check_name"),
        "recipient_class",
        "rows_affected",
        "sends_affected",
    )


def check_duplicate_sends(log: DataFrame) -> DataFrame:
    """CHECK 5: send_ids the platform reused for more than one distinct send.

    Over non-warm-up, non-test rows of any status, a send_id with more than one distinct
    (lead_id, send_date) pair is flagged; repeated syncs of one send are not.  Both steps
    are aggregations, so a send_id with very many rows is combined map-side.
    """
    rows = log.where((F.col("is_warmup") == F.lit(False)) & (F.col("is_internal_test") == F.lit(False)))
    pairs = rows.select("send_id", "lead_id", "send_date").distinct()
    return (
        pairs.groupBy("send_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .select(F.lit("CHECK 5: Duplicate send_ids").alias("check_name"), "send_id", "duplicate_count")
    )


def check_date_coverage(
    cube: DataFrame,
    source: DataFrame,
    as_of: dt.date = DEFAULTS.as_of,
    days: int = 30,
    literal: bool = False,
) -> DataFrame:
    """CHECK 6: recent dates with eligible sends whose week is missing from the cube.

    The cube side is cut at the Monday on or before ``as_of - days`` so a partial first
    week is not flagged; ``literal=True`` cuts both sides at the same day instead.
    """
    cutoff = F.date_sub(F.lit(as_of), days)
    dates = source.where((F.col("eligible_sends") > 0) & (F.col("send_date") >= cutoff)).select(
        "send_date", classify.send_week("send_date").alias("_week")
    )
    week_cut = cutoff if literal else F.trunc(cutoff, "week")
    weeks = cube.where(F.col("send_week") >= week_cut).select(F.col("send_week").alias("_week")).distinct()
    return (
        dates.join(weeks, "_week", "left_anti")
        .select(F.lit("CHECK 6: Missing dates").alias("check_name"), F.col("send_date").alias("missing_date"))
        .orderBy("missing_date")
    )


def check_warmup_excluded(cube: DataFrame, source: DataFrame) -> DataFrame:
    """CHECK 7: the cube holds more sends than remain after removing warm-up and tests.

    One-sided: a smaller cube passes.
    """
    totals = _side_by_side(
        cube,
        {"cube_sends": "sends"},
        source,
        {"all_sent": "sent", "warmup_in_source": "sent_warmup_or_test"},
    ).withColumn("expected_cube_sends", F.col("all_sent") - F.col("warmup_in_source"))
    return totals.where(F.col("cube_sends") > F.col("expected_cube_sends")).select(
        F.lit("CHECK 7: Warmup/internal leaking into cube").alias("check_name"),
        "cube_sends",
        "all_sent",
        "warmup_in_source",
        "expected_cube_sends",
    )


def check_rate_bounds(cube: DataFrame) -> DataFrame:
    """CHECK 8: rates outside 0-100, or replies or opportunities above sends.

    NULL comparisons do not flag.
    """
    bad = (
        (F.col("hrr_pct") < 0)
        | (F.col("hrr_pct") > 100)
        | (F.col("opp_rate_pct") < 0)
        | (F.col("opp_rate_pct") > 100)
        | (F.col("human_replies") > F.col("sends"))
        | (F.col("opportunities") > F.col("sends"))
    )
    return cube.where(bad).select(
        F.lit("CHECK 8: Rate out of bounds").alias("check_name"),
        "cohort_type",
        "sender_esp",
        "lead_source",
        "sends",
        "human_replies",
        "hrr_pct",
        "opp_rate_pct",
    )


def check_industry_coverage(cube: DataFrame, max_other: float = 0.30) -> DataFrame:
    """CHECK 9: too large a share of sends in industry 'other' (strictly above the limit).

    The comparison is exact decimal arithmetic, so exactly 30 % passes.
    """
    sums = cube.agg(
        _sum_or_zero(cube, F.col("industry") == F.lit("other")).alias("other_sends"),
        F.coalesce(F.sum("sends"), F.lit(0)).cast("bigint").alias("total_sends"),
    )
    limit = F.lit(Decimal(str(max_other))).cast("decimal(10,6)")
    over = F.col("other_sends").cast("decimal(20,0)") > F.col("total_sends").cast("decimal(20,0)") * limit
    return sums.where((F.col("total_sends") > 0) & over).select(
        F.lit('CHECK 9: Too many leads in industry "other"').alias("check_name"),
        "other_sends",
        "total_sends",
        pct("other_sends", "total_sends", 1).alias("other_pct"),
    )


def check_source_mapping(
    leads: DataFrame,
    as_of: dt.date = DEFAULTS.as_of,
    days: int = 90,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """CHECK 10: sources of recently created leads that no cohort rule maps.

    Uses the same vocabulary as the cohort rule, so the two lists cannot drift.  NULL is
    reported once; case and white-space variants are unmapped.
    """
    since = F.date_sub(F.lit(as_of), days).cast("timestamp_ntz")
    recent = leads.where(F.col("created_at") >= since)
    unmapped = recent.where(_outside("lead_source_raw", taxonomy.known_sources))
    return unmapped.select("lead_source_raw").distinct().select(
        F.lit("CHECK 10: Unmapped lead source").alias("check_name"), "lead_source_raw"
    )


# ---------------------------------------------------------------- publication checks


def check_window_total(
    cube: DataFrame,
    source: DataFrame,
    start: dt.date = DEFAULTS.window_start,
    end: dt.date = DEFAULTS.window_end,
    literal: bool = False,
) -> DataFrame:
    """Cube sends in the report window against eligible source sends dated in it.

    Weeks are compared with dates as written, so a window not aligned to whole weeks can
    differ; align it first with ``report.full_weeks``.  With ``literal=True`` a window with
    no cube rows sums to NULL and passes, as a plain SUM comparison would.
    """
    totals = _side_by_side(
        _in_window(cube, "send_week", start, end),
        {"cube_sends": "sends"},
        _in_window(source, "send_date", start, end),
        {"source_sends": "eligible_sends"},
    )
    if literal:
        totals = totals.withColumn("cube_sends", F.when(F.col("_cube_rows") > 0, F.col("cube_sends")))
    return totals.where(F.col("cube_sends") != F.col("source_sends")).select(
        "cube_sends", "source_sends"
    )


def check_window_cohort_split(
    cube: DataFrame,
    start: dt.date = DEFAULTS.window_start,
    end: dt.date = DEFAULTS.window_end,
) -> DataFrame:
    """Intent and prospecting sends must add up to all sends in the report window."""
    sums = _cohort_sums(_in_window(cube, "send_week", start, end))
    return sums.where(F.col("intent_sends") + F.col("prospecting_sends") != F.col("total_sends")).select(
        F.col("intent_sends").alias("i"), F.col("prospecting_sends").alias("p"), F.col("total_sends").alias("total")
    )


OUTCOME_MEASURES = {
    "sends": "eligible_sends",
    "human_replies": "eligible_human_replies",
    "auto_replies": "eligible_auto_replies",
    "opportunities": "eligible_opportunities",
    "bounces": "eligible_bounces",
}


def check_outcome_totals(cube: DataFrame, source: DataFrame) -> DataFrame:
    """Reconcile sends, replies, opportunities and bounces of the cube with the source."""
    totals = _side_by_side(
        cube,
        {f"cube_{m}": m for m in OUTCOME_MEASURES},
        source,
        {f"source_{m}": s for m, s in OUTCOME_MEASURES.items()},
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"cube_{m}").alias("cube_value"),
                    F.col(f"source_{m}").alias("source_value"),
                )
                for m in OUTCOME_MEASURES
            ]
        )
    )
    return (
        totals.select(rows)
        .where(F.col("cube_value") != F.col("source_value"))
        .withColumn("difference", F.col("source_value") - F.col("cube_value"))
    )


def cohort_flag_audit(leads: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per lead source: the ingestion-time cohort flag against the cohort the rule derives."""
    derived = classify.cohort_type("lead_source_raw", taxonomy)
    flag = F.col("cohort_flag")
    return (
        leads.withColumn("derived_cohort", derived)
        .groupBy("lead_source_raw", "derived_cohort")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(flag.isNull()).alias("flag_missing"),
            F.count_if(flag.isNotNull() & (flag != F.col("derived_cohort"))).alias("flag_mismatch"),
        )
        .select("lead_source_raw", "derived_cohort", "leads", "flag_missing", "flag_mismatch")
    )


def cohort_flag_drift(leads: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per week of creation: the share of leads whose ingestion-time cohort flag contradicts the rule."""
    flag = F.col("cohort_flag")
    return (
        leads.groupBy(classify.send_week(F.col("created_at").cast("date")).alias("created_week"))
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(flag.isNull()).alias("flag_missing"),
            F.count_if(flag != classify.cohort_type("lead_source_raw", taxonomy)).alias("flag_mismatch"),
        )
        .withColumn("mismatch_pct", pct("flag_mismatch", "leads", 4))
    )


# ---------------------------------------------------------------- reference SQL

_ELIGIBLE_CUR = f"(SELECT * FROM cur WHERE {eligible_sql()})"


def _totals_sql(body: str) -> str:
    return with_cube(f", cur AS (SELECT * FROM email_send_events QUALIFY row_number() OVER "
                     f"(PARTITION BY send_id ORDER BY synced_at DESC) = 1) {body}")


CHECK_TOTAL_SENDS_SQL = _totals_sql(f"""
, t AS (SELECT (SELECT coalesce(sum(sends), 0) FROM cube) AS cube_sends,
               (SELECT count(*) FROM {_ELIGIBLE_CUR} e) AS source_sends)
SELECT 'CHECK 1: Total sends mismatch' AS check_name, CAST(cube_sends AS BIGINT) AS cube_sends,
       CAST(source_sends AS BIGINT) AS source_sends, CAST(source_sends - cube_sends AS BIGINT) AS difference
FROM t WHERE cube_sends <> source_sends
""")

CHECK_COHORT_SPLIT_SQL = with_cube("""
, t AS (SELECT coalesce(sum(CASE WHEN cohort_type = 'intent' THEN sends ELSE 0 END), 0) AS i,
               coalesce(sum(CASE WHEN cohort_type = 'prospecting' THEN sends ELSE 0 END), 0) AS p,
               coalesce(sum(sends), 0) AS total FROM cube)
SELECT 'CHECK 2: Cohort split leakage' AS check_name, CAST(i AS BIGINT) AS intent_sends,
       CAST(p AS BIGINT) AS prospecting_sends, CAST(i + p AS BIGINT) AS sum_of_cohorts,
       CAST(total AS BIGINT) AS total_sends, CAST(total - i - p AS BIGINT) AS leaked_sends
FROM t WHERE i + p <> total
""")

CHECK_COHORT_DOMAIN_SQL = with_cube("""
SELECT 'CHECK 3: Unclassified cohort' AS check_name, lead_source, count(*) AS unclassified_rows,
       CAST(sum(sends) AS BIGINT) AS unclassified_sends
FROM cube WHERE cohort_type IS NULL OR cohort_type NOT IN ('intent', 'prospecting')
GROUP BY lead_source
""")

CHECK_RECIPIENT_DOMAIN_SQL = with_cube(f"""
SELECT 'CHECK 4: Unclassified recipient class' AS check_name, recipient_class,
       count(*) AS rows_affected, CAST(sum(sends) AS BIGINT) AS sends_affected
FROM cube WHERE recipient_class IS NULL OR recipient_class NOT IN ({quote_list(RECIPIENT_CLASSES)})
GROUP BY recipient_class
""")

CHECK_DUPLICATE_SENDS_SQL = """
SELECT 'CHECK 5: Duplicate send_ids' AS check_name, send_id, count(*) AS duplicate_count
FROM (SELECT DISTINCT send_id, lead_id, send_date FROM email_send_events
      WHERE is_warmup = false AND is_internal_test = false) d
GROUP BY send_id HAVING count(*) > 1
"""

CHECK_DATE_COVERAGE_SQL = _totals_sql(f"""
SELECT DISTINCT 'CHECK 6: Missing dates' AS check_name, e.send_date AS missing_date
FROM {_ELIGIBLE_CUR} e
WHERE e.send_date >= DATE '2025-12-29' - INTERVAL 30 DAY
  AND CAST(date_trunc('week', e.send_date) AS DATE) NOT IN (
      SELECT send_week FROM cube
      WHERE send_week >= CAST(date_trunc('week', DATE '2025-12-29' - INTERVAL 30 DAY) AS DATE))
""")

CHECK_WARMUP_EXCLUDED_SQL = _totals_sql("""
, t AS (SELECT (SELECT coalesce(sum(sends), 0) FROM cube) AS cube_sends,
               (SELECT count(*) FROM cur WHERE send_status = 'sent') AS all_sent,
               (SELECT count(*) FROM cur WHERE send_status = 'sent'
                  AND (is_warmup = true OR is_internal_test = true)) AS warmup_in_source)
SELECT 'CHECK 7: Warmup/internal leaking into cube' AS check_name, CAST(cube_sends AS BIGINT) AS cube_sends,
       CAST(all_sent AS BIGINT) AS all_sent, CAST(warmup_in_source AS BIGINT) AS warmup_in_source,
       CAST(all_sent - warmup_in_source AS BIGINT) AS expected_cube_sends
FROM t WHERE cube_sends > all_sent - warmup_in_source
""")

CHECK_RATE_BOUNDS_SQL = with_cube("""
SELECT 'CHECK 8: Rate out of bounds' AS check_name, cohort_type, sender_esp, lead_source, sends,
       human_replies, hrr_pct, opp_rate_pct
FROM cube WHERE hrr_pct < 0 OR hrr_pct > 100 OR opp_rate_pct < 0 OR opp_rate_pct > 100
   OR human_replies > sends OR opportunities > sends
""")

CHECK_INDUSTRY_COVERAGE_SQL = with_cube(f"""
, t AS (SELECT coalesce(sum(CASE WHEN industry = 'other' THEN sends ELSE 0 END), 0) AS o,
               coalesce(sum(sends), 0) AS total FROM cube)
SELECT 'CHECK 9: Too many leads in industry "other"' AS check_name, CAST(o AS BIGINT) AS other_sends,
       CAST(total AS BIGINT) AS total_sends,
       CAST({signed_round_sql('1000 * CAST(o AS HUGEINT)', 'total')} AS DOUBLE) / 10 AS other_pct
FROM t WHERE total > 0 AND 100 * o > 30 * total
""")

CHECK_SOURCE_MAPPING_SQL = f"""
SELECT DISTINCT 'CHECK 10: Unmapped lead source' AS check_name, lead_source_raw
FROM leads WHERE created_at >= CAST(DATE '2025-12-29' - INTERVAL 90 DAY AS TIMESTAMP)
  AND (lead_source_raw IS NULL OR lead_source_raw NOT IN ({quote_list(DEFAULT_TAXONOMY.known_sources)}))
"""

CHECK_WINDOW_TOTAL_SQL = _totals_sql(f"""
, t AS (SELECT (SELECT coalesce(sum(sends), 0) FROM cube
                WHERE send_week BETWEEN DATE '2025-12-01' AND DATE '2025-12-21') AS cube_sends,
               (SELECT count(*) FROM {_ELIGIBLE_CUR} e
                WHERE send_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-21') AS source_sends)
SELECT CAST(cube_sends AS BIGINT) AS cube_sends, CAST(source_sends AS BIGINT) AS source_sends
FROM t WHERE cube_sends <> source_sends
""")

CHECK_WINDOW_COHORT_SPLIT_SQL = with_cube("""
, t AS (SELECT coalesce(sum(CASE WHEN cohort_type = 'intent' THEN sends ELSE 0 END), 0) AS i,
               coalesce(sum(CASE WHEN cohort_type = 'prospecting' THEN sends ELSE 0 END), 0) AS p,
               coalesce(sum(sends), 0) AS total
        FROM cube WHERE send_week BETWEEN DATE '2025-12-01' AND DATE '2025-12-21')
SELECT CAST(i AS BIGINT) AS i, CAST(p AS BIGINT) AS p, CAST(total AS BIGINT) AS total
FROM t WHERE i + p <> total
""")

CHECK_OUTCOME_TOTALS_SQL = _totals_sql(f"""
, c AS (SELECT coalesce(sum(sends), 0) AS sends, coalesce(sum(human_replies), 0) AS human_replies,
               coalesce(sum(auto_replies), 0) AS auto_replies, coalesce(sum(opportunities), 0) AS opportunities,
               coalesce(sum(bounces), 0) AS bounces FROM cube),
s AS (SELECT count(*) AS sends, count(*) FILTER (WHERE {HUMAN_REPLY_SQL}) AS human_replies,
             count(*) FILTER (WHERE has_auto_reply = true) AS auto_replies,
             count(*) FILTER (WHERE has_opportunity = true) AS opportunities,
             count(*) FILTER (WHERE is_bounced = true) AS bounces FROM {_ELIGIBLE_CUR} e),
m AS (SELECT 'sends' AS measure, c.sends AS cv, s.sends AS sv FROM c, s
      UNION ALL SELECT 'human_replies', c.human_replies, s.human_replies FROM c, s
      UNION ALL SELECT 'auto_replies', c.auto_replies, s.auto_replies FROM c, s
      UNION ALL SELECT 'opportunities', c.opportunities, s.opportunities FROM c, s
      UNION ALL SELECT 'bounces', c.bounces, s.bounces FROM c, s)
SELECT measure, CAST(cv AS BIGINT) AS cube_value, CAST(sv AS BIGINT) AS source_value,
       CAST(sv - cv AS BIGINT) AS difference FROM m WHERE cv <> sv
""")

COHORT_FLAG_AUDIT_SQL = f"""
SELECT lead_source_raw, {cohort_sql()} AS derived_cohort, count(*) AS leads,
       count(*) FILTER (WHERE cohort_flag IS NULL) AS flag_missing,
       count(*) FILTER (WHERE cohort_flag IS NOT NULL AND cohort_flag <> ({cohort_sql()})) AS flag_mismatch
FROM leads GROUP BY lead_source_raw
"""

COHORT_FLAG_DRIFT_SQL = f"""
SELECT CAST(date_trunc('week', created_at) AS DATE) AS created_week, count(*) AS leads,
       count(*) FILTER (WHERE cohort_flag IS NULL) AS flag_missing,
       count(*) FILTER (WHERE cohort_flag <> ({cohort_sql()})) AS flag_mismatch,
       {pct_sql(f'count(*) FILTER (WHERE cohort_flag <> ({cohort_sql()}))', 'count(*)', 4)} AS mismatch_pct
FROM leads GROUP BY created_week
"""


# ---------------------------------------------------------------- the suite

SUITE_ORDER = (
    "check_total_sends",
    "check_cohort_split",
    "check_cohort_domain",
    "check_recipient_domain",
    "check_duplicate_sends",
    "check_date_coverage",
    "check_warmup_excluded",
    "check_rate_bounds",
    "check_industry_coverage",
    "check_source_mapping",
    "check_window_total",
    "check_window_cohort_split",
    "check_outcome_totals",
)


def all_checks(cube: DataFrame, source: DataFrame, log: DataFrame, leads: DataFrame) -> dict:
    """Every check with its default parameters, keyed by name, in suite order."""
    return {
        "check_total_sends": check_total_sends(cube, source),
        "check_cohort_split": check_cohort_split(cube),
        "check_cohort_domain": check_cohort_domain(cube),
        "check_recipient_domain": check_recipient_domain(cube),
        "check_duplicate_sends": check_duplicate_sends(log),
        "check_date_coverage": check_date_coverage(cube, source),
        "check_warmup_excluded": check_warmup_excluded(cube, source),
        "check_rate_bounds": check_rate_bounds(cube),
        "check_industry_coverage": check_industry_coverage(cube),
        "check_source_mapping": check_source_mapping(leads),
        "check_window_total": check_window_total(cube, source),
        "check_window_cohort_split": check_window_cohort_split(cube),
        "check_outcome_totals": check_outcome_totals(cube, source),
    }


def summarize_checks(results: dict) -> DataFrame:
    """One row per check: check_name, violations (row count), passed."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )
        for name, df in results.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.withColumn("passed", F.col("violations") == F.lit(0))


def inactive_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts not marked active (false or NULL)."""
    return accounts.where(~F.coalesce(F.col("is_active"), F.lit(False))).select("sender_account_id")


def reconciliation_suite(
    sends: DataFrame, leads: DataFrame, accounts: DataFrame, active_only: bool = False
) -> DataFrame:
    """Run all 13 checks over one shared cube and one shared table of source totals.

    With ``active_only`` both the cube and the source side leave out inactive accounts.
    """
    states = materialize(send_states(sends))
    cube = materialize(build_cube(states, leads, accounts, active_only=active_only, current=True))
    source = materialize(totals_from_states(states, inactive_accounts(accounts) if active_only else None))
    return summarize_checks(all_checks(cube, source, sends, leads))


CHECK_SQL = {
    "check_total_sends": CHECK_TOTAL_SENDS_SQL,
    "check_cohort_split": CHECK_COHORT_SPLIT_SQL,
    "check_cohort_domain": CHECK_COHORT_DOMAIN_SQL,
    "check_recipient_domain": CHECK_RECIPIENT_DOMAIN_SQL,
    "check_duplicate_sends": CHECK_DUPLICATE_SENDS_SQL,
    "check_date_coverage": CHECK_DATE_COVERAGE_SQL,
    "check_warmup_excluded": CHECK_WARMUP_EXCLUDED_SQL,
    "check_rate_bounds": CHECK_RATE_BOUNDS_SQL,
    "check_industry_coverage": CHECK_INDUSTRY_COVERAGE_SQL,
    "check_source_mapping": CHECK_SOURCE_MAPPING_SQL,
    "check_window_total": CHECK_WINDOW_TOTAL_SQL,
    "check_window_cohort_split": CHECK_WINDOW_COHORT_SPLIT_SQL,
    "check_outcome_totals": CHECK_OUTCOME_TOTALS_SQL,
}

RECONCILIATION_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed "
    f"FROM ({sql}) q"
    for name, sql in CHECK_SQL.items()
)

RECONCILIATION_GATE_SQL = f"""
SELECT a.n = 0 AND b.n = 0 AS gate_passed,
       CASE WHEN a.n > 0 THEN 'check_window_total'
            WHEN b.n > 0 THEN 'check_window_cohort_split' END AS first_failed_check,
       CAST(CASE WHEN a.n > 0 THEN 1 ELSE 2 END AS INTEGER) AS checks_run
FROM (SELECT count(*) AS n FROM ({CHECK_WINDOW_TOTAL_SQL}) x) a,
     (SELECT count(*) AS n FROM ({CHECK_WINDOW_COHORT_SPLIT_SQL}) y) b
"""
