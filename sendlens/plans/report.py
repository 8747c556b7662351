"""The gated weekly report: reconcile, then build and write the section tables.

The cube is built once, materialized, and every check and section reads that copy, so the
gate and the published numbers cannot disagree.  A failed gate raises before anything is
written.  A report is one table of measures, in a folder of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULTS
from ..functions.display import DASH, count_text, labelled, rate_text
from ..functions.rates import emails_per_opp, pct
from ..functions.sqltext import per_sql, pct_sql, with_cube
from ..operators.cube import between_weeks, build_cube, sum_counts
from ..operators.enrich import eligible_states
from ..operators.joins import bounded_broadcast
from ..session import materialize
from . import analyses, checks, monitoring

# ---------------------------------------------------------------- windows


def full_weeks(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """Shrink [start, end] to whole Monday-to-Sunday weeks."""
    first = start + dt.timedelta(days=(7 - start.weekday()) % 7)
    last = end - dt.timedelta(days=(end.weekday() + 1) % 7)
    return first, last


# ---------------------------------------------------------------- section data


def portfolio_snapshot(
    cube: DataFrame, start: dt.date = DEFAULTS.window_start, end: dt.date = DEFAULTS.window_end
) -> DataFrame:
    """One row for the window, cohorts pooled; every column NULL when the window is empty."""
    totals = sum_counts(between_weeks(cube, start, end), [], ["sends", "human_replies", "opportunities", "bounces"])
    return totals.select(
        "sends",
        F.col("human_replies").alias("hr"),
        F.col("opportunities").alias("opps"),
        "bounces",
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
    )


def cohort_split(
    cube: DataFrame, start: dt.date = DEFAULTS.window_start, end: dt.date = DEFAULTS.window_end
) -> DataFrame:
    """The window's sends and rates by cohort."""
    counts = sum_counts(between_weeks(cube, start, end), ["cohort_type"], ["sends", "human_replies", "opportunities"])
    return counts.select(
        "cohort_type",
        "sends",
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
        emails_per_opp().alias("emails_per_opp"),
    ).orderBy(F.col("cohort_type").asc_nulls_last())


def weekly_trend(
    cube: DataFrame, start: dt.date = DEFAULTS.window_start, end: dt.date = DEFAULTS.window_end
) -> DataFrame:
    """Each cohort's weekly sends, replies and rates across the window."""
    keys = ["cohort_type", "send_week"]
    counts = sum_counts(between_weeks(cube, start, end), keys, ["sends", "human_replies", "opportunities"])
    return counts.select(
        *keys,
        "sends",
        F.col("human_replies").alias("hr"),
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
    ).orderBy(F.col("cohort_type").asc_nulls_last(), "send_week")


def window_sender_section(
    cube: DataFrame, start: dt.date = DEFAULTS.window_start, end: dt.date = DEFAULTS.window_end
) -> DataFrame:
    """Platforms ranked by opportunity rate within each cohort, over the window."""
    return analyses.rank_senders(between_weeks(cube, start, end))


def window_recipient_section(
    cube: DataFrame, start: dt.date = DEFAULTS.window_start, end: dt.date = DEFAULTS.window_end
) -> DataFrame:
    """Intent and prospecting reply rates per recipient class, over the window."""
    return analyses.compare_cohorts_by_recipient(between_weeks(cube, start, end))


def window_industry_section(
    cube: DataFrame,
    start: dt.date = DEFAULTS.window_start,
    end: dt.date = DEFAULTS.window_end,
    min_sends: int = 5_000,
) -> DataFrame:
    """Platforms ranked by reply rate within cohort and industry, over the window."""
    return analyses.rank_industry_senders(between_weeks(cube, start, end), min_sends)


# ---------------------------------------------------------------- display tables


def snapshot_table(snapshot: DataFrame) -> DataFrame:
    """The snapshot as three display rows: metric, volume and portfolio rate label."""
    rows = F.array(
        F.struct(F.lit(1).alias("row_order"), F.lit("Sends").alias("metric"),
                 count_text("sends").alias("volume"), F.lit(DASH).alias("portfolio_rate")),
        F.struct(F.lit(2).alias("row_order"), F.lit("Human replies").alias("metric"),
                 count_text("hr").alias("volume"),
                 labelled("HRR ", rate_text("hrr_pct", 3)).alias("portfolio_rate")),
        F.struct(F.lit(3).alias("row_order"), F.lit("Opportunities").alias("metric"),
                 count_text("opps").alias("volume"),
                 labelled("Opp Rate ", rate_text("opp_rate_pct", 4)).alias("portfolio_rate")),
    )
    return snapshot.select(F.inline(rows)).select(
        F.col("row_order").cast("int"), "metric", "volume", "portfolio_rate"
    )


def cohort_table(split: DataFrame) -> DataFrame:
    """The cohort split as display text."""
    return split.select(
        F.col("cohort_type").alias("cohort"),
        count_text("sends").alias("sends"),
        labelled("", rate_text("hrr_pct", 3)).alias("hrr"),
        labelled("", rate_text("opp_rate_pct", 4)).alias("opp_rate"),
        count_text("emails_per_opp").alias("emails_per_opp"),
    )


# ---------------------------------------------------------------- gate


class ReconciliationError(RuntimeError):
    """A publication check returned rows; nothing may be published."""


@dataclass(frozen=True)
class GateResult:
    passed: bool
    first_failed_check: str | None
    checks_run: int


def run_gate(ordered_checks: Sequence[tuple[str, DataFrame]]) -> GateResult:
    """Evaluate checks in order and stop at the first that returns a row.

    Each check is asked for at most one row (``take(1)``), so a failing check stops as soon
    as one violation is found.
    """
    for i, (name, violations) in enumerate(ordered_checks, start=1):
        if violations.take(1):
            return GateResult(False, name, i)
    return GateResult(True, None, len(ordered_checks))


GATE_SCHEMA = T.StructType(
    [
        T.StructField("gate_passed", T.BooleanType()),
        T.StructField("first_failed_check", T.StringType()),
        T.StructField("checks_run", T.IntegerType()),
    ]
)


def gate_frame(spark: SparkSession, result: GateResult) -> DataFrame:
    return spark.createDataFrame(
        [(result.passed, result.first_failed_check, result.checks_run)], GATE_SCHEMA
    )


def publication_checks(
    cube: DataFrame, source: DataFrame, start: dt.date, end: dt.date
) -> list[tuple[str, DataFrame]]:
    """The default gate: window total, then window cohort split."""
    return [
        ("check_window_total", checks.check_window_total(cube, source, start, end)),
        ("check_window_cohort_split", checks.check_window_cohort_split(cube, start, end)),
    ]


def full_gate_for(log: DataFrame, leads: DataFrame | None = None):
    """A stricter gate: the cube-against-source checks, domain checks, then the window checks.

    Unlike the default gate it also reconciles replies, opportunities and bounces and
    catches reused send_ids.  Use as ``enforce_gate(full_gate_for(log, leads)(cube, source, start, end))``.
    """

    def gate(cube: DataFrame, source: DataFrame, start: dt.date, end: dt.date) -> list[tuple[str, DataFrame]]:
        found = [
            ("check_total_sends", checks.check_total_sends(cube, source)),
            ("check_cohort_split", checks.check_cohort_split(cube)),
            ("check_cohort_domain", checks.check_cohort_domain(cube)),
            ("check_recipient_domain", checks.check_recipient_domain(cube)),
            ("check_duplicate_sends", checks.check_duplicate_sends(log)),
            ("check_warmup_excluded", checks.check_warmup_excluded(cube, source)),
            ("check_rate_bounds", checks.check_rate_bounds(cube)),
            ("check_outcome_totals", checks.check_outcome_totals(cube, source)),
        ]
        if leads is not None:
            found.append(("check_source_mapping", checks.check_source_mapping(leads)))
        return found + publication_checks(cube, source, start, end)

    return gate


def reconciliation_gate(
    cube: DataFrame,
    log: DataFrame,
    start: dt.date = DEFAULTS.window_start,
    end: dt.date = DEFAULTS.window_end,
) -> DataFrame:
    """Run the publication checks in order; one row with the outcome."""
    source = checks.source_daily_totals(log)
    return gate_frame(cube.sparkSession, run_gate(publication_checks(cube, source, start, end)))


def enforce_gate(ordered_checks: Sequence[tuple[str, DataFrame]]) -> GateResult:
    """Raise ``ReconciliationError`` at the first failing check."""
    result = run_gate(ordered_checks)
    if not result.passed:
        raise ReconciliationError(
            f"{result.first_failed_check} returned rows; the report is not published"
        )
    return result


# ---------------------------------------------------------------- the report


SectionBuilder = Callable[[DataFrame, dt.date, dt.date], DataFrame]

REPORT_SECTIONS: dict[str, SectionBuilder] = {
    "portfolio_snapshot": portfolio_snapshot,
    "cohort_split": cohort_split,
    "weekly_trend": weekly_trend,
    "window_sender_section": window_sender_section,
    "window_recipient_section": window_recipient_section,
    "window_industry_section": window_industry_section,
    "source_breakdown": analyses.source_breakdown,
    "efficiency_outliers": lambda cube, s, e: monitoring.efficiency_outliers(between_weeks(cube, s, e), s),
}

REPORT_KEYS = {
    "cohort_type": "string",
    "send_week": "date",
    "sender_esp": "string",
    "recipient_class": "string",
    "lead_source": "string",
    "industry": "string",
}


def _measures(section: str, rows: DataFrame) -> DataFrame:
    """One row for each number of a section's rows, with the keys that the section has."""
    keys = [F.col(k) if k in rows.columns else F.lit(None).cast(kind).alias(k) for k, kind in REPORT_KEYS.items()]
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in REPORT_KEYS]
    return rows.select(F.lit(section).alias("section"), *keys, F.inline(F.array(*values)))


def reconcile_window(
    sends: DataFrame, leads: DataFrame, accounts: DataFrame, cube: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Eligible sends of the window at the source, in the cube, and without a known lead or mailbox."""
    eligible = eligible_states(sends, carry=()).where(F.col("send_date").between(start, end))
    matched = eligible.join(leads.select("lead_id"), "lead_id", "left_semi").join(
        bounded_broadcast(accounts.select("sender_account_id")), "sender_account_id", "left_semi"
    )
    counts = eligible.agg(F.count("*").alias("source"), F.lit(0).alias("matched"), F.lit(0).alias("cube"))
    counts = counts.unionAll(matched.agg(F.lit(0), F.count("*"), F.lit(0)))
    counts = counts.unionAll(between_weeks(cube, start, end).agg(F.lit(0), F.lit(0), F.coalesce(F.sum("sends"), F.lit(0))))
    return counts.agg(
        F.sum("source").alias("source_sends"),
        F.sum("cube").alias("cube_sends"),
        (F.sum("source") - F.sum("matched")).alias("unmatched_sends"),
    )


def weekly_report(
    sends: DataFrame, leads: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date, path: str
) -> DataFrame:
    """Reconcile, then write the report of a window as one table under ``path``; returns it.

    The window is first shrunk to whole weeks.  The source's eligible sends must equal those of
    the cube plus those whose lead or mailbox is unknown, exactly, and the cohorts must add up;
    else ``ReconciliationError`` is raised before anything is written.  Every report goes to a
    folder of its own, so earlier ones stay whole whatever happens.

    The table has one row for each number: its section, the keys the section has, the name of
    the measure and its value.
    """
    start, end = full_weeks(start, end)
    cube = materialize(build_cube(sends, leads, accounts))
    reconciled = materialize(reconcile_window(sends, leads, accounts, cube, start, end))
    totals = reconciled.first()
    if totals.source_sends != totals.cube_sends + totals.unmatched_sends:
        raise ReconciliationError(
            f"{totals.source_sends} sends at the source, but {totals.cube_sends} in the cube and "
            f"{totals.unmatched_sends} unmatched; the report is not published"
        )
    enforce_gate([("check_window_cohort_split", checks.check_window_cohort_split(cube, start, end))])
    parts = [_measures("reconciliation", reconciled)]
    parts += [_measures(name, builder(cube, start, end)) for name, builder in REPORT_SECTIONS.items()]
    table = reduce(DataFrame.unionByName, parts)
    target = f"{path.rstrip('/')}/{start.isoformat()}_{uuid.uuid4().hex}"
    table.write.parquet(target)
    return sends.sparkSession.read.schema(table.schema).parquet(target)


# ---------------------------------------------------------------- reference SQL

_WINDOW = "send_week BETWEEN DATE '2025-12-01' AND DATE '2025-12-21'"

PORTFOLIO_SNAPSHOT_SQL = with_cube(f"""
SELECT sum(sends) AS sends, sum(human_replies) AS hr, sum(opportunities) AS opps, sum(bounces) AS bounces,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct,
       {pct_sql('sum(opportunities)', 'sum(sends)', 4)} AS opp_rate_pct
FROM cube WHERE {_WINDOW}
""")

COHORT_SPLIT_SQL = with_cube(f"""
SELECT cohort_type, sum(sends) AS sends,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct,
       {pct_sql('sum(opportunities)', 'sum(sends)', 4)} AS opp_rate_pct,
       {per_sql('sum(sends)', 'sum(opportunities)')} AS emails_per_opp
FROM cube WHERE {_WINDOW} GROUP BY cohort_type
""")

WEEKLY_TREND_SQL = with_cube(f"""
SELECT cohort_type, send_week, sum(sends) AS sends, sum(human_replies) AS hr,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct,
       {pct_sql('sum(opportunities)', 'sum(sends)', 4)} AS opp_rate_pct
FROM cube WHERE {_WINDOW} GROUP BY cohort_type, send_week
""")

WINDOW_SENDER_SECTION_SQL = analyses._rank_senders_sql(_WINDOW)
WINDOW_RECIPIENT_SECTION_SQL = analyses._recipient_sql(_WINDOW)
WINDOW_INDUSTRY_SECTION_SQL = analyses._industry_senders_sql(_WINDOW)


def _text_sql(expr: str, spec: str) -> str:
    return f"coalesce(format('{{:{spec}}}', {expr}), '{DASH}')"


SNAPSHOT_TABLE_SQL = f"""
WITH s AS ({PORTFOLIO_SNAPSHOT_SQL})
SELECT 1 AS row_order, 'Sends' AS metric, {_text_sql('sends', ',')} AS volume, '{DASH}' AS portfolio_rate FROM s
UNION ALL
SELECT 2, 'Human replies', {_text_sql('hr', ',')},
       'HRR ' || {_text_sql('CAST(hrr_pct AS DECIMAL(20,3))', '.3f')} || '%' FROM s
UNION ALL
SELECT 3, 'Opportunities', {_text_sql('opps', ',')},
       'Opp Rate ' || {_text_sql('CAST(opp_rate_pct AS DECIMAL(20,4))', '.4f')} || '%' FROM s
"""

COHORT_TABLE_SQL = f"""
WITH c AS ({COHORT_SPLIT_SQL})
SELECT cohort_type AS cohort, {_text_sql('sends', ',')} AS sends,
       {_text_sql('CAST(hrr_pct AS DECIMAL(20,3))', '.3f')} || '%' AS hrr,
       {_text_sql('CAST(opp_rate_pct AS DECIMAL(20,4))', '.4f')} || '%' AS opp_rate,
       {_text_sql('emails_per_opp', ',')} AS emails_per_opp
FROM c
"""
