"""The weekly six-dimension cube and its roll-ups.

The cube is a plain grouping of enriched sends by week, cohort, sending platform,
recipient class, lead source and industry.  Counts are additive; rates are not, so every
roll-up sums counts and recomputes the rates from the sums.  The cube's size is bounded by
the dimension cardinalities, not by the number of sends, which is what makes it cheap to
persist once and share across a report run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CUBE_COUNTS, CUBE_DIMENSIONS, DEFAULT_TAXONOMY, Taxonomy
from ..functions import classify
from ..functions.rates import emails_per_opp, pct
from ..functions.sqltext import COUNT_NAMES_SQL, DIMS_SQL, cube_sql, per_sql, pct_sql
from .enrich import enriched_sends

# Rounding of the cube's rates: output column -> (count column, decimal places).
CUBE_RATES = {
    "hrr_pct": ("human_replies", 4),
    "auto_rr_pct": ("auto_replies", 4),
    "opp_rate_pct": ("opportunities", 6),
    "bounce_rate_pct": ("bounces", 4),
}

CUBE_COLUMNS = (*CUBE_DIMENSIONS, *CUBE_COUNTS, *CUBE_RATES, "emails_per_opp")


def outcome_counts() -> list[Column]:
    """The five additive counts over enriched sends."""
    return [
        F.count(F.lit(1)).alias("sends"),
        F.count_if(classify.is_human_reply()).alias("human_replies"),
        F.count_if(classify.is_true("has_auto_reply")).alias("auto_replies"),
        F.count_if(classify.is_true("has_opportunity")).alias("opportunities"),
        F.count_if(classify.is_true("is_bounced")).alias("bounces"),
    ]


def with_cube_rates(counts: DataFrame) -> DataFrame:
    """Add the cube's four rates and emails per opportunity to a table of counts."""
    rates = {name: pct(count, "sends", scale) for name, (count, scale) in CUBE_RATES.items()}
    rates["emails_per_opp"] = emails_per_opp()
    return counts.withColumns(rates)


def aggregate_cube(enriched: DataFrame) -> DataFrame:
    """Group enriched sends into cube rows; NULL is a dimension value of its own."""
    counts = enriched.groupBy(*CUBE_DIMENSIONS).agg(*outcome_counts())
    return with_cube_rates(counts).select(*CUBE_COLUMNS)


def build_cube(
    sends: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    *,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    sync_time: dt.datetime | None = None,
    active_only: bool = False,
    current: bool = False,
) -> DataFrame:
    """The cube over each send's current state (or its state at ``sync_time``).

    ``current=True`` declares ``sends`` to be a current send table (one row per send).
    """
    enriched = enriched_sends(
        sends,
        leads,
        accounts,
        taxonomy=taxonomy,
        sync_time=sync_time,
        active_only=active_only,
        carry_campaign=False,
        current=current,
    )
    return aggregate_cube(enriched)


def sum_counts(df: DataFrame, by: Sequence[str], counts: Sequence[str] = CUBE_COUNTS) -> DataFrame:
    """Sum count columns over ``by`` (a global total when ``by`` is empty)."""
    return df.groupBy(*by).agg(*[F.sum(c).alias(c) for c in counts])


def rollup_metrics(cube: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll the cube up to ``by`` with rates recomputed from summed counts."""
    return with_cube_rates(sum_counts(cube, by)).select(
        *by, *CUBE_COUNTS, *CUBE_RATES, "emails_per_opp"
    )


# Bit of each dimension in grouping_id: send_week is the most significant.
GROUPING_BITS = {dim: 1 << (len(CUBE_DIMENSIONS) - 1 - i) for i, dim in enumerate(CUBE_DIMENSIONS)}


def cube_rollups(cube: DataFrame) -> DataFrame:
    """Every one of the 64 subsets of the six dimensions, in one ``CUBE`` grouping.

    ``grouping_id`` has bit 32 for send_week down to 1 for industry, set for the rolled-up
    dimensions, so a NULL dimension value is told apart from a rolled-up one.
    """
    counts = cube.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id(*CUBE_DIMENSIONS).cast("int").alias("grouping_id"),
        *[F.sum(c).alias(c) for c in CUBE_COUNTS],
    )
    return with_cube_rates(counts).select("grouping_id", *CUBE_COLUMNS)


def min_sample(df: DataFrame, min_sends: int = 0, min_opps: int = 0) -> DataFrame:
    """Keep aggregated rows with at least ``min_sends`` sends and ``min_opps`` opportunities.

    Applied after aggregation (a HAVING), so the guard judges whole groups.
    """
    cond = F.col("sends") >= F.lit(min_sends)
    if min_opps:
        cond = cond & (F.col("opportunities") >= F.lit(min_opps))
    return df.where(cond)


def between_weeks(df: DataFrame, start: dt.date | None, end: dt.date | None = None) -> DataFrame:
    """Rows with send_week in [start, end]; either bound may be open (None)."""
    if start is not None:
        df = df.where(F.col("send_week") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("send_week") <= F.lit(end))
    return df


def trailing_weeks(df: DataFrame, as_of: dt.date, weeks: int) -> DataFrame:
    """Rows with send_week >= as_of - 7*weeks days; no upper bound."""
    return df.where(F.col("send_week") >= F.date_sub(F.lit(as_of), 7 * weeks))


def cube_slice(cube: DataFrame, cohort: str, start: dt.date, end: dt.date) -> DataFrame:
    """One cohort's cube rows for a range of weeks, all columns unchanged."""
    return between_weeks(cube.where(F.col("cohort_type") == F.lit(cohort)), start, end)


def stored_slice(store, leads: DataFrame, accounts: DataFrame, cohort: str, start: dt.date, end: dt.date) -> DataFrame:
    """``cube_slice`` from a stored current send table, reading only the weeks asked for."""
    weeks = between_weeks(store.read_all(), start, end).drop("send_week", "bucket")
    return cube_slice(build_cube(weeks, leads, accounts, current=True), cohort, start, end)


# The slice analysts run most: one cohort's last full week before the extraction date.
DEFAULT_SLICE = {"cohort": "intent", "start": dt.date(2025, 12, 22), "end": dt.date(2025, 12, 22)}


def _reference_sql():
    sums = ", ".join(f"sum({c}) AS {c}" for c in CUBE_COUNTS)
    rollups = f"""
        SELECT CAST(g AS INTEGER) AS grouping_id, {DIMS_SQL}, {COUNT_NAMES_SQL},
               {pct_sql('human_replies', 'sends', 4)} AS hrr_pct,
               {pct_sql('auto_replies', 'sends', 4)} AS auto_rr_pct,
               {pct_sql('opportunities', 'sends', 6)} AS opp_rate_pct,
               {pct_sql('bounces', 'sends', 4)} AS bounce_rate_pct,
               {per_sql('sends', 'opportunities')} AS emails_per_opp
        FROM (SELECT grouping_id({DIMS_SQL}) AS g, {DIMS_SQL}, {sums}
              FROM ({cube_sql()}) cube GROUP BY CUBE ({DIMS_SQL})) r"""
    slice_ = f"""SELECT * FROM ({cube_sql()}) cube WHERE cohort_type = 'intent'
        AND send_week BETWEEN DATE '2025-12-22' AND DATE '2025-12-22'"""
    return cube_sql(), rollups, slice_, cube_sql(active_only=True)


# Reference statements: the cube; its 64 roll-ups; the default slice; active senders only.
CUBE_SQL, CUBE_ROLLUPS_SQL, CUBE_SLICE_SQL, CUBE_ACTIVE_SENDERS_SQL = _reference_sql()
