"""Analyses of the cube: efficiency, rankings, decay and test planning.

Every analysis takes the cube (``operators.cube.build_cube``) and returns a small
DataFrame.  Counts are sums of cube counts; each rate is recomputed from the summed
counts (never averaged) and rounded half away from zero.  Rankings order by the
unrounded ratio, so two rows that display the same rounded rate can still rank apart.
NULL dimension values are groups of their own.

The windowed analyses run over the cube, whose size depends on the dimension
cardinalities and not on the number of sends; their windows and ranks therefore work on
a few thousand rows even when the send log is very large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CELL, DEFAULTS
from ..functions.rates import emails_per_opp, pct, ratio
from ..functions.sqltext import (
    per_sql,
    pct_sql,
    ratio_sql,
    scaled_pct_sql,
    signed_round_sql,
    with_cube,
)
from ..operators.cube import between_weeks, min_sample, sum_counts, trailing_weeks

# ---------------------------------------------------------------- cohort efficiency


def cohort_efficiency(
    cube: DataFrame,
    start: dt.date = DEFAULTS.all_time_start,
    end: dt.date = DEFAULTS.all_time_end,
) -> DataFrame:
    """Intent against prospecting: volume, reply rate, opportunity rate, emails per opp.

    The range is compared with ``send_week`` (the Monday), inclusively.
    """
    counts = sum_counts(between_weeks(cube, start, end), ["cohort_type"])
    return counts.select(
        "cohort_type",
        F.col("sends").alias("total_sends"),
        F.col("human_replies").alias("total_replies"),
        F.col("opportunities").alias("total_opps"),
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
        emails_per_opp().alias("emails_per_opp"),
    ).orderBy(F.col("emails_per_opp").asc_nulls_last(), F.col("cohort_type").asc_nulls_last())


COHORT_EFFICIENCY_SQL = with_cube(f"""
SELECT cohort_type, sum(sends) AS total_sends, sum(human_replies) AS total_replies,
       sum(opportunities) AS total_opps,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct,
       {pct_sql('sum(opportunities)', 'sum(sends)', 4)} AS opp_rate_pct,
       {per_sql('sum(sends)', 'sum(opportunities)')} AS emails_per_opp
FROM cube WHERE send_week BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY cohort_type
""")

# ---------------------------------------------------------------- top cells


def top_cells(
    cube: DataFrame,
    start: dt.date = DEFAULTS.all_time_start,
    min_sends: int = 50_000,
    min_opps: int = 10,
    k: int = 20,
) -> DataFrame:
    """The k most efficient cells by emails per opportunity, across both cohorts.

    Volume guards apply after aggregation.  Ties on the rounded key are broken on the
    four cell keys so the cut at k is repeatable.  ``limit`` after ``orderBy`` plans as a
    distributed top-k (each partition keeps its k best), never a global sort.
    """
    counts = sum_counts(between_weeks(cube, start, None), list(CELL), ["sends", "opportunities"])
    kept = min_sample(counts, min_sends, min_opps)
    return (
        kept.select(
            *CELL,
            "sends",
            F.col("opportunities").alias("opps"),
            emails_per_opp().alias("emails_per_opp"),
            pct("opportunities", "sends", 4).alias("opp_rate_pct"),
        )
        .orderBy(
            F.col("emails_per_opp").asc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in CELL],
        )
        .limit(k)
    )


def top_cells_sql(min_sends: int = 50_000, min_opps: int = 10, k: int = 20) -> str:
    return with_cube(f"""
SELECT cohort_type, sender_esp, recipient_class, lead_source,
       sum(sends) AS sends, sum(opportunities) AS opps,
       {per_sql('sum(sends)', 'sum(opportunities)')} AS emails_per_opp,
       {pct_sql('sum(opportunities)', 'sum(sends)', 4)} AS opp_rate_pct
FROM cube WHERE send_week >= DATE '2025-01-01'
GROUP BY cohort_type, sender_esp, recipient_class, lead_source
HAVING sum(sends) >= {min_sends} AND sum(opportunities) >= {min_opps}
ORDER BY emails_per_opp ASC NULLS LAST, cohort_type, sender_esp, recipient_class, lead_source
LIMIT {k}
""")


TOP_CELLS_SQL = top_cells_sql()

# ---------------------------------------------------------------- source decay


def _hrr_decimal(hr: str, sends: str, scale: int):
    """The rounded human reply rate kept as a small exact decimal."""
    n = (F.col(hr).cast("bigint") * F.lit(100)).cast("decimal(18,0)")
    d = F.nullif(F.col(sends).cast("bigint"), F.lit(0)).cast("decimal(18,0)")
    return F.round(n / d, scale).cast(f"decimal({scale + 6},{scale})")


def source_decay(
    cube: DataFrame,
    as_of: dt.date = DEFAULTS.as_of,
    weeks: int = 8,
    min_sends: int = 5_000,
) -> DataFrame:
    """Each source's weekly human reply rate and its change from the previous kept week.

    Weeks dropped by the volume guard are skipped by ``lag``; the change is computed from
    the rounded rates, exactly, and is NULL when there is no earlier week or it had a 0 rate.
    """
    keys = ["lead_source", "cohort_type", "send_week"]
    counts = sum_counts(trailing_weeks(cube, as_of, weeks), keys, ["sends", "human_replies"])
    kept = min_sample(counts, min_sends).withColumn("_hrr", _hrr_decimal("human_replies", "sends", 4))
    w = Window.partitionBy("lead_source", "cohort_type").orderBy("send_week")
    with_prev = kept.withColumn("_prev", F.lag("_hrr").over(w))
    change = F.round(
        (F.col("_hrr") - F.col("_prev")) * F.lit(100) / F.nullif(F.col("_prev"), F.lit(0)), 1
    )
    return with_prev.select(
        *keys,
        "sends",
        F.col("_hrr").cast("double").alias("hrr_pct"),
        F.col("_prev").cast("double").alias("prev_week_hrr"),
        change.cast("double").alias("wow_change_pct"),
    ).orderBy(*[F.col(c).asc_nulls_last() for c in keys])


def source_decay_sql(min_sends: int = 5000) -> str:
    return with_cube(f"""
, weekly AS (
  SELECT lead_source, cohort_type, send_week, sum(sends) AS sends,
         {scaled_pct_sql('sum(human_replies)', 'sum(sends)', 4)} AS hrr_units
  FROM cube WHERE send_week >= DATE '2025-12-29' - INTERVAL 56 DAY
  GROUP BY lead_source, cohort_type, send_week HAVING sum(sends) >= {min_sends}),
lagged AS (
  SELECT *, lag(hrr_units) OVER (PARTITION BY lead_source, cohort_type ORDER BY send_week) AS prev_units
  FROM weekly)
SELECT lead_source, cohort_type, send_week, sends,
       CAST(hrr_units AS DOUBLE) / 10000 AS hrr_pct, CAST(prev_units AS DOUBLE) / 10000 AS prev_week_hrr,
       CASE WHEN prev_units IS NULL OR prev_units = 0 THEN NULL
            ELSE CAST({signed_round_sql('1000 * (CAST(hrr_units AS HUGEINT) - prev_units)', 'prev_units')} AS DOUBLE) / 10 END
         AS wow_change_pct
FROM lagged
""")


SOURCE_DECAY_SQL = source_decay_sql()

# ---------------------------------------------------------------- rankings


def rank_by_ratio(df: DataFrame, partition: list[str], numerator: str, denominator: str, name: str):
    """``rank()`` by the unrounded numerator/denominator, descending: 1 + strictly better rows."""
    w = Window.partitionBy(*partition).orderBy(ratio(numerator, denominator).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w))


def rank_senders(cube_window: DataFrame) -> DataFrame:
    """Sending platforms ranked within each cohort by opportunity rate; no volume guard."""
    counts = sum_counts(cube_window, ["cohort_type", "sender_esp"], ["sends", "human_replies", "opportunities"])
    ranked = rank_by_ratio(counts, ["cohort_type"], "opportunities", "sends", "rank_in_cohort")
    return ranked.select(
        "cohort_type",
        "sender_esp",
        "sends",
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
        emails_per_opp().alias("emails_per_opp"),
        "rank_in_cohort",
    ).orderBy(F.col("cohort_type").asc_nulls_last(), "rank_in_cohort", F.col("sender_esp").asc_nulls_last())


def sender_ranking(cube: DataFrame, as_of: dt.date = DEFAULTS.as_of, weeks: int = 4) -> DataFrame:
    """Platforms ranked within each cohort by opportunity rate over the trailing weeks."""
    return rank_senders(trailing_weeks(cube, as_of, weeks))


def _rank_senders_sql(where: str) -> str:
    return with_cube(f"""
SELECT cohort_type, sender_esp, sum(sends) AS sends,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct,
       {pct_sql('sum(opportunities)', 'sum(sends)', 4)} AS opp_rate_pct,
       {per_sql('sum(sends)', 'sum(opportunities)')} AS emails_per_opp,
       CAST(rank() OVER (PARTITION BY cohort_type
            ORDER BY {ratio_sql('sum(opportunities)', 'sum(sends)')} DESC) AS INTEGER) AS rank_in_cohort
FROM cube WHERE {where}
GROUP BY cohort_type, sender_esp
""")


SENDER_RANKING_SQL = _rank_senders_sql("send_week >= DATE '2025-12-29' - INTERVAL 28 DAY")


def compare_cohorts_by_recipient(cube_window: DataFrame) -> DataFrame:
    """Per recipient class, each cohort's sends and human reply rate side by side."""

    def cohort_sum(cohort: str, column: str):
        return F.sum(F.when(F.col("cohort_type") == F.lit(cohort), F.col(column)).otherwise(F.lit(0)))

    counts = cube_window.groupBy("recipient_class").agg(
        cohort_sum("intent", "sends").alias("intent_sends"),
        cohort_sum("intent", "human_replies").alias("_intent_hr"),
        cohort_sum("prospecting", "sends").alias("prospecting_sends"),
        cohort_sum("prospecting", "human_replies").alias("_prospecting_hr"),
    )
    return counts.select(
        "recipient_class",
        "intent_sends",
        pct("_intent_hr", "intent_sends", 3).alias("intent_hrr_pct"),
        "prospecting_sends",
        pct("_prospecting_hr", "prospecting_sends", 3).alias("prospecting_hrr_pct"),
    ).orderBy(F.col("recipient_class").asc_nulls_last())


def recipient_behavior(cube: DataFrame, as_of: dt.date = DEFAULTS.as_of, weeks: int = 4) -> DataFrame:
    """Intent and prospecting reply rates per recipient class over the trailing weeks."""
    return compare_cohorts_by_recipient(trailing_weeks(cube, as_of, weeks))


def _recipient_sql(where: str) -> str:
    def s(cohort, col):
        return f"sum(CASE WHEN cohort_type = '{cohort}' THEN {col} ELSE 0 END)"

    return with_cube(f"""
SELECT recipient_class,
       {s('intent', 'sends')} AS intent_sends,
       {pct_sql(s('intent', 'human_replies'), s('intent', 'sends'), 3)} AS intent_hrr_pct,
       {s('prospecting', 'sends')} AS prospecting_sends,
       {pct_sql(s('prospecting', 'human_replies'), s('prospecting', 'sends'), 3)} AS prospecting_hrr_pct
FROM cube WHERE {where}
GROUP BY recipient_class
""")


RECIPIENT_BEHAVIOR_SQL = _recipient_sql("send_week >= DATE '2025-12-29' - INTERVAL 28 DAY")


def rank_industry_senders(cube_window: DataFrame, min_sends: int = 5_000) -> DataFrame:
    """Platforms ranked by human reply rate within cohort and industry, after the guard."""
    keys = ["cohort_type", "industry", "sender_esp"]
    kept = min_sample(sum_counts(cube_window, keys, ["sends", "human_replies"]), min_sends)
    ranked = rank_by_ratio(kept, ["cohort_type", "industry"], "human_replies", "sends", "sender_rank")
    return ranked.select(
        *keys, "sends", pct("human_replies", "sends", 3).alias("hrr_pct"), "sender_rank"
    ).orderBy(F.col("cohort_type").asc_nulls_last(), F.col("industry").asc_nulls_last(), "sender_rank")


def industry_sender_ranking(
    cube: DataFrame, as_of: dt.date = DEFAULTS.as_of, weeks: int = 4, min_sends: int = 5_000
) -> DataFrame:
    """Platforms by reply rate per cohort and industry over the trailing weeks."""
    return rank_industry_senders(trailing_weeks(cube, as_of, weeks), min_sends)


def _industry_senders_sql(where: str, min_sends: int = 5000) -> str:
    return with_cube(f"""
SELECT cohort_type, industry, sender_esp, sum(sends) AS sends,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct,
       CAST(rank() OVER (PARTITION BY cohort_type, industry
            ORDER BY {ratio_sql('sum(human_replies)', 'sum(sends)')} DESC) AS INTEGER) AS sender_rank
FROM cube WHERE {where}
GROUP BY cohort_type, industry, sender_esp
HAVING sum(sends) >= {min_sends}
""")


INDUSTRY_SENDER_RANKING_SQL = _industry_senders_sql("send_week >= DATE '2025-12-29' - INTERVAL 28 DAY")

# ---------------------------------------------------------------- cell variance


def weekly_cell_rates(cube_window: DataFrame, min_sends: int) -> DataFrame:
    """Per cell and week: sends and the human reply rate as an exact count of 0.0001 %.

    ``hrr_units`` is the rate to 4 places times 10^4, an integer, so the mean and the
    variance over weeks can be computed exactly with integer sums.
    """
    kept = min_sample(sum_counts(cube_window, [*CELL, "send_week"], ["sends", "human_replies"]), min_sends)
    units = F.round(
        (F.col("human_replies").cast("bigint") * F.lit(100)).cast("decimal(18,0)")
        / F.col("sends").cast("decimal(18,0)")
        * F.lit(10_000),
        0,
    ).cast("bigint")
    return kept.withColumn("hrr_units", units)


def _mean_sd(units: str = "hrr_units"):
    """Aggregates for the exact mean and sample standard deviation of ``units``/10^4."""
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(units)).alias("_s"),
        F.sum(F.col(units) * F.col(units)).alias("_ss"),
    ]


def _sd_from_sums(n: str = "_n", s: str = "_s", ss: str = "_ss"):
    """sqrt((n*ss - s^2) / (n(n-1))) / 10^4 from exact integer sums; NULL below 2 values."""
    var_num = (F.col(n) * F.col(ss) - F.col(s) * F.col(s)).cast("double")
    var_den = (F.col(n) * (F.col(n) - F.lit(1))).cast("double")
    return F.when(F.col(n) >= 2, F.sqrt(var_num / var_den) / F.lit(10_000.0))


def cell_variance(
    cube: DataFrame,
    as_of: dt.date = DEFAULTS.as_of,
    weeks: int = 12,
    min_sends: int = 5_000,
    min_weeks: int = 6,
    sigmas: float = 2,
) -> DataFrame:
    """Each cell's mean and spread of weekly reply rates, and decay/spike thresholds.

    The thresholds are mean -/+ sigmas x sd from the unrounded mean and sd, not clamped.
    """
    weekly = weekly_cell_rates(trailing_weeks(cube, as_of, weeks), min_sends)
    stats = weekly.groupBy(*CELL).agg(*_mean_sd()).where(F.col("_n") >= min_weeks)
    mean_exact = F.col("_s").cast("decimal(20,0)") / F.col("_n").cast("decimal(20,0)") / F.lit(10_000)
    mean = F.col("_s").cast("double") / F.col("_n").cast("double") / F.lit(10_000.0)
    sd = _sd_from_sums()
    return stats.select(
        *CELL,
        F.col("_n").alias("weeks_with_data"),
        F.round(mean_exact, 3).cast("double").alias("mean_hrr"),
        F.round(sd, 4).alias("sigma_hrr"),
        F.round(mean - F.lit(float(sigmas)) * sd, 3).alias("decay_threshold_lower"),
        F.round(mean + F.lit(float(sigmas)) * sd, 3).alias("spike_threshold_upper"),
    ).orderBy(F.col("cohort_type").asc_nulls_last(), F.col("sigma_hrr").desc_nulls_last())


CELL_KEYS_SQL = "cohort_type, sender_esp, recipient_class, lead_source"


def _weekly_cells_sql(where: str, min_sends: int = 5000) -> str:
    return f"""
  SELECT {CELL_KEYS_SQL}, send_week, sum(sends) AS sends, sum(human_replies) AS human_replies,
         {scaled_pct_sql('sum(human_replies)', 'sum(sends)', 4)} AS hrr_units
  FROM cube WHERE {where}
  GROUP BY {CELL_KEYS_SQL}, send_week HAVING sum(sends) >= {min_sends}"""


SD_SQL = (
    "CASE WHEN n >= 2 THEN sqrt(CAST(n * ss - s * s AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE))"
    " / 10000.0 END"
)

def cell_variance_sql(min_sends: int = 5000) -> str:
    return with_cube(f"""
, weekly AS ({_weekly_cells_sql("send_week >= DATE '2025-12-29' - INTERVAL 84 DAY", min_sends)}),
stats AS (
  SELECT {CELL_KEYS_SQL}, count(*) AS n, sum(CAST(hrr_units AS HUGEINT)) AS s,
         sum(CAST(hrr_units AS HUGEINT) * hrr_units) AS ss
  FROM weekly GROUP BY {CELL_KEYS_SQL} HAVING count(*) >= 6)
SELECT {CELL_KEYS_SQL}, n AS weeks_with_data,
       CAST({signed_round_sql('s', 'n * 10')} AS DOUBLE) / 1000 AS mean_hrr,
       round({SD_SQL}, 4) AS sigma_hrr,
       round(CAST(s AS DOUBLE) / CAST(n AS DOUBLE) / 10000.0 - 2.0 * ({SD_SQL}), 3) AS decay_threshold_lower,
       round(CAST(s AS DOUBLE) / CAST(n AS DOUBLE) / 10000.0 + 2.0 * ({SD_SQL}), 3) AS spike_threshold_upper
FROM stats
""")


CELL_VARIANCE_SQL = cell_variance_sql()

# ---------------------------------------------------------------- power baseline


def power_baseline(cube: DataFrame, as_of: dt.date = DEFAULTS.as_of, weeks: int = 8) -> DataFrame:
    """Each cohort and platform's baseline reply rate and its standard error.

    std_error_of_rate = 100 x sqrt(p(1-p)/n) with p the unrounded reply fraction.
    """
    counts = sum_counts(trailing_weeks(cube, as_of, weeks), ["cohort_type", "sender_esp"], ["sends", "human_replies"])
    p = ratio("human_replies", "sends")
    return counts.select(
        "cohort_type",
        "sender_esp",
        F.col("sends").alias("total_sends_8_weeks"),
        F.col("human_replies").alias("total_replies"),
        pct("human_replies", "sends", 4).alias("baseline_hrr_pct"),
        F.round(F.lit(100.0) * F.sqrt(p * (F.lit(1.0) - p) / F.col("sends").cast("double")), 5).alias(
            "std_error_of_rate"
        ),
    ).orderBy(F.col("cohort_type").asc_nulls_last(), F.col("baseline_hrr_pct").desc_nulls_last())


POWER_BASELINE_SQL = with_cube(f"""
, base AS (
  SELECT cohort_type, sender_esp, sum(sends) AS sends, sum(human_replies) AS hr
  FROM cube WHERE send_week >= DATE '2025-12-29' - INTERVAL 56 DAY
  GROUP BY cohort_type, sender_esp)
SELECT cohort_type, sender_esp, sends AS total_sends_8_weeks, hr AS total_replies,
       {pct_sql('hr', 'sends', 4)} AS baseline_hrr_pct,
       round(100.0 * sqrt(({ratio_sql('hr', 'sends')}) * (1.0 - ({ratio_sql('hr', 'sends')}))
             / CAST(sends AS DOUBLE)), 5) AS std_error_of_rate
FROM base
""")

# ---------------------------------------------------------------- sources and routing


def source_breakdown(
    cube: DataFrame,
    start: dt.date = DEFAULTS.window_start,
    end: dt.date = DEFAULTS.window_end,
) -> DataFrame:
    """Lead sources ranked within each cohort by opportunity rate over a window.

    Source names are compared exactly: case and white-space variants stay separate.
    """
    counts = sum_counts(between_weeks(cube, start, end), ["cohort_type", "lead_source"], ["sends", "human_replies", "opportunities"])
    ranked = rank_by_ratio(counts, ["cohort_type"], "opportunities", "sends", "source_rank")
    return ranked.select(
        "cohort_type",
        "lead_source",
        "sends",
        pct("human_replies", "sends", 3).alias("hrr_pct"),
        pct("opportunities", "sends", 4).alias("opp_rate_pct"),
        emails_per_opp().alias("emails_per_opp"),
        "source_rank",
    ).orderBy(F.col("cohort_type").asc_nulls_last(), "source_rank", F.col("lead_source").asc_nulls_last())


SOURCE_BREAKDOWN_SQL = with_cube(f"""
SELECT cohort_type, lead_source, sum(sends) AS sends,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct,
       {pct_sql('sum(opportunities)', 'sum(sends)', 4)} AS opp_rate_pct,
       {per_sql('sum(sends)', 'sum(opportunities)')} AS emails_per_opp,
       CAST(rank() OVER (PARTITION BY cohort_type
            ORDER BY {ratio_sql('sum(opportunities)', 'sum(sends)')} DESC) AS INTEGER) AS source_rank
FROM cube WHERE send_week BETWEEN DATE '2025-12-01' AND DATE '2025-12-21'
GROUP BY cohort_type, lead_source
""")


def industry_routing(
    cube: DataFrame, as_of: dt.date = DEFAULTS.as_of, weeks: int = 4, min_sends: int = 5_000
) -> DataFrame:
    """Per cohort and industry, the platform x recipient class pairs with the best reply rate.

    All pairs tied for the best unrounded rate are returned.
    """
    keys = ["cohort_type", "industry", "sender_esp", "recipient_class"]
    kept = min_sample(sum_counts(trailing_weeks(cube, as_of, weeks), keys, ["sends", "human_replies"]), min_sends)
    ranked = rank_by_ratio(kept, ["cohort_type", "industry"], "human_replies", "sends", "_rank")
    return (
        ranked.where(F.col("_rank") == 1)
        .select(*keys, "sends", pct("human_replies", "sends", 3).alias("hrr_pct"))
        .orderBy(*[F.col(c).asc_nulls_last() for c in keys])
    )


def industry_routing_sql(min_sends: int = 5000) -> str:
    return with_cube(f"""
, kept AS (
  SELECT cohort_type, industry, sender_esp, recipient_class, sum(sends) AS sends,
         sum(human_replies) AS hr
  FROM cube WHERE send_week >= DATE '2025-12-29' - INTERVAL 28 DAY
  GROUP BY cohort_type, industry, sender_esp, recipient_class HAVING sum(sends) >= {min_sends}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY cohort_type, industry ORDER BY {ratio_sql('hr', 'sends')} DESC) AS r
  FROM kept)
SELECT cohort_type, industry, sender_esp, recipient_class, sends, {pct_sql('hr', 'sends', 3)} AS hrr_pct
FROM ranked WHERE r = 1
""")


INDUSTRY_ROUTING_SQL = industry_routing_sql()
