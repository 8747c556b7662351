"""Monitoring and planning analyses: settling, decay, shifts, gaps, outliers, sample sizes.

All of them work on the cube or on small per-week aggregates of it.  Comparisons of two
unrounded rates are made exactly, by cross-multiplying integer counts
(r1/s1 < r0/s0  <=>  r1*s0 < r0*s1), and weekly rates are carried as integer counts of
0.0001 % so that means, spreads and week-over-week changes are exact before the final
rounding.  Windows over weeks use a week index (days since 1970-01-05, a Monday, divided
by 7) so that ``rangeBetween`` counts calendar weeks, not rows: a missing week is a gap.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CELL, DEFAULTS
from ..functions.rates import pct, per
from ..functions.sqltext import (
    HUMAN_REPLY_SQL,
    cube_sql,
    per_sql,
    pct_sql,
    scaled_pct_sql,
    with_cube,
    with_enriched,
)
from ..functions import classify
from ..operators.cube import between_weeks, sum_counts, trailing_weeks
from .analyses import _sd_from_sums, weekly_cell_rates

EPOCH_MONDAY = dt.date(1970, 1, 5)


def product(a: str, b: str) -> Column:
    """The exact product of two counts, which may exceed 64 bits."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def hundredths(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up to two places in whole numbers; NULL for a zero ``den``."""
    den = F.nullif(den.cast("decimal(34,0)"), F.lit(0))
    doubled = num.cast("decimal(34,0)") * F.lit(200) + den
    return F.call_function("div", doubled, den * F.lit(2)).cast("double") / F.lit(100.0)


def week_index(column: str = "send_week") -> Column:
    """Whole weeks since a fixed Monday; consecutive calendar weeks differ by 1."""
    return F.floor(F.datediff(F.col(column), F.lit(EPOCH_MONDAY)) / F.lit(7)).cast("bigint")


def rate_units(count: str, sends: str, scale: int = 4) -> Column:
    """100*count/sends rounded to ``scale`` places, as an integer count of 10^-scale."""
    n = (F.col(count).cast("bigint") * F.lit(100)).cast("decimal(18,0)")
    d = F.nullif(F.col(sends).cast("bigint"), F.lit(0)).cast("decimal(18,0)")
    return F.round(n / d * F.lit(10**scale), 0).cast("bigint")


# ---------------------------------------------------------------- settled metrics


def settled_metrics(
    enriched: DataFrame, as_of: dt.date = DEFAULTS.as_of, settle_days: int = 7
) -> DataFrame:
    """Weekly volume from all sends, but rates only from sends old enough to have settled.

    Replies keep arriving for days after a send, so the latest week's rates would read low.
    ``rates_through`` = as_of - settle_days; sends after it count in volume only.
    ``volume_through`` is the latest send date of all enriched sends.
    """
    through = F.date_sub(F.lit(as_of), settle_days)
    settled = F.col("send_date") <= through
    counts = enriched.groupBy("cohort_type", "send_week").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(settled).alias("settled_sends"),
        F.count_if(settled & classify.is_human_reply()).alias("human_replies"),
        F.count_if(settled & classify.is_true("has_opportunity")).alias("opportunities"),
        F.max("send_date").alias("_latest"),
    )
    # The global maximum is taken over the small aggregated table, not over the sends.
    everything = Window.partitionBy()
    return counts.select(
        "cohort_type",
        "send_week",
        "sends",
        "settled_sends",
        "human_replies",
        "opportunities",
        pct("human_replies", "settled_sends", 3).alias("hrr_pct"),
        pct("opportunities", "settled_sends", 4).alias("opp_rate_pct"),
        through.alias("rates_through"),
        F.max("_latest").over(everything).alias("volume_through"),
    )


SETTLED_METRICS_SQL = with_enriched(f"""
, c AS (
  SELECT cohort_type, send_week, count(*) AS sends,
         count(*) FILTER (WHERE send_date <= DATE '2025-12-22') AS settled_sends,
         count(*) FILTER (WHERE send_date <= DATE '2025-12-22' AND {HUMAN_REPLY_SQL}) AS human_replies,
         count(*) FILTER (WHERE send_date <= DATE '2025-12-22' AND has_opportunity = true) AS opportunities
  FROM enriched GROUP BY cohort_type, send_week)
SELECT cohort_type, send_week, sends, settled_sends, human_replies, opportunities,
       {pct_sql('human_replies', 'settled_sends', 3)} AS hrr_pct,
       {pct_sql('opportunities', 'settled_sends', 4)} AS opp_rate_pct,
       DATE '2025-12-22' AS rates_through,
       (SELECT max(send_date) FROM enriched) AS volume_through
FROM c
""")

# ---------------------------------------------------------------- decay alerts


def decay_alerts(
    cube: DataFrame,
    as_of: dt.date = DEFAULTS.as_of,
    weeks: int = 12,
    min_sends: int = 5_000,
    min_weeks: int = 6,
    sigmas: float = 2,
) -> DataFrame:
    """Label each recent cell-week decay, spike, normal or grace against its own history.

    The baseline of a week is the same cell's kept weeks from ``weeks`` weeks before it up
    to the week before it, so the week being judged never dilutes its own baseline.  With
    fewer than ``min_weeks`` baseline weeks the cell is in 'grace'.
    """
    weekly = weekly_cell_rates(cube, min_sends).withColumn("_wk", week_index())
    w = Window.partitionBy(*CELL).orderBy("_wk").rangeBetween(-weeks, -1)
    base = weekly.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("hrr_units").over(w).alias("_s"),
        F.sum(F.col("hrr_units") * F.col("hrr_units")).over(w).alias("_ss"),
    )
    recent = base.where(F.col("send_week") >= F.date_sub(F.lit(as_of), 7 * weeks))
    mean = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n").cast("double") / F.lit(10_000.0))
    sd = _sd_from_sums()
    hrr = F.col("hrr_units").cast("double") / F.lit(10_000.0)
    k = F.lit(float(sigmas))
    status = (
        F.when(F.col("_n") < min_weeks, F.lit("grace"))
        .when(F.col("hrr_pct") < F.col("baseline_mean") - k * F.col("baseline_sigma"), F.lit("decay"))
        .when(F.col("hrr_pct") > F.col("baseline_mean") + k * F.col("baseline_sigma"), F.lit("spike"))
        .otherwise(F.lit("normal"))
    )
    return (
        recent.select(
            *CELL,
            "send_week",
            "sends",
            hrr.alias("hrr_pct"),
            F.col("_n").alias("baseline_weeks"),
            mean.alias("baseline_mean"),
            sd.alias("baseline_sigma"),
            "_n",
        )
        .withColumn("status", status)
        .drop("_n")
    )


def decay_alerts_sql(as_of: str = "DATE '2025-12-29'", where_sync: str = "", min_sends: int = 5000) -> str:
    return f"""
WITH cube AS ({cube_sql(where_sync)}),
weekly AS (
  SELECT cohort_type, sender_esp, recipient_class, lead_source, send_week, sum(sends) AS sends,
         {scaled_pct_sql('sum(human_replies)', 'sum(sends)', 4)} AS hrr_units
  FROM cube GROUP BY cohort_type, sender_esp, recipient_class, lead_source, send_week
  HAVING sum(sends) >= {min_sends}),
base AS (
  SELECT w.*, (SELECT count(*) FROM weekly b WHERE {_same_cell('b', 'w')}
                 AND b.send_week BETWEEN w.send_week - INTERVAL 84 DAY AND w.send_week - INTERVAL 7 DAY) AS n,
              (SELECT sum(CAST(b.hrr_units AS HUGEINT)) FROM weekly b WHERE {_same_cell('b', 'w')}
                 AND b.send_week BETWEEN w.send_week - INTERVAL 84 DAY AND w.send_week - INTERVAL 7 DAY) AS s,
              (SELECT sum(CAST(b.hrr_units AS HUGEINT) * b.hrr_units) FROM weekly b WHERE {_same_cell('b', 'w')}
                 AND b.send_week BETWEEN w.send_week - INTERVAL 84 DAY AND w.send_week - INTERVAL 7 DAY) AS ss
  FROM weekly w WHERE w.send_week >= {as_of} - INTERVAL 84 DAY),
stats AS (
  SELECT *, CAST(hrr_units AS DOUBLE) / 10000.0 AS hrr_pct,
         CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / CAST(n AS DOUBLE) / 10000.0 END AS baseline_mean,
         CASE WHEN n >= 2 THEN sqrt(CAST(n * ss - s * s AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) / 10000.0 END
           AS baseline_sigma
  FROM base)
SELECT cohort_type, sender_esp, recipient_class, lead_source, send_week, sends, hrr_pct,
       CAST(n AS BIGINT) AS baseline_weeks, baseline_mean, baseline_sigma,
       CASE WHEN n < 6 THEN 'grace'
            WHEN hrr_pct < baseline_mean - 2.0 * baseline_sigma THEN 'decay'
            WHEN hrr_pct > baseline_mean + 2.0 * baseline_sigma THEN 'spike'
            ELSE 'normal' END AS status
FROM stats
"""


def _same_cell(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in CELL)


DECAY_ALERTS_SQL = decay_alerts_sql()

# ---------------------------------------------------------------- sustained decay


def sustained_decay(cube: DataFrame, min_sends: int = 5_000) -> DataFrame:
    """Sources whose rolling three-week reply rate declined in two adjacent weeks.

    The rolling sums cover calendar weeks w-2..w (a range window on the week index, so a
    missing week shortens the window instead of reaching further back).  ``declined``
    compares with the returned row of the previous calendar week only.
    """
    keys = ["lead_source", "cohort_type"]
    weekly = sum_counts(cube, [*keys, "send_week"], ["sends", "human_replies"]).withColumn("_wk", week_index())
    roll = Window.partitionBy(*keys).orderBy("_wk").rangeBetween(-2, 0)
    rolled = weekly.select(
        *keys,
        "send_week",
        "_wk",
        F.sum("sends").over(roll).alias("sends_3w"),
        F.sum("human_replies").over(roll).alias("replies_3w"),
    ).where(F.col("sends_3w") >= min_sends)
    order = Window.partitionBy(*keys).orderBy("_wk")
    prev = rolled.select(
        "*",
        F.lag("_wk").over(order).alias("_pwk"),
        F.lag("sends_3w").over(order).alias("_ps"),
        F.lag("replies_3w").over(order).alias("_pr"),
    )
    adjacent = F.col("_pwk") == F.col("_wk") - F.lit(1)
    fell = product("replies_3w", "_ps") < product("_pr", "sends_3w")
    declined = prev.withColumn("declined", F.when(adjacent, fell))
    again = declined.select(
        "*",
        F.lag("declined").over(order).alias("_pdeclined"),
    )
    sustained = F.coalesce(F.col("declined"), F.lit(False)) & adjacent & F.coalesce(F.col("_pdeclined"), F.lit(False))
    return again.select(
        *keys,
        "send_week",
        "sends_3w",
        "replies_3w",
        pct("replies_3w", "sends_3w", 4).alias("rolling_hrr_pct"),
        "declined",
        F.coalesce(sustained, F.lit(False)).alias("sustained_decay"),
    )


def sustained_decay_sql(min_sends: int = 5000) -> str:
    return with_cube(f"""
, weekly AS (
  SELECT lead_source, cohort_type, send_week, sum(sends) AS sends, sum(human_replies) AS hr
  FROM cube GROUP BY lead_source, cohort_type, send_week),
rolled AS (
  SELECT w.lead_source, w.cohort_type, w.send_week,
         (SELECT sum(b.sends) FROM weekly b WHERE b.lead_source IS NOT DISTINCT FROM w.lead_source
            AND b.cohort_type IS NOT DISTINCT FROM w.cohort_type
            AND b.send_week BETWEEN w.send_week - INTERVAL 14 DAY AND w.send_week) AS sends_3w,
         (SELECT sum(b.hr) FROM weekly b WHERE b.lead_source IS NOT DISTINCT FROM w.lead_source
            AND b.cohort_type IS NOT DISTINCT FROM w.cohort_type
            AND b.send_week BETWEEN w.send_week - INTERVAL 14 DAY AND w.send_week) AS replies_3w
  FROM weekly w),
kept AS (SELECT * FROM rolled WHERE sends_3w >= {min_sends}),
d AS (
  SELECT k.*, CASE WHEN p.send_week IS NULL THEN NULL
                   ELSE CAST(k.replies_3w AS HUGEINT) * p.sends_3w < CAST(p.replies_3w AS HUGEINT) * k.sends_3w
              END AS declined
  FROM kept k LEFT JOIN kept p ON p.lead_source IS NOT DISTINCT FROM k.lead_source
    AND p.cohort_type IS NOT DISTINCT FROM k.cohort_type AND p.send_week = k.send_week - INTERVAL 7 DAY)
SELECT d.lead_source, d.cohort_type, d.send_week, CAST(d.sends_3w AS BIGINT) AS sends_3w,
       CAST(d.replies_3w AS BIGINT) AS replies_3w,
       {pct_sql('d.replies_3w', 'd.sends_3w', 4)} AS rolling_hrr_pct, d.declined,
       coalesce(d.declined, false) AND coalesce(p.declined, false) AS sustained_decay
FROM d LEFT JOIN d p ON p.lead_source IS NOT DISTINCT FROM d.lead_source
  AND p.cohort_type IS NOT DISTINCT FROM d.cohort_type AND p.send_week = d.send_week - INTERVAL 7 DAY
""")


SUSTAINED_DECAY_SQL = sustained_decay_sql()

# ---------------------------------------------------------------- sample size

Z_TWO_SIDED_ALPHA_05 = 1.959964
Z_POWER_80 = 0.841621


def sample_size(
    cube: DataFrame,
    as_of: dt.date = DEFAULTS.as_of,
    weeks: int = 8,
    mde: float = 0.2,
    z_alpha: float = Z_TWO_SIDED_ALPHA_05,
    z_power: float = Z_POWER_80,
) -> DataFrame:
    """Sends per arm to detect a relative lift ``mde`` over each cohort and platform's rate.

    Two-proportion formula: ceil((z_a + z_b)^2 (p1 q1 + p2 q2) / (p2 - p1)^2), p2 = p1 (1 + mde).
    """
    counts = sum_counts(trailing_weeks(cube, as_of, weeks), ["cohort_type", "sender_esp"], ["sends", "human_replies"])
    p1 = F.col("human_replies").cast("double") / F.col("sends").cast("double")
    p2 = p1 * F.lit(1.0 + mde)
    z2 = F.lit((z_alpha + z_power) ** 2)
    n = z2 * (p1 * (F.lit(1.0) - p1) + p2 * (F.lit(1.0) - p2)) / ((p2 - p1) * (p2 - p1))
    return counts.select(
        "cohort_type",
        "sender_esp",
        p1.alias("baseline_hrr"),
        F.when(p1 > 0, F.ceil(n)).cast("bigint").alias("sends_per_arm"),
    )


def sends_per_arm(p1: float, mde: float = 0.2, z_alpha: float = Z_TWO_SIDED_ALPHA_05, z_power: float = Z_POWER_80):
    """The same formula for one baseline, for planning by hand."""
    if p1 <= 0:
        return None
    p2 = p1 * (1.0 + mde)
    return math.ceil((z_alpha + z_power) ** 2 * (p1 * (1 - p1) + p2 * (1 - p2)) / ((p2 - p1) * (p2 - p1)))


SAMPLE_SIZE_SQL = with_cube(f"""
, b AS (
  SELECT cohort_type, sender_esp, CAST(sum(human_replies) AS DOUBLE) / CAST(sum(sends) AS DOUBLE) AS p1
  FROM cube WHERE send_week >= DATE '2025-12-29' - INTERVAL 56 DAY GROUP BY cohort_type, sender_esp)
SELECT cohort_type, sender_esp, p1 AS baseline_hrr,
       CASE WHEN p1 > 0 THEN CAST(ceil({(Z_TWO_SIDED_ALPHA_05 + Z_POWER_80) ** 2!r}
            * (p1 * (1.0 - p1) + (p1 * 1.2) * (1.0 - (p1 * 1.2)))
            / (((p1 * 1.2) - p1) * ((p1 * 1.2) - p1))) AS BIGINT) END AS sends_per_arm
FROM b
""")

# ---------------------------------------------------------------- cohort gap trend


def cohort_gap_trend(cube: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per week: each cohort's emails per opportunity, their ratio, intent's share of volume."""
    window = between_weeks(cube, start, end).where(F.col("cohort_type").isin("intent", "prospecting"))

    def cohort_sum(cohort, column):
        return F.sum(F.when(F.col("cohort_type") == F.lit(cohort), F.col(column)).otherwise(F.lit(0)))

    weekly = window.groupBy("send_week").agg(
        cohort_sum("intent", "sends").alias("_is"),
        cohort_sum("intent", "opportunities").alias("_io"),
        cohort_sum("prospecting", "sends").alias("_ps"),
        cohort_sum("prospecting", "opportunities").alias("_po"),
    )
    # gap = (ps/po) / (is/io) = ps*io / (po*is), divided exactly.
    num, den = product("_ps", "_io"), product("_po", "_is")
    return weekly.select(
        "send_week",
        per("_is", "_io").alias("intent_emails_per_opp"),
        per("_ps", "_po").alias("prospecting_emails_per_opp"),
        F.when((F.col("_io") > 0) & (F.col("_po") > 0), hundredths(num, den)).alias("gap_ratio"),
        pct("_is", F.col("_is") + F.col("_ps"), 2).alias("intent_share_pct"),
    ).orderBy("send_week")


COHORT_GAP_TREND_SQL = with_cube(f"""
, w AS (
  SELECT send_week,
         sum(CASE WHEN cohort_type = 'intent' THEN sends ELSE 0 END) AS i_s,
         sum(CASE WHEN cohort_type = 'intent' THEN opportunities ELSE 0 END) AS i_o,
         sum(CASE WHEN cohort_type = 'prospecting' THEN sends ELSE 0 END) AS p_s,
         sum(CASE WHEN cohort_type = 'prospecting' THEN opportunities ELSE 0 END) AS p_o
  FROM cube WHERE cohort_type IN ('intent', 'prospecting') GROUP BY send_week)
SELECT send_week, {per_sql('i_s', 'i_o')} AS intent_emails_per_opp,
       {per_sql('p_s', 'p_o')} AS prospecting_emails_per_opp,
       CASE WHEN i_o > 0 AND p_o > 0 THEN
         CAST((200 * CAST(p_s AS HUGEINT) * i_o + CAST(p_o AS HUGEINT) * i_s)
              // (2 * CAST(p_o AS HUGEINT) * i_s) AS DOUBLE) / 100 END AS gap_ratio,
       {pct_sql('i_s', 'i_s + p_s', 2)} AS intent_share_pct
FROM w
""")

# ---------------------------------------------------------------- efficiency outliers


def efficiency_outliers(
    cube: DataFrame,
    start: dt.date = DEFAULTS.all_time_start,
    min_ratio: float = 5,
    min_sends: int = 5_000,
    min_opps: int = 10,
) -> DataFrame:
    """Cells at least ``min_ratio`` times as efficient as their cohort, ranked in it.

    efficiency_ratio = cohort sends-per-opportunity / cell sends-per-opportunity, both
    unrounded; the threshold test is exact (cross-multiplied integers).  Cohort totals come
    from a window over the cell table, so no join is needed.
    """
    cells = sum_counts(between_weeks(cube, start, None), list(CELL), ["sends", "opportunities"])
    cohort = Window.partitionBy("cohort_type")
    with_cohort = cells.select(
        "*",
        F.sum("sends").over(cohort).alias("_cs"),
        F.sum("opportunities").over(cohort).alias("_co"),
    )
    kept = with_cohort.where(
        (F.col("sends") >= min_sends) & (F.col("opportunities") >= min_opps) & (F.col("_co") > 0)
    )
    num, den = product("_cs", "opportunities"), product("_co", "sends")
    ratio_key = num.cast("double") / den.cast("double")
    share = Fraction(str(min_ratio))
    outliers = kept.where(num * F.lit(share.denominator) >= den * F.lit(share.numerator))
    ranked = outliers.withColumn(
        "rank_in_cohort", F.rank().over(Window.partitionBy("cohort_type").orderBy(ratio_key.desc()))
    )
    return ranked.select(
        *CELL,
        "sends",
        F.col("opportunities").alias("opps"),
        per("sends", "opportunities").alias("emails_per_opp"),
        per("_cs", "_co").alias("cohort_emails_per_opp"),
        hundredths(num, den).alias("efficiency_ratio"),
        "rank_in_cohort",
    )


def efficiency_outliers_sql(min_ratio: int = 5, min_sends: int = 5000, min_opps: int = 10) -> str:
    return with_cube(f"""
, cells AS (
  SELECT cohort_type, sender_esp, recipient_class, lead_source, sum(sends) AS sends,
         sum(opportunities) AS opps
  FROM cube WHERE send_week >= DATE '2025-01-01'
  GROUP BY cohort_type, sender_esp, recipient_class, lead_source),
c AS (SELECT *, sum(sends) OVER (PARTITION BY cohort_type) AS cs,
             sum(opps) OVER (PARTITION BY cohort_type) AS co FROM cells),
k AS (SELECT *, CAST(cs AS HUGEINT) * opps AS num, CAST(co AS HUGEINT) * sends AS den FROM c
      WHERE sends >= {min_sends} AND opps >= {min_opps} AND co > 0)
SELECT cohort_type, sender_esp, recipient_class, lead_source, CAST(sends AS BIGINT) AS sends,
       CAST(opps AS BIGINT) AS opps, {per_sql('sends', 'opps')} AS emails_per_opp,
       {per_sql('cs', 'co')} AS cohort_emails_per_opp,
       CAST((200 * num + den) // (2 * den) AS DOUBLE) / 100 AS efficiency_ratio,
       CAST(rank() OVER (PARTITION BY cohort_type ORDER BY CAST(num AS DOUBLE) / CAST(den AS DOUBLE) DESC) AS INTEGER)
         AS rank_in_cohort
FROM k WHERE num >= {min_ratio} * den
""")


EFFICIENCY_OUTLIERS_SQL = efficiency_outliers_sql()

# ---------------------------------------------------------------- reply shift


def reply_shift(cube: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Label each cohort's weekly change in reply rate as engagement-driven or structural.

    'stable' when the reply rate moved by at most ``tolerance`` points; 'engagement' when it
    moved but the auto-reply rate did not; 'structural' when both moved the same way;
    'mixed' otherwise.  Changes are exact differences of the rounded rates.
    """
    weekly = sum_counts(cube, ["cohort_type", "send_week"], ["sends", "human_replies", "auto_replies"])
    units = weekly.select(
        "cohort_type",
        "send_week",
        week_index().alias("_wk"),
        rate_units("human_replies", "sends").alias("_h"),
        rate_units("auto_replies", "sends").alias("_a"),
    )
    order = Window.partitionBy("cohort_type").orderBy("_wk")
    lagged = units.select(
        "*",
        F.lag("_wk").over(order).alias("_pwk"),
        F.lag("_h").over(order).alias("_ph"),
        F.lag("_a").over(order).alias("_pa"),
    ).where(F.col("_pwk") == F.col("_wk") - F.lit(1))
    dh = F.col("_h") - F.col("_ph")
    da = F.col("_a") - F.col("_pa")
    tol = F.lit(int(round(tolerance * 10_000)))
    shift = (
        F.when(F.abs(dh) <= tol, F.lit("stable"))
        .when(F.abs(da) <= tol, F.lit("engagement"))
        .when(F.signum(dh) == F.signum(da), F.lit("structural"))
        .otherwise(F.lit("mixed"))
    )
    scale = F.lit(10_000.0)
    return lagged.select(
        "cohort_type",
        "send_week",
        (F.col("_h") / scale).alias("hrr_pct"),
        (F.col("_a") / scale).alias("auto_rr_pct"),
        (dh / scale).alias("hrr_change"),
        (da / scale).alias("auto_rr_change"),
        shift.alias("shift"),
    )


REPLY_SHIFT_SQL = with_cube(f"""
, w AS (
  SELECT cohort_type, send_week,
         {scaled_pct_sql('sum(human_replies)', 'sum(sends)', 4)} AS h,
         {scaled_pct_sql('sum(auto_replies)', 'sum(sends)', 4)} AS a
  FROM cube GROUP BY cohort_type, send_week),
j AS (
  SELECT c.cohort_type, c.send_week, c.h, c.a, c.h - p.h AS dh, c.a - p.a AS da
  FROM w c JOIN w p ON p.cohort_type IS NOT DISTINCT FROM c.cohort_type
   AND p.send_week = c.send_week - INTERVAL 7 DAY)
SELECT cohort_type, send_week, CAST(h AS DOUBLE) / 10000.0 AS hrr_pct, CAST(a AS DOUBLE) / 10000.0 AS auto_rr_pct,
       CAST(dh AS DOUBLE) / 10000.0 AS hrr_change, CAST(da AS DOUBLE) / 10000.0 AS auto_rr_change,
       CASE WHEN abs(dh) <= 1000 THEN 'stable' WHEN abs(da) <= 1000 THEN 'engagement'
            WHEN sign(dh) = sign(da) THEN 'structural' ELSE 'mixed' END AS shift
FROM j
""")



# ---------------------------------------------------------------- mailbox bounce alerts


def mailbox_bounce_alerts(
    enriched: DataFrame,
    weeks: int = 4,
    min_sends: int = 100,
    factor: int = 2,
    min_bounces: int = 5,
) -> DataFrame:
    """Flag mailbox-weeks whose bounce rate jumped against the mailbox's own recent weeks.

    Baseline: the same mailbox's sends and bounces pooled over the ``weeks`` calendar weeks
    before (a range window on the week index, over the mailbox-week table, never over
    sends).  status: 'grace' while the mailbox-week or its baseline has fewer than
    ``min_sends`` sends; 'spike' when the week's rate is at least ``factor`` times the
    baseline rate and it has at least ``min_bounces`` bounces (compared exactly, by
    cross-multiplying counts); else 'normal'.  A pool mailbox sending a large share of all
    mail is one row per week here, so skew cannot reach the window.
    """
    weekly = enriched.groupBy("sender_account_id", "sender_esp", "send_week").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(classify.is_true("is_bounced")).alias("bounces"),
    ).withColumn("_wk", week_index())
    base = Window.partitionBy("sender_account_id").orderBy("_wk").rangeBetween(-weeks, -1)
    with_base = weekly.select(
        "*",
        F.coalesce(F.sum("sends").over(base), F.lit(0)).cast("bigint").alias("baseline_sends"),
        F.coalesce(F.sum("bounces").over(base), F.lit(0)).cast("bigint").alias("baseline_bounces"),
    )
    share = Fraction(str(factor))
    jumped = product("bounces", "baseline_sends") * F.lit(share.denominator) >= (
        product("baseline_bounces", "sends") * F.lit(share.numerator)
    )
    status = (
        F.when((F.col("sends") < min_sends) | (F.col("baseline_sends") < min_sends), F.lit("grace"))
        .when(jumped & (F.col("bounces") >= min_bounces), F.lit("spike"))
        .otherwise(F.lit("normal"))
    )
    return with_base.select(
        "sender_account_id",
        "send_week",
        "sender_esp",
        "sends",
        "bounces",
        pct("bounces", "sends", 4).alias("bounce_rate_pct"),
        "baseline_sends",
        "baseline_bounces",
        pct("baseline_bounces", "baseline_sends", 4).alias("baseline_bounce_rate_pct"),
        status.alias("status"),
    )


def mailbox_bounce_alerts_sql(min_sends: int = 100) -> str:
    return with_enriched(f"""
, w AS (SELECT sender_account_id, sender_esp, send_week, count(*) AS sends,
               count(*) FILTER (WHERE is_bounced = true) AS bounces
        FROM enriched GROUP BY sender_account_id, sender_esp, send_week),
b AS (SELECT w.*,
        coalesce((SELECT sum(p.sends) FROM w p WHERE p.sender_account_id = w.sender_account_id
                   AND p.send_week BETWEEN w.send_week - INTERVAL 28 DAY AND w.send_week - INTERVAL 7 DAY), 0)
          AS baseline_sends,
        coalesce((SELECT sum(p.bounces) FROM w p WHERE p.sender_account_id = w.sender_account_id
                   AND p.send_week BETWEEN w.send_week - INTERVAL 28 DAY AND w.send_week - INTERVAL 7 DAY), 0)
          AS baseline_bounces
      FROM w)
SELECT sender_account_id, send_week, sender_esp, sends, bounces,
       {pct_sql('bounces', 'sends', 4)} AS bounce_rate_pct,
       CAST(baseline_sends AS BIGINT) AS baseline_sends, CAST(baseline_bounces AS BIGINT) AS baseline_bounces,
       {pct_sql('baseline_bounces', 'baseline_sends', 4)} AS baseline_bounce_rate_pct,
       CASE WHEN sends < {min_sends} OR baseline_sends < {min_sends} THEN 'grace'
            WHEN CAST(bounces AS HUGEINT) * baseline_sends >= 2 * CAST(baseline_bounces AS HUGEINT) * sends
                 AND bounces >= 5 THEN 'spike'
            ELSE 'normal' END AS status
FROM b
""")


MAILBOX_BOUNCE_ALERTS_SQL = mailbox_bounce_alerts_sql()
