"""What moves reply rates: mix against performance, lasting trends, and patterns that stand out.

All of it works on the cube, whose size follows from its dimensions and not from the sends.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..config import DEFAULTS
from ..functions.rates import ratio
from ..functions.sqltext import with_cube
from ..operators.cube import between_weeks, sum_counts

# The last week whose replies have settled.
SETTLED_WEEK = DEFAULTS.as_of - dt.timedelta(14)

TREND_START = dt.date(2025, 9, 29)
MIN_TREND_WEEKS = 6

PATTERN_DIMENSIONS = ("sender_esp", "recipient_class", "lead_source", "industry")
# Replies to expect from a pattern, and from the rest, before it is tested.
MIN_EXPECTED_REPLIES = 10
FALSE_FINDINGS = 0.05


def rate_change_drivers(cube: DataFrame, end: dt.date = SETTLED_WEEK) -> DataFrame:
    """Each segment's part in its cohort's weekly change of the human reply rate, in points.

    ``mix_effect`` is what the segment's changed share of the sends did, ``rate_effect`` what
    its own changed rate did.  Over a cohort and week, both add up to the whole change.
    """
    segment = ["cohort_type", "send_week", "sender_esp", "recipient_class", "lead_source"]
    weekly = sum_counts(between_weeks(cube, None, end), segment, ["sends", "human_replies"])
    # Every week counts twice: for itself, and as what came before the next one.
    later = F.explode(F.array(F.lit(0), F.lit(7))).alias("later")
    twice = weekly.select("*", later).withColumn("send_week", F.date_add("send_week", F.col("later")))
    part = lambda count, days: F.sum(F.when(F.col("later") == days, F.col(count)).otherwise(0))
    counts = twice.groupBy(*segment).agg(
        part("sends", 7).alias("n0"), part("human_replies", 7).alias("h0"), part("sends", 0).alias("n1"), part("human_replies", 0).alias("h1")
    )
    cohort = Window.partitionBy("cohort_type", "send_week")
    counts = counts.withColumns({f"all_{c}": F.sum(c).over(cohort) for c in ("n0", "h0", "n1", "h1")}).where("all_n0 > 0 and all_n1 > 0")
    share0, share1 = ratio("n0", "all_n0"), ratio("n1", "all_n1")
    rate0, rate1 = F.coalesce(ratio("h0", "n0"), ratio("h1", "n1")), F.coalesce(ratio("h1", "n1"), ratio("h0", "n0"))
    all_rates = ratio("all_h0", "all_n0") + ratio("all_h1", "all_n1")
    return counts.select(
        *segment,
        F.col("n0").alias("sends_before"),
        F.col("n1").alias("sends"),
        (50 * (share1 - share0) * (rate0 + rate1 - all_rates)).alias("mix_effect"),
        (50 * (rate1 - rate0) * (share0 + share1)).alias("rate_effect"),
    )


# Reference statement: a full join of each week with the one before.
RATE_CHANGE_DRIVERS_SQL = with_cube(f"""
    , cells AS (
        SELECT cohort_type AS c, send_week AS w, sender_esp AS e, recipient_class AS k, lead_source AS l,
               sum(sends)::DOUBLE AS n, sum(human_replies)::DOUBLE AS h
        FROM cube WHERE send_week <= DATE '{SETTLED_WEEK}' GROUP BY ALL
    ), weeks AS (SELECT c, w, sum(n) AS n, sum(h) AS h FROM cells GROUP BY ALL
    ), both_weeks AS (
        SELECT t.c, t.w, b.n AS bn, b.h / b.n AS br, t.n AS tn, t.h / t.n AS tr
        FROM weeks t JOIN weeks b ON b.c = t.c AND b.w = t.w - 7
    ), segments AS (
        SELECT DISTINCT y.*, e, k, l FROM both_weeks y JOIN cells x ON x.c = y.c AND x.w IN (y.w, y.w - 7)
    ), found AS (
        SELECT s.*, coalesce(b.n, 0) AS n0, coalesce(t.n, 0) AS n1,
               coalesce(b.h / b.n, t.h / t.n) AS r0, coalesce(t.h / t.n, b.h / b.n) AS r1
        FROM segments s
        LEFT JOIN cells b ON b.c = s.c AND b.w = s.w - 7 AND b.e IS NOT DISTINCT FROM s.e AND b.k IS NOT DISTINCT FROM s.k AND b.l IS NOT DISTINCT FROM s.l
        LEFT JOIN cells t ON t.c = s.c AND t.w = s.w AND t.e IS NOT DISTINCT FROM s.e AND t.k IS NOT DISTINCT FROM s.k AND t.l IS NOT DISTINCT FROM s.l
    )
    SELECT c AS cohort_type, w AS send_week, e AS sender_esp, k AS recipient_class, l AS lead_source,
           CAST(n0 AS BIGINT) AS sends_before, CAST(n1 AS BIGINT) AS sends,
           100 * (n1 / tn - n0 / bn) * (r0 + r1 - br - tr) / 2 AS mix_effect, 100 * (r1 - r0) * (n0 / bn + n1 / tn) / 2 AS rate_effect
    FROM found
""")


def source_resilience(cube: DataFrame, start: dt.date = TREND_START, end: dt.date = SETTLED_WEEK) -> DataFrame:
    """Whether each source's reply rate follows a trend, or merely varies from week to week.

    A line is fitted through the weekly rates, weighted by sends.  Its slope counts only beyond
    two standard errors, which grow with the scatter that chance alone does not explain.
    """
    source = ["cohort_type", "lead_source"]
    weekly = sum_counts(between_weeks(cube, start, end), [*source, "send_week"], ["sends", "human_replies"])
    whole = Window.partitionBy(*source)
    n, t, rate = F.col("sends"), F.col("t"), ratio("human_replies", "sends")
    fitted = (
        weekly.withColumn("t", F.datediff("send_week", F.lit(start)) / 7)
        .withColumns(
            {
                "all": ratio(F.sum("human_replies").over(whole), F.sum("sends").over(whole)),
                "t": t - ratio(F.sum(n * t).over(whole), F.sum("sends").over(whole)),
            }
        )
        .withColumn("spread", F.sum(n * t * t).over(whole))
        .withColumn("slope", ratio(F.sum(n * t * (rate - F.col("all"))).over(whole), "spread"))
    )
    off = rate - F.col("all") - F.col("slope") * t
    found = fitted.groupBy(*source, "all").agg(
        F.count("*").cast("int").alias("weeks"),
        F.sum("sends").alias("sends"),
        F.first("slope").alias("slope"),
        F.first("spread").alias("spread"),
        F.sum(n * off * off).alias("scatter"),
    )
    known = (F.col("weeks") >= MIN_TREND_WEEKS) & (F.col("all") > 0) & (F.col("all") < 1)
    chance = F.col("all") * (1 - F.col("all"))
    noise, score = F.col("noise_ratio"), F.col("trend_score")
    error = F.sqrt(ratio(chance * F.greatest(F.lit(1.0), noise), "spread"))
    return (
        found.withColumn("weekly_change", F.when(known, 100 * F.col("slope")))
        .withColumn("noise_ratio", F.when(known, ratio("scatter", chance * (F.col("weeks") - 2))))
        .withColumn("trend_score", F.when(known, ratio("slope", error)))
        .withColumn(
            "status",
            F.when(~known, "grace")
            .when(score < -2, "degrading")
            .when(score > 2, "improving")
            .when(noise > 1 + 2 * F.sqrt(ratio(F.lit(2), F.col("weeks") - 2)), "volatile")
            .otherwise("steady"),
        )
        .select(*source, "weeks", "sends", "weekly_change", "noise_ratio", "trend_score", "status")
    )


SOURCE_RESILIENCE_SQL = with_cube(f"""
    , weekly AS (
        SELECT cohort_type, lead_source, date_diff('day', DATE '{TREND_START}', send_week) / 7 AS t,
               sum(sends)::DOUBLE AS n, sum(human_replies) / sum(sends)::DOUBLE AS r
        FROM cube WHERE send_week BETWEEN DATE '{TREND_START}' AND DATE '{SETTLED_WEEK}' GROUP BY ALL
    ), means AS (
        SELECT cohort_type, lead_source, count(*) AS weeks, sum(n) AS sends, sum(n * r) / sum(n) AS m, sum(n * t) / sum(n) AS tm FROM weekly GROUP BY ALL
    ), joined AS (
        SELECT w.t, w.n, w.r, m.* FROM weekly w JOIN means m ON w.cohort_type = m.cohort_type AND w.lead_source IS NOT DISTINCT FROM m.lead_source
    ), lines AS (
        SELECT cohort_type, lead_source, weeks, sends, m, tm, sum(n * (t - tm) ** 2) AS s, sum(n * (t - tm) * (r - m)) / nullif(s, 0) AS b FROM joined GROUP BY ALL
    ), noise AS (
        SELECT l.*, (SELECT sum(n * (r - l.m - l.b * (t - l.tm)) ** 2) FROM weekly w
                     WHERE w.cohort_type = l.cohort_type AND w.lead_source IS NOT DISTINCT FROM l.lead_source)
                    / nullif(m * (1 - m) * (weeks - 2), 0) AS q
        FROM lines l
    ), scored AS (
        SELECT *, weeks >= {MIN_TREND_WEEKS} AND m > 0 AND m < 1 AS known, b / sqrt(nullif(m * (1 - m) * greatest(1, q) / nullif(s, 0), 0)) AS z FROM noise
    )
    SELECT cohort_type, lead_source, CAST(weeks AS INTEGER) AS weeks, CAST(sends AS BIGINT) AS sends, CASE WHEN known THEN 100 * b END AS weekly_change,
           CASE WHEN known THEN q END AS noise_ratio, CASE WHEN known THEN z END AS trend_score,
           CASE WHEN NOT known THEN 'grace' WHEN z < -2 THEN 'degrading' WHEN z > 2 THEN 'improving'
                WHEN q > 1 + 2 * sqrt(2 / (weeks - 2)) THEN 'volatile' ELSE 'steady' END AS status
    FROM scored
""")


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """The chance of a normal value at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))


def pattern_findings(cube: DataFrame, start: dt.date = DEFAULTS.all_time_start, end: dt.date = SETTLED_WEEK) -> DataFrame:
    """Combinations of one to four dimension values that reply more or less than their cohort's rest.

    With thousands of patterns some stand out by chance.  The limit for the chance of each is
    therefore set so that no more than one finding in twenty is expected to be false.
    """
    dims = list(PATTERN_DIMENSIONS)
    counts = sum_counts(between_weeks(cube, start, end), ["cohort_type", *dims], ["sends", "human_replies"])
    fixed = [["cohort_type", *some] for size in range(len(dims) + 1) for some in combinations(dims, size)]
    names = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    patterns = counts.groupingSets(fixed, "cohort_type", *dims).agg(
        names.alias("dimensions"), F.sum("sends").alias("sends"), F.sum("human_replies").alias("human_replies")
    )
    cohort = Window.partitionBy("cohort_type")
    # The pattern that fixes nothing is the whole cohort.
    of_all = lambda count: F.max(F.when(F.col("dimensions") == "", F.col(count))).over(cohort)
    patterns = patterns.withColumns({"all": of_all("sends"), "all_replies": of_all("human_replies")}).where("dimensions != ''")
    n, rest, p = F.col("sends"), F.col("all") - F.col("sends"), ratio("all_replies", "all")
    rate, rest_rate = ratio("human_replies", n), ratio(F.col("all_replies") - F.col("human_replies"), rest)
    error: Column = F.sqrt(p * (1 - p) * (ratio(F.lit(1), n) + ratio(F.lit(1), rest)))
    tested = (
        patterns.where((n * p >= MIN_EXPECTED_REPLIES) & (rest * p >= MIN_EXPECTED_REPLIES) & (p < 1))
        .withColumns({"hrr_pct": 100 * rate, "rest_hrr_pct": 100 * rest_rate, "z": ratio(rate - rest_rate, error)})
        .withColumn("chance", _two_sided("z"))
    )
    position = F.count("*").over(cohort.orderBy("chance"))
    limit = FALSE_FINDINGS * position / F.count("*").over(cohort)
    return (
        tested.withColumn("passed", F.when(F.col("chance") <= limit, F.col("chance")))
        .withColumn("last", F.max("passed").over(cohort))
        .where("chance <= last")
        .select("cohort_type", "dimensions", *dims, "sends", "human_replies", "hrr_pct", "rest_hrr_pct", "z")
    )
