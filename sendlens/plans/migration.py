"""What to expect if one sending platform's volume moved to another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULTS
from ..functions.sqltext import with_cube
from ..operators.cube import sum_counts, trailing_weeks

MIN_SENDS = 100


def sender_migration_impact(
    cube: DataFrame, as_of: dt.date = DEFAULTS.as_of, weeks: int = 4, min_sends: int = MIN_SENDS
) -> DataFrame:
    """Opportunities to expect per cohort from moving one platform's recent sends to another.

    Platforms mail different people, so their plain rates don't compare.  The sends that would move
    are therefore taken segment by segment (recipient class and lead source), each at the rate
    that the other platform has in that segment.  Segments where it has under ``min_sends`` sends
    say too little and are left out.  The range is two standard errors to either side.
    """
    segment = ["cohort_type", "recipient_class", "lead_source"]
    recent = trailing_weeks(cube, as_of, weeks).where(F.col("sender_esp").isNotNull())
    counts = sum_counts(recent, [*segment, "sender_esp"], ["sends", "opportunities"])
    volume = counts.groupBy("cohort_type", F.col("sender_esp").alias("from_esp")).agg(F.sum("sends").alias("from_sends"))

    # A segment has one row per platform, so its pairs are few.
    platform = F.struct("sender_esp", "sends", "opportunities")
    pairs = (
        counts.groupBy(*segment)
        .agg(F.collect_list(platform).alias("platforms"))
        .select("cohort_type", "platforms", F.explode("platforms").alias("old"))
        .select("cohort_type", "old", F.explode("platforms").alias("new"))
        .where((F.col("old.sender_esp") != F.col("new.sender_esp")) & (F.col("new.sends") >= min_sends))
    )
    moved, known = F.col("old.sends").cast("double"), F.col("new.sends").cast("double")
    rate = F.col("new.opportunities") / known
    expected = pairs.groupBy("cohort_type", F.col("old.sender_esp").alias("from_esp"), F.col("new.sender_esp").alias("to_esp")).agg(
        F.sum("old.sends").alias("comparable_sends"),
        F.sum("old.opportunities").alias("actual_opps"),
        F.sum(moved * rate).alias("expected_opps"),
        (2 * F.sqrt(F.sum(moved * moved * rate * (1 - rate) / known))).alias("margin"),
    )
    return expected.join(volume, ["cohort_type", "from_esp"]).select(
        "cohort_type",
        "from_esp",
        "to_esp",
        "from_sends",
        "comparable_sends",
        "actual_opps",
        "expected_opps",
        F.greatest(F.lit(0.0), F.col("expected_opps") - F.col("margin")).alias("expected_low"),
        (F.col("expected_opps") + F.col("margin")).alias("expected_high"),
    )


SENDER_MIGRATION_IMPACT_SQL = with_cube(f"""
    , cells AS (
        SELECT cohort_type, recipient_class, lead_source, sender_esp AS esp, sum(sends) AS s, sum(opportunities) AS o
        FROM cube WHERE send_week >= DATE '{DEFAULTS.as_of}' - INTERVAL 28 DAY AND sender_esp IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT f.cohort_type, f.esp AS from_esp, t.esp AS to_esp, f.s AS n, f.o AS fo, t.s AS m, t.o::DOUBLE / t.s AS p
        FROM cells f JOIN cells t ON f.cohort_type = t.cohort_type AND f.esp != t.esp AND t.s >= {MIN_SENDS}
         AND f.recipient_class IS NOT DISTINCT FROM t.recipient_class AND f.lead_source IS NOT DISTINCT FROM t.lead_source
    ), sums AS (
        SELECT cohort_type, from_esp, to_esp, sum(n) AS n, sum(fo) AS fo, sum(n * p) AS e,
               2 * sqrt(sum(n::DOUBLE * n * p * (1 - p) / m)) AS margin
        FROM pairs GROUP BY ALL
    ), volume AS (SELECT cohort_type, esp AS from_esp, sum(s) AS from_sends FROM cells GROUP BY ALL)
    SELECT cohort_type, from_esp, to_esp, from_sends, n AS comparable_sends, fo AS actual_opps, e AS expected_opps,
           greatest(0, e - margin) AS expected_low, e + margin AS expected_high
    FROM sums JOIN volume USING (cohort_type, from_esp)
""")
