"""Approximate aggregates for dashboards where an exact distinct count or sort is not needed.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a mergeable quantile
sketch) are both partial aggregates: each task keeps a fixed-size sketch and the sketches
merge after the shuffle, so memory stays bounded however many sends a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CELL
from ..operators.cube import sum_counts

# Relative standard deviation of the distinct-count sketch: 2 % keeps nearly every group
# within a 5 % error.
DISTINCT_RSD = 0.02
# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_leads_reached(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per cohort, platform and week: exact sends and an estimate of distinct leads reached."""
    return enriched.groupBy("cohort_type", "sender_esp", "send_week").agg(
        F.count(F.lit(1)).alias("sends"),
        F.approx_count_distinct("lead_id", rsd).cast("double").alias("leads_reached"),
    )


def approx_cell_hrr_quantiles(
    cube: DataFrame, min_sends: int = 5_000, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per cohort: approximate quartiles and 90th percentile of weekly cell reply rates."""
    weekly = sum_counts(cube, [*CELL, "send_week"], ["sends", "human_replies"]).where(
        F.col("sends") >= min_sends
    )
    hrr = F.lit(100.0) * F.col("human_replies").cast("double") / F.col("sends").cast("double")
    q = F.percentile_approx(hrr, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        weekly.groupBy("cohort_type")
        .agg(F.count(F.lit(1)).alias("cell_weeks"), q.alias("_q"))
        .select(
            "cohort_type",
            "cell_weeks",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p90"),
        )
    )


# The estimates are not reproducible by another engine; the tests compare them with exact
# counts within the stated error bounds instead.
