"""Ad-hoc SQL over the published cube, with bound parameters.

Analysts write SQL against the stable view name and pass values separately; Spark binds
them as typed literals (``:name`` markers), so no value is ever spliced into the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.sqltext import pct_sql, with_cube
from ..sources.sinks import CUBE_VIEW, publish_cube

# A typical analyst question: one cohort's weekly reply rate by platform since a week.
WEEKLY_PLATFORM_HRR_SQL = f"""
SELECT send_week, sender_esp, SUM(sends) AS sends, SUM(human_replies) AS human_replies,
       CAST(ROUND(100 * CAST(SUM(human_replies) AS DECIMAL(18,0)) / CAST(SUM(sends) AS DECIMAL(18,0)), 3) AS DOUBLE)
         AS hrr_pct
FROM {CUBE_VIEW}
WHERE cohort_type = :cohort AND send_week >= :since
GROUP BY send_week, sender_esp
"""


def run_cube_sql(spark: SparkSession, cube: DataFrame, sql: str, params: dict | None = None) -> DataFrame:
    """Publish ``cube`` and run ``sql`` over it with named parameters bound by Spark."""
    publish_cube(cube)
    return spark.sql(sql, args=params or {})


def weekly_platform_hrr(spark: SparkSession, cube: DataFrame, cohort: str = "intent", since: dt.date = dt.date(2025, 10, 6)) -> DataFrame:
    return run_cube_sql(spark, cube, WEEKLY_PLATFORM_HRR_SQL, {"cohort": cohort, "since": since})


def _reference_sql() -> str:
    return with_cube(f"""
SELECT send_week, sender_esp, sum(sends) AS sends, sum(human_replies) AS human_replies,
       {pct_sql('sum(human_replies)', 'sum(sends)', 3)} AS hrr_pct
FROM cube WHERE cohort_type = 'intent' AND send_week >= DATE '2025-10-06'
GROUP BY send_week, sender_esp
""")


# Reference statement for the example query with its default parameters.
WEEKLY_PLATFORM_HRR_REFERENCE_SQL = _reference_sql()
