"""Written outputs: stored and published cube, export replacement, lead dimension table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sendlens.operators.cube import build_cube
from sendlens.plans import jobs
from sendlens.sources import read_source_tables, sinks

from .conftest import normalized, tables_dir


def test_build_cube_is_stored_by_week_and_published(spark, scratch):
    stored = jobs.build_cube(spark, tables_dir("sf0.01"), target=f"{scratch}/cube")
    weeks = [d for d in os.listdir(f"{scratch}/cube") if d.startswith("send_week=")]
    assert len(weeks) == 26
    assert spark.table(sinks.CUBE_VIEW).count() == stored.count() > 0


def test_export_replaces_the_previous_export(spark, scratch):
    t = read_source_tables(spark, tables_dir("sf0.01"))
    cube = build_cube(t.sends, t.leads, t.accounts)
    target = f"{scratch}/export"
    sinks.export_cube(cube, target)
    fewer = cube.where(F.col("send_week") >= F.lit(dt.date(2025, 10, 6)))
    again = sinks.export_cube(fewer, target)
    assert normalized(map(tuple, again.collect())) == normalized(map(tuple, fewer.collect()))
    sinks.export_cube(cube, target)
    back = spark.read.parquet(target)
    assert back.count() == cube.count()


def test_lead_dimension_table_is_written(spark, scratch):
    table = jobs.lead_dimension(spark, tables_dir("sf0.01"), target=f"{scratch}/leads")
    assert table.count() == read_source_tables(spark, tables_dir("sf0.01")).leads.count()
    assert table.columns == ["lead_id", "lead_source_raw", "cohort_type", "industry_raw", "industry", "cohort_flag", "created_at"]


def test_current_sends_rerun_skips_the_merged_batch(spark, scratch):
    first = jobs.current_sends(spark, tables_dir("sf0.01"), store_root=f"{scratch}/current")
    n = first.count()
    again = jobs.current_sends(spark, tables_dir("sf0.01"), store_root=f"{scratch}/current")
    assert again.count() == n == again.select("send_id").distinct().count()


def test_ad_hoc_sql_binds_parameters(spark):
    from sendlens.plans import adhoc

    t = read_source_tables(spark, tables_dir("sf0.01"))
    cube = build_cube(t.sends, t.leads, t.accounts)
    since = dt.date(2025, 12, 1)
    got = adhoc.run_cube_sql(spark, cube, adhoc.WEEKLY_PLATFORM_HRR_SQL, {"cohort": "prospecting", "since": since})
    weeks = {r.send_week for r in got.collect()}
    assert weeks and min(weeks) >= since
    expected = cube.where((F.col("cohort_type") == "prospecting") & (F.col("send_week") >= F.lit(since)))
    assert got.agg(F.sum("sends")).first()[0] == expected.agg(F.sum("sends")).first()[0]
    # A made-up injection attempt: bound as a plain value, it matches no cohort.
    hostile = adhoc.run_cube_sql(spark, cube, adhoc.WEEKLY_PLATFORM_HRR_SQL, {"cohort": "x' OR '1'='1", "since": since})
    assert hostile.count() == 0
