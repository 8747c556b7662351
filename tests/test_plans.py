"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from sendlens.operators.cube import build_cube
from sendlens.plans import analyses, checks, history
from sendlens.sources import read_source_tables

from .conftest import tables_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*{table}\.parquet", plan))


def test_cube_plan_is_one_scan_pruned_and_broadcast(spark):
    t = read_source_tables(spark, tables_dir("sf0.01"))
    plan = plan_text(analyses.cohort_efficiency(build_cube(t.sends, t.leads, t.accounts)))
    assert scans_of(plan, "email_send_events") == 1
    log_schema = re.search(r"ReadSchema: (struct<send_id.*)", plan).group(1)
    assert "campaign_id" not in log_schema and "recipient_email" in log_schema
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_sync_cut_reaches_the_scan(spark):
    t = read_source_tables(spark, tables_dir("sf0.01"))
    plan = plan_text(history.cube_as_of_sync(t.sends, t.leads, t.accounts, dt.datetime(2025, 12, 1)))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(synced_at", plan)


def test_cube_and_source_totals_share_one_log_shuffle(spark):
    t = read_source_tables(spark, tables_dir("sf0.01"))
    cube = build_cube(t.sends, t.leads, t.accounts)
    source = checks.source_daily_totals(t.sends)
    check = checks.check_total_sends(cube, source)
    check.collect()
    plan = plan_text(check)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReusedExchange" in plan
    schema = re.search(r"ReadSchema: (struct<.*synced_at.*)", plan_text(source)).group(1)
    assert "campaign_id" not in schema


def test_recent_lead_filter_reaches_the_scan(spark):
    t = read_source_tables(spark, tables_dir("sf0.01"))
    plan = plan_text(checks.check_source_mapping(t.leads))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at", plan)
