"""Guarded analyses with guards small enough that the test tables fill them.

The standard guards (5,000 or 50,000 sends) leave these results empty on small tables, so
these tests lower them and require a non-empty result that matches the reference SQL.
"""

from __future__ import annotations

import pytest

from sendlens.operators.cube import between_weeks, build_cube
from sendlens.plans import analyses, monitoring, report
from sendlens.sources import read_source_tables

from .conftest import assert_same_rows, tables_dir

WINDOW = "send_week BETWEEN DATE '2025-12-01' AND DATE '2025-12-21'"

CASES = {
    "top_cells": (lambda c: analyses.top_cells(c, min_sends=200, min_opps=3), analyses.top_cells_sql(200, 3)),
    "source_decay": (lambda c: analyses.source_decay(c, min_sends=20), analyses.source_decay_sql(20)),
    "industry_sender_ranking": (
        lambda c: analyses.industry_sender_ranking(c, min_sends=20),
        analyses._industry_senders_sql("send_week >= DATE '2025-12-29' - INTERVAL 28 DAY", 20),
    ),
    "cell_variance": (lambda c: analyses.cell_variance(c, min_sends=20), analyses.cell_variance_sql(20)),
    "industry_routing": (lambda c: analyses.industry_routing(c, min_sends=20), analyses.industry_routing_sql(20)),
    "decay_alerts": (lambda c: monitoring.decay_alerts(c, min_sends=20), monitoring.decay_alerts_sql(min_sends=20)),
    "sustained_decay": (lambda c: monitoring.sustained_decay(c, min_sends=20), monitoring.sustained_decay_sql(20)),
    "efficiency_outliers": (
        lambda c: monitoring.efficiency_outliers(c, min_ratio=2, min_sends=100, min_opps=3),
        monitoring.efficiency_outliers_sql(2, 100, 3),
    ),
    "window_industry_section": (
        lambda c: report.window_industry_section(c, min_sends=20),
        analyses._industry_senders_sql(WINDOW, 20),
    ),
}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_guarded_analysis_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    t = read_source_tables(spark, folder)
    run, sql = CASES[name]
    rows = assert_same_rows(run(build_cube(t.sends, t.leads, t.accounts)), sql, folder)
    assert rows > 0


def test_decay_alerts_label_every_status(spark):
    t = read_source_tables(spark, tables_dir("sf0.1"))
    alerts = monitoring.decay_alerts(build_cube(t.sends, t.leads, t.accounts), min_sends=20)
    statuses = {r.status for r in alerts.select("status").distinct().collect()}
    assert {"grace", "normal"} <= statuses


def test_window_filter_uses_the_monday(spark):
    t = read_source_tables(spark, tables_dir("sf0.01"))
    cube = build_cube(t.sends, t.leads, t.accounts)
    weeks = {r.send_week.weekday() for r in between_weeks(cube, None, None).select("send_week").distinct().collect()}
    assert weeks == {0}
