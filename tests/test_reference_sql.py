"""Each job agrees with its reference SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sendlens.operators import cube, dimensions, enrich, states
from sendlens.plans import adhoc, analyses, checks, contacts, forecast, history, jobs, lead_sources, migration, monitoring, reply_drivers, report, sendgrain
from sendlens.streaming import streams

from .conftest import assert_same_rows, tables_dir

CASES = {
    "current_sends": (jobs.current_sends, states.CURRENT_SENDS_SQL),
    "eligible_sends": (jobs.eligible_sends, enrich.ELIGIBLE_SENDS_SQL),
    "enriched_sends": (jobs.enriched_sends, enrich.ENRICHED_SENDS_SQL),
    "lead_dimension": (jobs.lead_dimension, dimensions.LEAD_DIMENSION_SQL),
    "recipient_classes": (jobs.recipient_classes, dimensions.RECIPIENT_CLASSES_SQL),
    "send_weeks": (jobs.send_weeks, dimensions.SEND_WEEKS_SQL),
    "build_cube": (jobs.build_cube, cube.CUBE_SQL),
    "cube_rollups": (jobs.cube_rollups, cube.CUBE_ROLLUPS_SQL),
    "cube_slice": (jobs.cube_slice, cube.CUBE_SLICE_SQL),
    "cube_active_senders": (jobs.cube_active_senders, cube.CUBE_ACTIVE_SENDERS_SQL),
    "cohort_efficiency": (jobs.cohort_efficiency, analyses.COHORT_EFFICIENCY_SQL),
    "top_cells": (jobs.top_cells, analyses.TOP_CELLS_SQL),
    "source_decay": (jobs.source_decay, analyses.SOURCE_DECAY_SQL),
    "sender_ranking": (jobs.sender_ranking, analyses.SENDER_RANKING_SQL),
    "recipient_behavior": (jobs.recipient_behavior, analyses.RECIPIENT_BEHAVIOR_SQL),
    "industry_sender_ranking": (jobs.industry_sender_ranking, analyses.INDUSTRY_SENDER_RANKING_SQL),
    "cell_variance": (jobs.cell_variance, analyses.CELL_VARIANCE_SQL),
    "power_baseline": (jobs.power_baseline, analyses.POWER_BASELINE_SQL),
    "source_breakdown": (jobs.source_breakdown, analyses.SOURCE_BREAKDOWN_SQL),
    "industry_routing": (jobs.industry_routing, analyses.INDUSTRY_ROUTING_SQL),
}
CASES.update({name: (getattr(jobs, name), sql) for name, sql in checks.CHECK_SQL.items()})
CASES.update(
    {
        "reconciliation_suite": (jobs.reconciliation_suite, checks.RECONCILIATION_SUITE_SQL),
        "reconciliation_gate": (jobs.reconciliation_gate, checks.RECONCILIATION_GATE_SQL),
        "cohort_flag_audit": (jobs.cohort_flag_audit, checks.COHORT_FLAG_AUDIT_SQL),
        "portfolio_snapshot": (jobs.portfolio_snapshot, report.PORTFOLIO_SNAPSHOT_SQL),
        "cohort_split": (jobs.cohort_split, report.COHORT_SPLIT_SQL),
        "weekly_trend": (jobs.weekly_trend, report.WEEKLY_TREND_SQL),
        "snapshot_table": (jobs.snapshot_table, report.SNAPSHOT_TABLE_SQL),
        "cohort_table": (jobs.cohort_table, report.COHORT_TABLE_SQL),
        "window_sender_section": (jobs.window_sender_section, report.WINDOW_SENDER_SECTION_SQL),
        "window_recipient_section": (jobs.window_recipient_section, report.WINDOW_RECIPIENT_SECTION_SQL),
        "window_industry_section": (jobs.window_industry_section, report.WINDOW_INDUSTRY_SECTION_SQL),
        "settled_metrics": (jobs.settled_metrics, monitoring.SETTLED_METRICS_SQL),
        "decay_alerts": (jobs.decay_alerts, monitoring.DECAY_ALERTS_SQL),
        "sustained_decay": (jobs.sustained_decay, monitoring.SUSTAINED_DECAY_SQL),
        "sample_size": (jobs.sample_size, monitoring.SAMPLE_SIZE_SQL),
        "cohort_gap_trend": (jobs.cohort_gap_trend, monitoring.COHORT_GAP_TREND_SQL),
        "efficiency_outliers": (jobs.efficiency_outliers, monitoring.EFFICIENCY_OUTLIERS_SQL),
        "reply_shift": (jobs.reply_shift, monitoring.REPLY_SHIFT_SQL),
        "mailbox_bounce_alerts": (jobs.mailbox_bounce_alerts, monitoring.MAILBOX_BOUNCE_ALERTS_SQL),
        "campaign_metrics": (jobs.campaign_metrics, sendgrain.CAMPAIGN_METRICS_SQL),
        "sequence_position_metrics": (jobs.sequence_position_metrics, sendgrain.SEQUENCE_POSITION_METRICS_SQL),
        "lead_engagement": (jobs.lead_engagement, sendgrain.LEAD_ENGAGEMENT_SQL),
        "sender_account_weekly": (jobs.sender_account_weekly, sendgrain.SENDER_ACCOUNT_WEEKLY_SQL),
        "reply_latency_profile": (jobs.reply_latency_profile, sendgrain.REPLY_LATENCY_PROFILE_SQL),
        "send_state_history": (jobs.send_state_history, history.SEND_STATE_HISTORY_SQL),
        "cube_as_of_sync": (jobs.cube_as_of_sync, history.CUBE_AS_OF_SYNC_SQL),
        "late_data_restatement": (jobs.late_data_restatement, history.LATE_DATA_RESTATEMENT_SQL),
        "export_cube": (jobs.export_cube, cube.CUBE_SQL),
        "shared_cube_view": (jobs.shared_cube_view, cube.CUBE_SQL),
        "reply_rate_forecast": (jobs.reply_rate_forecast, forecast.REPLY_RATE_FORECAST_SQL),
        "source_overlap": (jobs.source_overlap, lead_sources.SOURCE_OVERLAP_SQL),
        "source_drag": (jobs.source_drag, lead_sources.SOURCE_DRAG_SQL),
        "sender_migration_impact": (jobs.sender_migration_impact, migration.SENDER_MIGRATION_IMPACT_SQL),
        "lead_batch_yield": (jobs.lead_batch_yield, lead_sources.LEAD_BATCH_YIELD_SQL),
        "cohort_flag_drift": (jobs.cohort_flag_drift, checks.COHORT_FLAG_DRIFT_SQL),
        "sends_after_reply": (jobs.sends_after_reply, contacts.SENDS_AFTER_REPLY_SQL),
        "company_saturation": (jobs.company_saturation, contacts.COMPANY_SATURATION_SQL),
        "rate_change_drivers": (jobs.rate_change_drivers, reply_drivers.RATE_CHANGE_DRIVERS_SQL),
        "source_resilience": (jobs.source_resilience, reply_drivers.SOURCE_RESILIENCE_SQL),
        "ad_hoc_cube_sql": (jobs.ad_hoc_cube_sql, adhoc.WEEKLY_PLATFORM_HRR_REFERENCE_SQL),
        "stream_current_sends": (jobs.stream_current_sends, states.CURRENT_SENDS_SQL),
        "stream_cube": (jobs.stream_cube, cube.CUBE_SQL),
        "stream_daily_volume": (jobs.stream_daily_volume, streams.DAILY_VOLUME_SQL),
        "stream_reply_alerts": (jobs.stream_reply_alerts, streams.REPLY_ALERTS_SQL),
    }
)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)
