"""Standard jobs: each reads the three source tables from one folder and runs one query.

A job is a function ``(spark, folder) -> DataFrame`` that applies the standard defaults
(``config.DEFAULTS``): extraction date 2025-12-29, report window 2025-12-01 to 2025-12-21.
Call the underlying functions directly to use other parameters.  Every job reads the whole
tables; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cube as cube_ops
from ..operators import dimensions, enrich, states
from ..session import run_folder
from ..sources import sinks
from ..sources.stores import CurrentSendStore
from ..sources.tables import SEND_LOG_TABLE, read_sends, read_source_tables, table_path
from ..streaming import streams
from . import accounting, adhoc, analyses, approx, checks, contacts, forecast, history, lead_sources, migration, model, monitoring, reply_drivers, report, sendgrain, shared_cube
from .refresh import CubeStore


def _tables(spark: SparkSession, folder: str):
    return read_source_tables(spark, folder)


def _cube(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cube_ops.build_cube(t.sends, t.leads, t.accounts)


# ---------------------------------------------------------------- send grain


def current_sends(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Merge the folder's send log into a stored current send table; returns the table.

    The log file is one sync batch; merging is by send_id, later synced_at wins, and the
    store's ledger lets a rerun skip batches already merged.
    """
    store = CurrentSendStore(spark, store_root or run_folder(spark, "current_sends"))
    store.merge_locations([table_path(folder, SEND_LOG_TABLE)])
    return store.read()


def eligible_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Sends whose current state counts in the metrics."""
    return enrich.eligible_sends(_tables(spark, folder).sends)


def enriched_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible sends with the six cube dimensions."""
    t = _tables(spark, folder)
    return enrich.enriched_sends(t.sends, t.leads, t.accounts)


def lead_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the lead dimension (leads with derived cohort and industry); returns the table."""
    table = dimensions.lead_dimension(_tables(spark, folder).leads)
    return sinks.store_table(table, target or run_folder(spark, "lead_dimension"))


def recipient_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each current send's recipient class."""
    return dimensions.recipient_classes(states.current_sends(_tables(spark, folder).sends))


def send_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Each current send's week, year and ISO week."""
    return dimensions.send_weeks(states.current_sends(_tables(spark, folder).sends))


# ---------------------------------------------------------------- cube


def build_cube(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the weekly cube, store it partitioned by week and publish it for SQL."""
    return sinks.store_cube(_cube(spark, folder), target or run_folder(spark, "build_cube"))


def cube_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """All 64 roll-ups of the cube."""
    return cube_ops.cube_rollups(_cube(spark, folder))


def cube_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The intent cohort's rows for the last full week."""
    d = cube_ops.DEFAULT_SLICE
    return cube_ops.cube_slice(_cube(spark, folder), d["cohort"], d["start"], d["end"])


def cube_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """The cube over active sender accounts only."""
    t = _tables(spark, folder)
    return cube_ops.build_cube(t.sends, t.leads, t.accounts, active_only=True)


# ---------------------------------------------------------------- analyses


def cohort_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.cohort_efficiency(_cube(spark, folder))


def top_cells(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_cells(_cube(spark, folder))


def source_decay(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.source_decay(_cube(spark, folder))


def sender_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.sender_ranking(_cube(spark, folder))


def recipient_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.recipient_behavior(_cube(spark, folder))


def industry_sender_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.industry_sender_ranking(_cube(spark, folder))


def cell_variance(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.cell_variance(_cube(spark, folder))


def power_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.power_baseline(_cube(spark, folder))


def source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.source_breakdown(_cube(spark, folder))


def industry_routing(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.industry_routing(_cube(spark, folder))


# ---------------------------------------------------------------- reconciliation



def _cube_and_source(spark: SparkSession, folder: str):
    t = _tables(spark, folder)
    return cube_ops.build_cube(t.sends, t.leads, t.accounts), checks.source_daily_totals(t.sends), t


def check_total_sends(spark: SparkSession, folder: str) -> DataFrame:
    cube, source, _ = _cube_and_source(spark, folder)
    return checks.check_total_sends(cube, source)


def check_cohort_split(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_cohort_split(_cube(spark, folder))


def check_cohort_domain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_cohort_domain(_cube(spark, folder))


def check_recipient_domain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_recipient_domain(_cube(spark, folder))


def check_duplicate_sends(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_duplicate_sends(_tables(spark, folder).sends)


def check_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    cube, source, _ = _cube_and_source(spark, folder)
    return checks.check_date_coverage(cube, source)


def check_warmup_excluded(spark: SparkSession, folder: str) -> DataFrame:
    cube, source, _ = _cube_and_source(spark, folder)
    return checks.check_warmup_excluded(cube, source)


def check_rate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_rate_bounds(_cube(spark, folder))


def check_industry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_industry_coverage(_cube(spark, folder))


def check_source_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_source_mapping(_tables(spark, folder).leads)


def check_window_total(spark: SparkSession, folder: str) -> DataFrame:
    cube, source, _ = _cube_and_source(spark, folder)
    return checks.check_window_total(cube, source)


def check_window_cohort_split(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_window_cohort_split(_cube(spark, folder))


def check_outcome_totals(spark: SparkSession, folder: str) -> DataFrame:
    cube, source, _ = _cube_and_source(spark, folder)
    return checks.check_outcome_totals(cube, source)


def reconciliation_suite(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.reconciliation_suite(t.sends, t.leads, t.accounts)


def reconciliation_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return report.reconciliation_gate(cube_ops.build_cube(t.sends, t.leads, t.accounts), t.sends)


def cohort_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cohort_flag_audit(_tables(spark, folder).leads)


# ---------------------------------------------------------------- report sections


def portfolio_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return report.portfolio_snapshot(_cube(spark, folder))


def cohort_split(spark: SparkSession, folder: str) -> DataFrame:
    return report.cohort_split(_cube(spark, folder))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return report.weekly_trend(_cube(spark, folder))


def snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    return report.snapshot_table(report.portfolio_snapshot(_cube(spark, folder)))


def cohort_table(spark: SparkSession, folder: str) -> DataFrame:
    return report.cohort_table(report.cohort_split(_cube(spark, folder)))


def window_sender_section(spark: SparkSession, folder: str) -> DataFrame:
    return report.window_sender_section(_cube(spark, folder))


def window_recipient_section(spark: SparkSession, folder: str) -> DataFrame:
    return report.window_recipient_section(_cube(spark, folder))


def window_industry_section(spark: SparkSession, folder: str) -> DataFrame:
    return report.window_industry_section(_cube(spark, folder))


# ---------------------------------------------------------------- monitoring


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.enriched_sends(t.sends, t.leads, t.accounts)


def settled_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.settled_metrics(_enriched(spark, folder))


def decay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.decay_alerts(_cube(spark, folder))


def mailbox_bounce_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.mailbox_bounce_alerts(_enriched(spark, folder))


def sustained_decay(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.sustained_decay(_cube(spark, folder))


def sample_size(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.sample_size(_cube(spark, folder))


def cohort_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.cohort_gap_trend(_cube(spark, folder))


def efficiency_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.efficiency_outliers(_cube(spark, folder))


def reply_shift(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.reply_shift(_cube(spark, folder))


# ---------------------------------------------------------------- send grain roll-ups


def campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sendgrain.campaign_metrics(_enriched(spark, folder))


def sequence_position_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sendgrain.sequence_position_metrics(_enriched(spark, folder))


def lead_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return sendgrain.lead_engagement(_enriched(spark, folder))


def sender_account_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return sendgrain.sender_account_weekly(_enriched(spark, folder))


def reply_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sendgrain.reply_latency_profile(_tables(spark, folder).sends)


def approx_leads_reached(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_leads_reached(_enriched(spark, folder))


def approx_cell_hrr_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cell_hrr_quantiles(_cube(spark, folder))


def reply_rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return forecast.reply_rate_forecast(t.sends, t.leads, t.accounts)


# ---------------------------------------------------------------- lead sources and platforms


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lead_sources.source_overlap(t.sends, t.leads, t.accounts)


def source_drag(spark: SparkSession, folder: str) -> DataFrame:
    return lead_sources.source_drag(_cube(spark, folder))


def sender_migration_impact(spark: SparkSession, folder: str) -> DataFrame:
    return migration.sender_migration_impact(_cube(spark, folder))


def lead_batch_yield(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lead_sources.lead_batch_yield(t.sends, t.leads, t.accounts)


def sends_after_reply(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return contacts.sends_after_reply(t.sends, t.leads, t.accounts)


def company_saturation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return contacts.company_saturation(t.sends, t.leads, t.accounts)


def rate_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return reply_drivers.rate_change_drivers(_cube(spark, folder))


def source_resilience(spark: SparkSession, folder: str) -> DataFrame:
    return reply_drivers.source_resilience(_cube(spark, folder))


def pattern_findings(spark: SparkSession, folder: str) -> DataFrame:
    return reply_drivers.pattern_findings(_cube(spark, folder))


def cohort_flag_drift(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cohort_flag_drift(_tables(spark, folder).leads)


# ---------------------------------------------------------------- history


def send_state_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the validity-interval history of every send's states; returns the table.

    ``append_send_states`` adds a later sync batch.
    """
    table = history.send_state_history(_tables(spark, folder).sends)
    return sinks.store_table(table, target or run_folder(spark, "send_state_history"))


def append_send_states(spark: SparkSession, folder: str, stored: str, batch: str, target: str | None = None) -> DataFrame:
    """Add the log rows at ``batch`` to the history at ``stored``; writes and returns a new table.

    ``folder`` holds the log that the stored history was built from.
    """
    rows = read_sends(spark, batch)
    table = history.append_history(spark.read.parquet(stored), _tables(spark, folder).sends, rows)
    return sinks.store_table(table, target or run_folder(spark, "send_state_history"))


def cube_as_of_sync(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.cube_as_of_sync(t.sends, t.leads, t.accounts)


def late_data_restatement(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.restatement_from_log(t.sends, t.leads, t.accounts)


def alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.alert_backtest(t.sends, t.leads, t.accounts)


# ---------------------------------------------------------------- outputs


def export_cube(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the cube, one folder per week, under ``target`` (default: a fresh run folder)."""
    return sinks.export_cube(_cube(spark, folder), target or run_folder(spark, "export_cube"))


def shared_cube_view(spark: SparkSession, folder: str, name: str = shared_cube.SHARED_CUBE) -> DataFrame:
    """Publish the folder's cube for all sessions; returns it as another session reads it."""
    shared_cube.publish_shared_cube(spark, folder, name)
    return shared_cube.read_shared_cube(spark, name)


def ad_hoc_cube_sql(spark: SparkSession, folder: str) -> DataFrame:
    """An analyst query over the published cube with bound parameters."""
    return adhoc.weekly_platform_hrr(spark, _cube(spark, folder))


def weekly_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the gated report for the standard window; returns its table of measures."""
    t = _tables(spark, folder)
    d = report.DEFAULTS
    return report.weekly_report(
        t.sends, t.leads, t.accounts, d.window_start, d.window_end, output or run_folder(spark, "weekly_report")
    )


def incremental_cube_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the cube stored under ``root`` with the log's files that it has not read yet."""
    t = _tables(spark, folder)
    store = CubeStore(spark, root or run_folder(spark, "incremental_cube_refresh"))
    return store.refresh_from_files(table_path(folder, SEND_LOG_TABLE), t.leads, t.accounts)


def stored_cube_slice(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The intent cohort's rows for the last full week, from the stored current sends.

    New log files are merged first; the slice then reads only the requested week's partitions.
    """
    t = _tables(spark, folder)
    store = CurrentSendStore(spark, store_root or run_folder(spark, "stored_cube_slice"))
    store.merge_locations([table_path(folder, SEND_LOG_TABLE)])
    d = cube_ops.DEFAULT_SLICE
    return cube_ops.stored_slice(store, t.leads, t.accounts, d["cohort"], d["start"], d["end"])


def send_accounting(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every logged send by week and outcome; unmatched sends are set aside under ``target``."""
    t = _tables(spark, folder)
    outcomes = accounting.send_outcomes(t.sends, t.leads, t.accounts)
    accounting.set_aside(outcomes, target or run_folder(spark, "send_accounting"))
    return accounting.send_accounting(outcomes)


# ---------------------------------------------------------------- streams


def _log_stream(spark: SparkSession, folder: str):
    return streams.read_log_stream(spark, table_path(folder, SEND_LOG_TABLE))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_current_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log as a stream and upsert it into a current send table; returns the table."""
    layout = streams.StreamLayout(run_folder(spark, "stream_current_sends"))
    _run(streams.current_sends_stream(_log_stream(spark, folder), layout))
    return streams.read_current(spark, layout)


def stream_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the cube current from the log stream; returns the stored cube."""
    t = _tables(spark, folder)
    layout = streams.StreamLayout(run_folder(spark, "stream_cube"))
    _run(streams.cube_stream(_log_stream(spark, folder), t.leads, t.accounts, layout))
    return streams.read_cube(spark, layout)


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible sends per day from the log stream; returns the stored counts."""
    layout = streams.StreamLayout(run_folder(spark, "stream_daily_volume"))
    _run(streams.daily_volume_stream(_log_stream(spark, folder), layout))
    return streams.read_daily_volume(spark, layout)


def stream_reply_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """First-reply alerts from the log stream; returns the alert table."""
    layout = streams.StreamLayout(run_folder(spark, "stream_reply_alerts"))
    _run(streams.reply_alert_stream(_log_stream(spark, folder), layout))
    return streams.read_alerts(spark, layout)


# ---------------------------------------------------------------- model


def reply_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible send scored with its modelled chance of a human reply."""
    return model.reply_propensity(_enriched(spark, folder))
