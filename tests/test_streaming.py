"""Stores and streams: merge laws, restarts, and agreement with the batch queries."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sendlens.operators.cube import build_cube, cube_slice, stored_slice
from sendlens.operators.states import current_sends, latest_state
from sendlens.plans import jobs
from sendlens.plans.refresh import CubeStore
from sendlens.sources import read_source_tables, stores
from sendlens.sources.stores import CurrentSendStore
from sendlens.streaming import streams

from .conftest import normalized, tables_dir
from .rows import accounts_df, leads_df, send, sends_df

CUTS = [dt.datetime(2025, m, 1) for m in (8, 9, 10, 11, 12)] + [dt.datetime(2026, 1, 1)]


def same(a, b):
    assert normalized(map(tuple, a.collect())) == normalized(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def log_files(tmp_path_factory):
    """The odd send log cut by sync time into files whose order of arrival is the sync order."""
    folder = tmp_path_factory.mktemp("log-batches")
    table = pq.read_table(os.path.join(tables_dir("odd"), "email_send_events.parquet"))
    start = dt.datetime(2000, 1, 1)
    paths = []
    for i, cut in enumerate(CUTS):
        mask = pc.and_(pc.greater(table["synced_at"], start), pc.less_equal(table["synced_at"], cut))
        path = folder / f"log-{i:02d}.parquet"
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
        paths.append(str(path))
        start = cut
    return paths


def _arrive(files, folder):
    """Deliver log files into the stream's source folder, keeping their arrival order."""
    os.makedirs(folder, exist_ok=True)
    for path in files:
        target = os.path.join(folder, os.path.basename(path))
        shutil.copy2(path, target)


def test_merge_is_order_free_and_idempotent(spark, scratch, log_files):
    t = read_source_tables(spark, tables_dir("odd"))
    store = CurrentSendStore(spark, scratch, buckets=4)
    for path in reversed(log_files):
        store.merge(spark.read.parquet(path), batch=path)
    store.merge(spark.read.parquet(log_files[2]), batch="again")
    same(store.read(), current_sends(t.sends))


def test_merge_locations_skips_merged_batches(spark, scratch, log_files):
    t = read_source_tables(spark, tables_dir("odd"))
    store = CurrentSendStore(spark, scratch, buckets=4)
    store.merge_locations(log_files[:3])
    assert store.merge_locations(log_files[:3]) == []
    store.merge_locations(log_files)
    assert store.merged_batches() == set(log_files)
    same(store.read(), current_sends(t.sends))


def test_current_sends_stream_survives_a_restart(spark, scratch, log_files):
    t = read_source_tables(spark, tables_dir("odd"))
    source = os.path.join(scratch, "incoming")
    layout = streams.StreamLayout(os.path.join(scratch, "out"))
    _arrive(log_files[:3], source)
    streams.current_sends_stream(streams.read_log_stream(spark, source), layout, buckets=4).awaitTermination()
    _arrive(log_files[3:], source)
    streams.current_sends_stream(streams.read_log_stream(spark, source), layout, buckets=4).awaitTermination()
    same(streams.read_current(spark, layout, buckets=4), current_sends(t.sends))


def test_cube_and_daily_streams_equal_batch_results(spark, scratch, log_files):
    t = read_source_tables(spark, tables_dir("odd"))
    source = os.path.join(scratch, "incoming")
    cube_layout = streams.StreamLayout(os.path.join(scratch, "cube"))
    daily_layout = streams.StreamLayout(os.path.join(scratch, "daily"))
    _arrive(log_files[:2], source)
    streams.cube_stream(streams.read_log_stream(spark, source, max_files_per_trigger=1), t.leads, t.accounts, cube_layout, buckets=4).awaitTermination()
    _arrive(log_files[2:], source)
    streams.cube_stream(streams.read_log_stream(spark, source, max_files_per_trigger=2), t.leads, t.accounts, cube_layout, buckets=4).awaitTermination()
    streams.daily_volume_stream(streams.read_log_stream(spark, source), daily_layout, buckets=4).awaitTermination()
    same(streams.read_cube(spark, cube_layout), build_cube(t.sends, t.leads, t.accounts))
    expected_daily = streams.daily_eligible_counts(current_sends(t.sends)).select("send_date", "eligible_sends")
    same(streams.read_daily_volume(spark, daily_layout), expected_daily)


def test_reply_alerts_once_per_send(spark, scratch, log_files):
    t = read_source_tables(spark, tables_dir("odd"))
    source = os.path.join(scratch, "incoming")
    layout = streams.StreamLayout(os.path.join(scratch, "alerts"))
    _arrive(log_files[:4], source)
    streams.reply_alert_stream(streams.read_log_stream(spark, source), layout).awaitTermination()
    _arrive(log_files[4:], source)
    streams.reply_alert_stream(streams.read_log_stream(spark, source), layout).awaitTermination()
    alerts = streams.read_alerts(spark, layout)
    assert alerts.count() == alerts.select("send_id").distinct().count()
    same(alerts, streams.first_replies(t.sends))


def test_replies_do_not_depend_on_file_order(spark, scratch, log_files):
    t = read_source_tables(spark, tables_dir("odd"))
    layout = streams.StreamLayout(os.path.join(scratch, "alerts"))
    for i, path in enumerate(reversed(log_files)):  # the latest rows arrive first
        _arrive([path], os.path.join(scratch, "incoming"))
        source = streams.read_log_stream(spark, os.path.join(scratch, "incoming"))
        streams.reply_alert_stream(source, layout).awaitTermination()
    same(streams.read_alerts(spark, layout), streams.first_replies(t.sends))


JOBS = ("stream_current_sends", "stream_cube", "stream_daily_volume", "stream_reply_alerts")


@pytest.mark.parametrize("job", JOBS)
def test_jobs_read_a_file_and_a_folder_of_part_files_alike(spark, scratch, job):
    source = tables_dir("odd")
    for name in ("leads", "sender_accounts"):
        shutil.copy2(os.path.join(source, f"{name}.parquet"), scratch)
    log = spark.read.parquet(os.path.join(source, "email_send_events.parquet"))
    log.repartition(3).write.parquet(os.path.join(scratch, "email_send_events.parquet"))
    whole = getattr(jobs, job)(spark, source)
    assert whole.count() > 0
    same(getattr(jobs, job)(spark, scratch), whole)


def test_missing_log_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.stream_current_sends(spark, scratch)


def test_stopped_merge_is_finished_by_the_next(spark, scratch, log_files, monkeypatch):
    t = read_source_tables(spark, tables_dir("odd"))
    store = CurrentSendStore(spark, scratch, buckets=2)
    for path in log_files[:3]:
        store.merge(spark.read.parquet(path), batch=path)

    def stop(self, staging, affected):
        # Partitions are gone and their replacements not yet there.
        for week, bucket in affected:
            shutil.rmtree(f"{self.data}/send_week={week}/bucket={bucket}", ignore_errors=True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(CurrentSendStore, "_swap_in", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge(spark.read.parquet(log_files[3]), batch=log_files[3])
    store = CurrentSendStore(spark, scratch, buckets=2)
    store.merge_locations(log_files)
    same(store.read(), current_sends(t.sends))


FIRST_MERGES = [
    "current_sends",
    "stream_current_sends",
    "incremental_cube_refresh",
    "stream_cube",
    "stored_cube_slice",
]


@pytest.mark.parametrize("job", FIRST_MERGES)
def test_first_merge_reduces_the_log_once(spark, scratch, monkeypatch, job):
    tables = {"email_send_events": sends_df(spark, [send("a"), send("b")]), "leads": leads_df(spark), "sender_accounts": accounts_df(spark)}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    reduced = []
    monkeypatch.setattr(stores, "latest_state", lambda rows: reduced.append(rows) or latest_state(rows))
    assert getattr(jobs, job)(spark, scratch).count() == {"current_sends": 2, "stream_current_sends": 2, "stored_cube_slice": 0}.get(job, 1)
    assert len(reduced) == 1


WRITTEN_ONCE = ["stream_current_sends", "incremental_cube_refresh", "stream_cube", "stored_cube_slice"]


@pytest.mark.parametrize("job", WRITTEN_ONCE)
def test_first_merge_writes_the_table_once(spark, scratch, monkeypatch, job):
    tables = {"email_send_events": sends_df(spark, [send("a"), send("b")]), "leads": leads_df(spark), "sender_accounts": accounts_df(spark)}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    copied = []
    monkeypatch.setattr(CurrentSendStore, "_swap_in", lambda self, staging, affected: copied.append(staging))
    stored = []
    monkeypatch.setattr(CurrentSendStore, "_record", lambda self, batch: stored.append(self.read().count()))
    getattr(jobs, job)(spark, scratch)
    assert (copied, stored) == ([], [2])


SHUFFLED_ONCE = ["incremental_cube_refresh", "stream_cube", "stored_cube_slice"]


# The number of tasks need not be a multiple of the buckets.
SHUFFLED_ONCE_BY_ANY_NUMBER = ["stream_cube", "stored_cube_slice"]


@pytest.mark.parametrize(
    "job, tasks", [(job, 8) for job in SHUFFLED_ONCE] + [(job, tasks) for job in SHUFFLED_ONCE_BY_ANY_NUMBER for tasks in (3, 12)]
)
def test_first_merge_shuffles_the_rows_once(spark, scratch, monkeypatch, job, tasks):
    tables = {"email_send_events": sends_df(spark, [send("a"), send("b")]), "leads": leads_df(spark), "sender_accounts": accounts_df(spark)}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    hints = []
    kind = type(tables["leads"])
    hint = kind.hint
    monkeypatch.setattr(kind, "hint", lambda self, name, *keys: hints.append(name) or hint(self, name, *keys))
    try:
        getattr(jobs, job)(spark, scratch).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert "rebalance" not in hints


def test_first_merge_writes_one_bucket_a_task(spark, scratch):
    rows = sends_df(spark, [send(f"s{i}") for i in range(300)])
    store = CurrentSendStore(spark, scratch, buckets=8)
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.merge(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    buckets = {r.send_id: r.bucket for r in store.read_all().collect()}
    assert (len(store.read_all().inputFiles()), set(buckets.values())) == (12, set(range(8)))
    # Another number of tasks later on leaves every send in its bucket.
    store.merge(rows)
    assert {r.send_id: r.bucket for r in store.read_all().collect()} == buckets


def test_tables_with_older_buckets_are_merged_right(spark, scratch, log_files, monkeypatch):
    t = read_source_tables(spark, tables_dir("odd"))
    store = CurrentSendStore(spark, scratch, buckets=4)
    with monkeypatch.context() as older:
        older.setattr(CurrentSendStore, "_bucket", lambda self: F.pmod(F.xxhash64("send_id"), F.lit(4)).cast("int"))
        store.merge(spark.read.parquet(log_files[0]), batch=log_files[0])
    shutil.rmtree(store.layout_path)
    store.merge_locations(log_files)
    same(store.read(), current_sends(t.sends))


def test_cube_store_takes_rows_of_any_sync_time(spark, scratch):
    t = read_source_tables(spark, tables_dir("odd"))
    store = CubeStore(spark, scratch, buckets=2)
    part = F.pmod(F.xxhash64("send_id", "synced_at"), F.lit(3))  # deliveries with equal, earlier and later times
    for i in (2, 0, 1, 1):
        store.refresh(t.sends.where(part == i), t.leads, t.accounts)
    same(store.read(), build_cube(t.sends, t.leads, t.accounts))


def test_stored_slice_reads_only_its_weeks(spark, scratch):
    t = read_source_tables(spark, tables_dir("sf0.01"))
    store = CurrentSendStore(spark, scratch, buckets=2)
    store.merge(t.sends)
    start, end = dt.date(2025, 11, 3), dt.date(2025, 11, 10)
    got = stored_slice(store, t.leads, t.accounts, "intent", start, end)
    same(got, cube_slice(build_cube(t.sends, t.leads, t.accounts), "intent", start, end))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(send_week" in plan
    assert stored_slice(store, t.leads, t.accounts, "intent", dt.date(2020, 1, 6), dt.date(2020, 1, 6)).count() == 0


def test_cube_refresh_reads_new_files_only(spark, scratch, log_files):
    t = read_source_tables(spark, tables_dir("odd"))
    store = CubeStore(spark, os.path.join(scratch, "store"), buckets=2)
    source = os.path.join(scratch, "incoming")
    _arrive(log_files[2:], source)
    store.refresh_from_files(source, t.leads, t.accounts)
    _arrive(log_files[:2], source)
    same(store.refresh_from_files(source, t.leads, t.accounts), build_cube(t.sends, t.leads, t.accounts))
