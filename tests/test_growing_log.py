"""Stored tables take in new and rewritten log files, each once."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from sendlens.operators import cube as cube_ops
from sendlens.operators.states import current_sends
from sendlens.plans import jobs
from sendlens.sources import read_source_tables
from sendlens.sources.stores import CurrentSendStore

from .conftest import normalized
from .rows import accounts_df, leads_df, send, sends_df

MONDAY = dt.date(2025, 12, 22)


@pytest.fixture
def folder(spark, scratch):
    """A folder whose log is itself a folder of part files."""
    leads_df(spark).write.parquet(f"{scratch}/leads.parquet")
    accounts_df(spark).write.parquet(f"{scratch}/sender_accounts.parquet")
    return scratch


def deliver(spark, folder, part, rows):
    """Write (or write anew) one part file of the log."""
    os.makedirs(f"{folder}/email_send_events.parquet", exist_ok=True)
    table = sends_df(spark, rows).toArrow()
    pq.write_table(table, f"{folder}/email_send_events.parquet/{part}.parquet")


def same(got, want):
    return normalized(map(tuple, got.collect())) == normalized(map(tuple, want.select(*got.columns).collect()))


def test_jobs_follow_a_growing_log(spark, folder):
    slices, currents, cubes = f"{folder}/slices", f"{folder}/currents", f"{folder}/cubes"

    def check():
        t = read_source_tables(spark, folder)
        whole = cube_ops.build_cube(t.sends, t.leads, t.accounts)
        assert same(jobs.current_sends(spark, folder, currents), current_sends(t.sends))
        assert same(jobs.incremental_cube_refresh(spark, folder, cubes), whole)
        got = jobs.stored_cube_slice(spark, folder, slices)
        assert same(got, whole.where("cohort_type = 'intent' and send_week = date'2025-12-22'"))
        return sum(r.sends for r in got.collect())

    deliver(spark, folder, "a", [send(f"s{i}", send_date=MONDAY) for i in range(3)])
    assert check() == 3
    assert check() == 3
    deliver(spark, folder, "b", [send(f"t{i}", send_date=MONDAY) for i in range(4)])
    assert check() == 7
    # The first file comes again with one more row and a later state that moves a send.
    moved = send("s0", send_date=MONDAY - dt.timedelta(7), synced_at=dt.datetime(2025, 12, 28))
    deliver(spark, folder, "a", [send(f"s{i}", send_date=MONDAY) for i in range(4)] + [moved])
    assert check() == 7


def test_sends_without_a_date(spark, folder):
    at = dict(synced_at=dt.datetime(2025, 12, 23))
    deliver(spark, folder, "a", [send("s0", send_date=None, **at), send("s1", send_date=MONDAY)])
    t = read_source_tables(spark, folder)
    assert same(jobs.current_sends(spark, folder, f"{folder}/currents"), t.sends)
    assert same(jobs.incremental_cube_refresh(spark, folder, f"{folder}/cubes"), cube_ops.build_cube(t.sends, t.leads, t.accounts))
    # The date arrives later, and the send leaves the part without one.
    deliver(spark, folder, "b", [send("s0", send_date=MONDAY, synced_at=dt.datetime(2025, 12, 24))])
    t = read_source_tables(spark, folder)
    assert same(jobs.current_sends(spark, folder, f"{folder}/currents"), current_sends(t.sends))
    assert same(jobs.incremental_cube_refresh(spark, folder, f"{folder}/cubes"), cube_ops.build_cube(t.sends, t.leads, t.accounts))
    assert CurrentSendStore(spark, f"{folder}/currents").read_weeks([None]).count() == 0
