"""The shared cube follows its tables in every session; an export is always complete."""

from __future__ import annotations

import datetime as dt

import pytest

from sendlens.operators.cube import build_cube
from sendlens.plans import shared_cube
from sendlens.sources import read_source_tables, sinks

from .conftest import normalized
from .rows import accounts_df, leads_df, send, sends_df


def whole_cube(spark, folder):
    t = read_source_tables(spark, folder)
    return normalized(map(tuple, build_cube(t.sends, t.leads, t.accounts).collect()))


def test_shared_cube_shows_new_rows_to_every_session(spark, scratch):
    leads_df(spark).write.parquet(f"{scratch}/leads.parquet")
    accounts_df(spark).write.parquet(f"{scratch}/sender_accounts.parquet")
    log = f"{scratch}/email_send_events.parquet"
    sends_df(spark, [send("a"), send("b", lead_id="lead-2")]).write.parquet(log)
    name = shared_cube.publish_shared_cube(spark, scratch, "cube_of_this_test")
    analyst = spark.newSession()
    read = lambda session: normalized(map(tuple, session.table(name).collect()))
    assert read(analyst) == whole_cube(spark, scratch)

    late = dt.datetime(2025, 12, 9)
    sends_df(spark, [send("c"), send("a", has_human_reply=True, synced_at=late)]).write.mode("append").parquet(log)
    leads_df(spark, [("lead-3", "new source", None, None, late)]).write.mode("append").parquet(f"{scratch}/leads.parquet")
    sends_df(spark, [send("d", lead_id="lead-3")]).write.mode("append").parquet(log)
    assert read(analyst) == read(spark) == whole_cube(spark, scratch)
    assert sum(r.sends for r in analyst.table(name).collect()) == 4

    # One analyst's temporary view of the same name hides nothing from the others.
    analyst.range(1).createOrReplaceTempView("cube_of_this_test")
    assert shared_cube.publish_shared_cube(spark, scratch, "cube_of_this_test") == name
    assert normalized(map(tuple, shared_cube.read_shared_cube(spark, "cube_of_this_test").collect())) == read(analyst)


@pytest.mark.parametrize("stop_at", [1, 2])
def test_export_stopped_while_switching(spark, scratch, monkeypatch, stop_at):
    """Whichever rename fails, the earlier export can be read, and the next run replaces it."""
    cube = build_cube(sends_df(spark, [send("a"), send("b", lead_id="lead-2")]), leads_df(spark), accounts_df(spark))
    target, calls = f"{scratch}/export", []
    sinks.export_cube(cube, target)
    rename = sinks.rename

    def stopping(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise OSError("stopped")
        rename(*args)

    monkeypatch.setattr(sinks, "rename", stopping)
    with pytest.raises(OSError):
        sinks.export_cube(cube.limit(1), target)
    assert sinks.read_export(spark, target).count() == 2
    monkeypatch.setattr(sinks, "rename", rename)
    assert sinks.export_cube(cube.limit(1), target).count() == 1
    assert spark.read.parquet(target).count() == 1
