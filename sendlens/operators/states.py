"""The send log is a sequence of synced states; these operators pick the right one.

The current state of a send is its row with the greatest ``synced_at``.  It is computed
with ``max_by`` over a struct of the carried columns, grouped by ``send_id``.  That is one
shuffle on the send key with a map-side partial aggregate, so repeated polls of the same
send (exact copies included) collapse before they cross the network, and a send_id with
many rows never becomes one oversized task.  No window function, which would sort every
row of a key into a single partition, is involved.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import current_sends_sql
from ..sources.schemas import SEND_STATE_COLUMNS

ColumnSpec = str | Column


def _named(spec: ColumnSpec) -> Column:
    return F.col(spec) if isinstance(spec, str) else spec


def sync_literal(ts: dt.datetime) -> Column:
    """A zone-free timestamp literal for comparing with ``synced_at``.

    ``lit(datetime)`` would make a zoned timestamp through the Python process's clock and
    then shift it by the session time zone; parsing the text keeps the wall time exactly.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_sync(log: DataFrame, sync_time: dt.datetime | None) -> DataFrame:
    """The log as it stood at ``sync_time``: rows synced at or before it.

    The predicate is on a stored column, so it reaches the Parquet scan and prunes row
    groups of a log written in sync order.
    """
    if sync_time is None:
        return log
    return log.where(F.col("synced_at") <= sync_literal(sync_time))


def latest_state(
    log: DataFrame,
    columns: Sequence[ColumnSpec] | None = None,
    sync_time: dt.datetime | None = None,
    first_reply: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """One row per ``send_id``: the carried columns of its latest synced row.

    ``first_reply`` adds ``first_reply_at``, the earliest sync time at which the log showed a
    human reply to the send; it needs ``has_human_reply`` among the columns.

    ``only`` keeps the sends whose latest row satisfies a condition on the log's columns.  Other
    rows cross the network without their carried columns.

    ``columns`` lists what to carry (names or aliased expressions of the log's columns);
    the default carries every column including ``synced_at``.  Deriving short columns
    here (a recipient class instead of a 200-character address) shrinks the shuffle.
    Rows that share ``send_id`` and ``synced_at`` are copies, so the choice among them
    does not matter.
    """
    specs = list(columns) if columns is not None else [*SEND_STATE_COLUMNS, "synced_at"]
    # Derived columns are evaluated in a projection below the aggregate, inside the scan's
    # generated code, so the aggregate itself only packs column references.
    wanted = [] if only is None else [only.alias("_wanted")]
    projected = as_of_sync(log, sync_time).select(
        *wanted, "send_id", *[_named(c) for c in specs], F.col("synced_at").alias("_sync_order")
    )
    state = F.struct(*projected.columns[len(wanted) + 1 : -1])
    if only is not None:
        state = F.when(F.col("_wanted"), state)
    found = [F.max_by(state, F.col("_sync_order")).alias("_state")]
    if first_reply:
        found.append(F.min(F.when(F.col("has_human_reply"), F.col("_sync_order"))).alias("first_reply_at"))
    latest = projected.groupBy("send_id").agg(*found)
    if only is not None:
        latest = latest.where(F.col("_state").isNotNull())
    return latest.select("send_id", "_state.*", *["first_reply_at"] * first_reply)


def current_sends(log: DataFrame, sync_time: dt.datetime | None = None) -> DataFrame:
    """The current send table: every log column of each send's latest row."""
    return latest_state(log, sync_time=sync_time)


def _current_sends_sql() -> str:
    return current_sends_sql()


# Reference statement: the latest synced row of every send_id.
CURRENT_SENDS_SQL = _current_sends_sql()


def latest_states_at(
    log: DataFrame,
    columns: Sequence[ColumnSpec],
    sync_times: dict[str, dt.datetime | None],
) -> DataFrame:
    """Each send's latest state at several sync times, from one shuffle of the log.

    One struct column per name in ``sync_times``: the carried columns of the send's latest
    row synced at or before that time (None: no limit), NULL when it had no row by then.
    Rows after a cut get a NULL ordering value, which ``max_by`` skips.
    """
    projected = log.select("send_id", *[_named(c) for c in columns], F.col("synced_at").alias("_sync_order"))
    state = F.struct(*projected.columns[1:-1])
    order = F.col("_sync_order")
    aggs = [
        F.max_by(state, order if t is None else F.when(order <= sync_literal(t), order)).alias(name)
        for name, t in sync_times.items()
    ]
    return projected.groupBy("send_id").agg(*aggs)
