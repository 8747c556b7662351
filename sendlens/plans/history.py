"""The send log as history: validity intervals, past cubes, restatements and backtests.

Every synced row of a send is a state that holds from its ``synced_at`` until the send's
next row.  ``send_state_history`` keeps those intervals (merging consecutive rows that
changed nothing); ``cube_as_of_sync`` rebuilds the cube from the states valid at a past
sync time; ``alert_backtest`` replays the decay alerts at every weekly cut-off in one pass
over the log instead of one cube build per cut-off.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CELL, CUBE_COUNTS, CUBE_DIMENSIONS, DEFAULT_TAXONOMY, DEFAULTS, Taxonomy
from ..functions import classify
from ..functions.rates import pct
from ..operators.cube import build_cube, sum_counts, with_cube_rates
from ..operators.dimensions import cube_lead_columns
from ..operators.enrich import OUTCOME_FLAGS, sender_dimension
from ..operators.joins import bounded_broadcast
from ..operators.states import latest_states_at
from ..sources.schemas import SEND_STATE_COLUMNS
from ..functions.sqltext import cube_sql, pct_sql
from .analyses import _sd_from_sums
from .monitoring import decay_alerts, decay_alerts_sql, week_index

# ---------------------------------------------------------------- state history


def _same_content(a_prefix: str) -> Column:
    """All 13 content columns equal (NULL-safe) to their ``a_prefix`` lagged copies."""
    conds = [F.col(c).eqNullSafe(F.col(f"{a_prefix}{c}")) for c in SEND_STATE_COLUMNS]
    return reduce(lambda x, y: x & y, conds)


def send_state_history(log: DataFrame) -> DataFrame:
    """One row per state of each send with valid_from / valid_to (NULL for the latest).

    Exact repeats are removed first by an aggregation (combined map-side, so a poll
    delivered many times collapses before the shuffle); the remaining rows of a send are
    few - one per change of its outcome flags - and are ordered by ``synced_at``.
    """
    distinct_rows = log.dropDuplicates(["send_id", "synced_at"])
    order = Window.partitionBy("send_id").orderBy("synced_at")
    lagged = distinct_rows.select(
        "*", *[F.lag(c).over(order).alias(f"_prev_{c}") for c in SEND_STATE_COLUMNS], F.lag("synced_at").over(order).alias("_prev_t")
    )
    starts = lagged.where(F.col("_prev_t").isNull() | ~_same_content("_prev_"))
    states = starts.select("send_id", *SEND_STATE_COLUMNS, F.col("synced_at").alias("valid_from"))
    return states.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("send_id").orderBy("valid_from")))


def append_history(history: DataFrame, log: DataFrame, batch: DataFrame) -> DataFrame:
    """History after a sync batch: new states appended, each send's previous latest closed.

    The result equals ``send_state_history`` over the log plus the batch.  The sends that the
    batch touches are rebuilt from their rows in ``log``: stored states no longer tell which
    unchanged rows they stand for, and a late row may fall between two of these.
    """
    touched = batch.select("send_id").distinct()
    kept = history.join(touched, "send_id", "left_anti")
    columns = ["send_id", *SEND_STATE_COLUMNS, "synced_at"]
    old = log.join(touched, "send_id", "left_semi").select(*columns)
    rebuilt = send_state_history(old.unionByName(batch.select(*columns)))
    return kept.unionByName(rebuilt)


# ---------------------------------------------------------------- past cubes


def cube_as_of_sync(
    sends: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    sync_time: dt.datetime = DEFAULTS.as_of_sync,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """The cube as it stood at ``sync_time``: each send in its latest state not after it.

    Leads and accounts are used as they are now.  The cut on ``synced_at`` reaches the
    Parquet scan.
    """
    return build_cube(sends, leads, accounts, taxonomy=taxonomy, sync_time=sync_time)


def late_data_restatement(then_cube: DataFrame, now_cube: DataFrame) -> DataFrame:
    """How each cohort-week's sends and reply rate moved between two cubes.

    The two roll-ups are combined with a union and one aggregation, not a full outer join,
    so a side that lacks a week simply contributes zeros.
    """
    keys = ["cohort_type", "send_week"]
    zero = F.lit(0).cast("bigint")

    def side(cube, tag):
        rolled = sum_counts(cube, keys, ["sends", "human_replies"])
        other = "now" if tag == "then" else "then"
        return rolled.select(
            *keys,
            F.col("sends").alias(f"sends_{tag}"),
            F.col("human_replies").alias(f"replies_{tag}"),
            zero.alias(f"sends_{other}"),
            zero.alias(f"replies_{other}"),
        )

    both = side(then_cube, "then").unionByName(side(now_cube, "now"))
    sums = both.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("sends_then", "sends_now", "replies_then", "replies_now")]
    )
    return sums.select(
        *keys,
        "sends_then",
        "sends_now",
        "replies_then",
        "replies_now",
        pct("replies_then", "sends_then", 4).alias("hrr_then_pct"),
        pct("replies_now", "sends_now", 4).alias("hrr_now_pct"),
    )


def restatement_from_log(
    sends: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    sync_time: dt.datetime = DEFAULTS.as_of_sync,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """``late_data_restatement`` of the cube at ``sync_time`` against now, in one pass.

    Both states of every send come out of a single shuffle of the log (``latest_states_at``);
    each becomes one tagged row, and the tagged rows are enriched and counted together.
    """
    states = latest_states_at(
        sends,
        [
            "lead_id",
            "sender_account_id",
            "send_date",
            "has_human_reply",
            "has_auto_reply",
            classify.is_eligible().alias("_eligible"),
        ],
        {"then": sync_time, "now": None},
    )
    sides = F.explode(
        F.array(
            *[
                F.when(F.col(tag).isNotNull(), F.struct(F.lit(tag).alias("_side"), F.col(tag).alias("_s")))
                for tag in ("then", "now")
            ]
        )
    ).alias("_r")
    rows = states.select(sides).where(F.col("_r").isNotNull()).select("_r._side", "_r._s.*")
    enriched = (
        rows.where(F.col("_eligible"))
        .join(cube_lead_columns(leads, taxonomy), "lead_id")
        .join(bounded_broadcast(sender_dimension(accounts)), "sender_account_id")
        .withColumn("send_week", classify.send_week())
    )
    then, now, reply = F.col("_side") == "then", F.col("_side") == "now", classify.is_human_reply()
    counts = enriched.groupBy("cohort_type", "send_week").agg(
        F.count_if(then).alias("sends_then"),
        F.count_if(now).alias("sends_now"),
        F.count_if(then & reply).alias("replies_then"),
        F.count_if(now & reply).alias("replies_now"),
    )
    return counts.select(
        "cohort_type",
        "send_week",
        "sends_then",
        "sends_now",
        "replies_then",
        "replies_now",
        pct("replies_then", "sends_then", 4).alias("hrr_then_pct"),
        pct("replies_now", "sends_now", 4).alias("hrr_now_pct"),
    )


# ---------------------------------------------------------------- backtest


def weekly_cutoffs(first: dt.date, last: dt.date) -> list[dt.date]:
    """Mondays from ``first`` to ``last`` inclusive (both Mondays)."""
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out


def cubes_at_cutoffs(
    sends: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    first: dt.date,
    last: dt.date,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """The cube as of sync time T 00:00 for every Monday T in [first, last], keyed by ``as_of``.

    One pass: each log row is a state valid from its sync time until the send's next row.
    Its contribution enters at the first cut-off at or after it becomes valid and leaves at
    the first cut-off at or after it is superseded, as +1/-1 events.  Summing the events of
    a cube cell over cut-offs gives the cell at each cut-off.  The events are aggregated per
    cell before they are spread over the (few) later cut-offs, so the expansion happens at
    cube size, not at log size.
    """
    def next_cutoff(ts: Column) -> Column:
        day = F.to_date(ts)
        monday = F.trunc(day, "week")
        on_cut = (ts == monday.cast("timestamp_ntz"))
        return F.when(on_cut, monday).otherwise(F.date_add(monday, 7))

    rows = sends.dropDuplicates(["send_id", "synced_at"]).select(
        "send_id",
        "lead_id",
        "sender_account_id",
        "send_date",
        "synced_at",
        classify.recipient_class(taxonomy=taxonomy).alias("recipient_class"),
        classify.is_eligible().alias("_eligible"),
        *OUTCOME_FLAGS,
    )
    order = Window.partitionBy("send_id").orderBy("synced_at")
    states = rows.withColumn("_until", F.lead("synced_at").over(order)).where(F.col("_eligible"))
    enter = next_cutoff(F.col("synced_at"))
    leave = next_cutoff(F.col("_until"))
    last_lit = F.lit(last)
    events = states.select(
        "*",
        F.greatest(enter, F.lit(first)).alias("_enter"),
        leave.alias("_leave"),
    ).where((F.col("_enter") <= last_lit) & (F.col("_leave").isNull() | (F.col("_leave") > F.col("_enter"))))
    enriched = events.join(cube_lead_columns(leads, taxonomy), "lead_id").join(
        bounded_broadcast(sender_dimension(accounts)), "sender_account_id"
    ).withColumn("send_week", classify.send_week())
    one = F.lit(1).cast("bigint")
    counts = {
        "sends": one,
        "human_replies": F.when(classify.is_human_reply(), one).otherwise(0),
        "auto_replies": F.when(classify.is_true("has_auto_reply"), one).otherwise(0),
        "opportunities": F.when(classify.is_true("has_opportunity"), one).otherwise(0),
        "bounces": F.when(classify.is_true("is_bounced"), one).otherwise(0),
    }
    plus = enriched.select(*CUBE_DIMENSIONS, F.col("_enter").alias("_t"), *[v.alias(k) for k, v in counts.items()])
    minus = enriched.where(F.col("_leave").isNotNull() & (F.col("_leave") <= last_lit)).select(
        *CUBE_DIMENSIONS, F.col("_leave").alias("_t"), *[(-v).alias(k) for k, v in counts.items()]
    )
    deltas = plus.unionByName(minus).groupBy(*CUBE_DIMENSIONS, "_t").agg(
        *[F.sum(c).alias(c) for c in CUBE_COUNTS]
    )
    spread = deltas.withColumn(
        "as_of", F.explode(F.sequence(F.col("_t"), last_lit, F.expr("INTERVAL 7 DAYS")))
    )
    cubes = spread.groupBy("as_of", *CUBE_DIMENSIONS).agg(*[F.sum(c).alias(c) for c in CUBE_COUNTS])
    return with_cube_rates(cubes.where(F.col("sends") > 0))


def alert_backtest(
    sends: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    first: dt.date = dt.date(2025, 8, 4),
    last: dt.date = dt.date(2025, 12, 29),
    weeks: int = 12,
    min_sends: int = 5_000,
    min_weeks: int = 6,
    sigmas: float = 2,
) -> DataFrame:
    """Decay and spike alerts as they would have fired at each weekly cut-off.

    For every Monday T, the cube as of sync time T and the alerts with as_of T; kept are the
    alerts for the last complete week before T (T - 7 days).
    """
    cubes = cubes_at_cutoffs(sends, leads, accounts, first, last)
    alerts = _alerts_per_cutoff(cubes, weeks, min_sends, min_weeks, sigmas)
    return alerts.where(
        F.col("status").isin("decay", "spike") & (F.col("send_week") == F.date_sub(F.col("as_of"), 7))
    ).select("as_of", *CELL, "send_week", "sends", "hrr_pct", "status")


def _alerts_per_cutoff(cubes: DataFrame, weeks, min_sends, min_weeks, sigmas) -> DataFrame:
    """``decay_alerts`` evaluated for every cut-off at once (partitioned by ``as_of``)."""
    weekly = sum_counts(cubes, ["as_of", *CELL, "send_week"], ["sends", "human_replies"]).where(
        F.col("sends") >= min_sends
    )
    units = F.round(
        (F.col("human_replies").cast("bigint") * F.lit(100)).cast("decimal(18,0)")
        / F.col("sends").cast("decimal(18,0)")
        * F.lit(10_000),
        0,
    ).cast("bigint")
    weekly = weekly.withColumn("hrr_units", units).withColumn("_wk", week_index())
    w = Window.partitionBy("as_of", *CELL).orderBy("_wk").rangeBetween(-weeks, -1)
    base = weekly.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("hrr_units").over(w).alias("_s"),
        F.sum(F.col("hrr_units") * F.col("hrr_units")).over(w).alias("_ss"),
    )
    mean = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n").cast("double") / F.lit(10_000.0))
    sd = _sd_from_sums()
    hrr = F.col("hrr_units").cast("double") / F.lit(10_000.0)
    k = F.lit(float(sigmas))
    status = (
        F.when(F.col("_n") < min_weeks, F.lit("grace"))
        .when(hrr < mean - k * sd, F.lit("decay"))
        .when(hrr > mean + k * sd, F.lit("spike"))
        .otherwise(F.lit("normal"))
    )
    return base.select("as_of", *CELL, "send_week", "sends", hrr.alias("hrr_pct"), status.alias("status"))


def alert_backtest_by_rebuild(sends, leads, accounts, first, last, **kw) -> DataFrame:
    """The same backtest by rebuilding the cube at every cut-off; a slower cross-check."""
    parts = []
    for t in weekly_cutoffs(first, last):
        cube = build_cube(sends, leads, accounts, sync_time=dt.datetime.combine(t, dt.time()))
        alerts = decay_alerts(cube, as_of=t, **kw)
        parts.append(
            alerts.where(F.col("status").isin("decay", "spike") & (F.col("send_week") == F.lit(t - dt.timedelta(days=7))))
            .select(F.lit(t).alias("as_of"), *CELL, "send_week", "sends", "hrr_pct", "status")
        )
    return reduce(DataFrame.unionByName, parts)



# ---------------------------------------------------------------- reference SQL


def _history_sql() -> str:
    cols = ", ".join(SEND_STATE_COLUMNS)
    changed = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in SEND_STATE_COLUMNS)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in SEND_STATE_COLUMNS)
    return f"""
WITH d AS (SELECT DISTINCT * FROM email_send_events),
l AS (SELECT *, lag(synced_at) OVER w AS p_t, {lags} FROM d
      WINDOW w AS (PARTITION BY send_id ORDER BY synced_at)),
s AS (SELECT send_id, {cols}, synced_at AS valid_from FROM l WHERE p_t IS NULL OR {changed})
SELECT *, lead(valid_from) OVER (PARTITION BY send_id ORDER BY valid_from) AS valid_to FROM s
"""


SEND_STATE_HISTORY_SQL = _history_sql()


def _as_of_sql(ts: str = "2025-12-01 00:00:00") -> str:
    return cube_sql(where_sync=f"synced_at <= TIMESTAMP '{ts}'")


CUBE_AS_OF_SYNC_SQL = _as_of_sql()


def _restatement_sql() -> str:
    return f"""
WITH t AS (SELECT cohort_type, send_week, sum(sends) AS s, sum(human_replies) AS r
           FROM ({_as_of_sql()}) c GROUP BY cohort_type, send_week),
n AS (SELECT cohort_type, send_week, sum(sends) AS s, sum(human_replies) AS r
      FROM ({cube_sql()}) c GROUP BY cohort_type, send_week),
u AS (SELECT cohort_type, send_week, s AS sends_then, r AS replies_then, 0 AS sends_now, 0 AS replies_now FROM t
      UNION ALL SELECT cohort_type, send_week, 0, 0, s, r FROM n),
g AS (SELECT cohort_type, send_week, CAST(sum(sends_then) AS BIGINT) AS sends_then,
             CAST(sum(sends_now) AS BIGINT) AS sends_now, CAST(sum(replies_then) AS BIGINT) AS replies_then,
             CAST(sum(replies_now) AS BIGINT) AS replies_now FROM u GROUP BY cohort_type, send_week)
SELECT *, {pct_sql('replies_then', 'sends_then', 4)} AS hrr_then_pct,
       {pct_sql('replies_now', 'sends_now', 4)} AS hrr_now_pct FROM g
"""


LATE_DATA_RESTATEMENT_SQL = _restatement_sql()


def alert_backtest_sql(min_sends: int = 5000, first: dt.date = dt.date(2025, 8, 4), last: dt.date = dt.date(2025, 12, 29)) -> str:
    parts = []
    for t in weekly_cutoffs(first, last):
        body = decay_alerts_sql(
            as_of=f"DATE '{t}'", where_sync=f"synced_at <= TIMESTAMP '{t} 00:00:00'", min_sends=min_sends
        )
        parts.append(
            f"SELECT DATE '{t}' AS as_of, cohort_type, sender_esp, recipient_class, lead_source, send_week, sends,"
            f" hrr_pct, status FROM ({body}) a WHERE status IN ('decay', 'spike')"
            f" AND send_week = DATE '{t - dt.timedelta(days=7)}'"
        )
    return " UNION ALL ".join(parts)


ALERT_BACKTEST_SQL = alert_backtest_sql()
