"""Replay the metrics store's change log.

A video's changes are applied in order of ``op_ts``, then ``seq``:

* a ``set`` overwrites the metrics it supplies and resets the expiry to its timestamp plus its TTL;
* an ``incr`` increments the counters it supplies, starting from 0, and leaves the expiry unchanged;
* a row is deleted at its expiry time, and the next change starts from an empty row with no expiry.

These rules do not require sequential processing per video. A set's expiry takes effect if and only
if no other set occurs before it, which a single lookahead determines. With those expiries added to
the log as separate entries, every metric is a running sum that resets at each set and each expiry,
and can be distributed across tasks regardless of how many changes one video has.
"""

import operator
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from viewtally.defaults import METRICS_TTL, TRENDING_LIMIT
from viewtally.functions.times import (
    SECOND,
    ceil_to,
    hour_start,
    timestamp_lit,
    timestamp_sequence,
)
from viewtally.operators.store import TRENDING_COLUMNS, trending_order
from viewtally.plans.graphs import find_reachable_nodes
from viewtally.plans.joins import join_summary
from viewtally.plans.ordered import OrderedScan
from viewtally.plans.ranking import top_per_group
from viewtally.plans.reuse import materialize
from viewtally.schemas import COUNTERS, METRICS, RATIOS

SET = "set"
INCR = "incr"
EXPIRE = "expire"
READ = "read"

# Tiebreak order for equal timestamps: expiries, then changes, then reads.
_EXPIRING, _CHANGING, _READING = range(3)


def to_set_changes(
    metrics: DataFrame, op_ts: Column, ttl: timedelta, seq: int
) -> DataFrame:
    """Convert rows of ``video_id`` and the seven metrics to ``set`` changes."""
    return metrics.select(
        lit(seq).cast("bigint").alias("seq"),
        "video_id",
        op_ts.alias("op_ts"),
        lit(SET).alias("op"),
        lit(ttl // SECOND).alias("ttl_seconds"),
        *METRICS,
    )


def summarize_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each video's changes, excluding no-ops, and report whether the first updates a live row."""
    entries = _change_entries(changes, METRICS_TTL)
    counts = entries.groupBy("video_id").agg(
        F.min("at").alias("at"), count("*").alias("changes")
    )
    has_live_row = col("stored") & coalesce(col("expires_at") > col("at"), lit(True))
    return counts.join(
        snapshot.withColumn("stored", lit(True)), "video_id", "left"
    ).select(
        "video_id",
        when(has_live_row, "updated").otherwise("inserted").alias("action"),
        "changes",
    )


def merge_updates(
    snapshot: DataFrame, changes: DataFrame, default_ttl: timedelta = METRICS_TTL
) -> DataFrame:
    """Upsert ``set`` changes into the snapshot, using last-write-wins per metric and ignoring expiry.

    Adds ``action``: ``inserted``, ``updated`` or ``kept``. Updated rows get the expiry of their
    last set.
    """
    set_entries = _change_entries(changes, default_ttl).filter(_is_op(SET))
    from_snapshot = col("turn.seq").isNull()
    action = (
        when(bool_and(from_snapshot), "kept")
        .when(bool_or(from_snapshot), "updated")
        .otherwise("inserted")
    )
    latest_metrics = [
        max_by(m, when(col(m).isNotNull(), _sort_key())).alias(m) for m in METRICS
    ]
    return (
        set_entries.unionByName(_snapshot_entries(snapshot))
        .groupBy("video_id")
        .agg(
            action.alias("action"),
            *latest_metrics,
            max_by("expires_at", _sort_key()).alias("expires_at"),
        )
    )


def rebuild_counters(changes: DataFrame) -> DataFrame:
    """Rebuild each video's counters as the last value set plus later increments, ignoring expiry."""
    entries = _to_entries(changes.filter(_is_op(SET, INCR)), METRICS_TTL)
    start_positions = entries.groupBy("video_id").agg(
        *[_last_set_position(name) for name in COUNTERS]
    )
    sums = [
        coalesce(F.sum(_value_since_start(name)), lit(0)).alias(name)
        for name in COUNTERS
    ]
    return (
        join_summary(entries, start_positions, "video_id")
        .groupBy("video_id")
        .agg(*sums)
    )


def apply_changes_to_snapshot(
    snapshot: DataFrame, changes: DataFrame, default_ttl: timedelta = METRICS_TTL
) -> DataFrame:
    """Apply the changes to the snapshot and return each video's row as of its last change.

    A row that expires after its last change is returned with that expiry, which readers must
    check. Applying a log incrementally, in time order, is thus equivalent to applying it at once.
    """
    entries = _build_entries(snapshot, changes, default_ttl)
    expiries = _expiry_entries(entries, _build_video_scan(entries.filter(_is_op(SET))))

    def last_position(condition: Column) -> Column:
        return F.max(when(condition, _sort_key()))

    # Only the expiry of a video's final set can fall after its last change.
    last_reset = when(
        last_position(_is_op(EXPIRE)) < last_position(~_is_op(EXPIRE)),
        last_position(_is_op(EXPIRE)),
    ).otherwise(last_position(_is_op(EXPIRE) & col("next_set").isNotNull()))
    columns = [*METRICS, "expires_at"]
    start_positions = (
        entries.unionByName(expiries, allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            last_reset.alias("reborn"), *[_last_set_position(name) for name in columns]
        )
        .withColumns(
            {f"{name}_start": greatest(f"{name}_start", "reborn") for name in columns}
        )
    )
    return (
        join_summary(entries, start_positions, "video_id")
        .groupBy("video_id")
        .agg(
            *[F.sum(_value_since_start(name)).alias(name) for name in METRICS],
            F.max(_value_since_start("expires_at")).alias("expires_at"),
        )
    )


def compute_row_lifetimes(
    changes: DataFrame, default_ttl: timedelta = METRICS_TTL
) -> DataFrame:
    """Return each lifetime (creation to expiry) of a video's stored row, starting from an empty store."""
    entries = _change_entries(changes, default_ttl)
    scan = _build_video_scan(entries)
    timeline = _build_timeline(entries, scan)
    with_expiry_count = scan.running(
        timeline.withColumn("ended", _is_op(EXPIRE).cast("int")), totals=["ended"]
    )
    return (
        with_expiry_count.filter(~_is_op(EXPIRE))
        .groupBy("video_id", (col("ended") + 1).cast("int").alias("life"))
        .agg(
            F.min("at").alias("born_at"),
            F.max("at").alias("last_change_at"),
            count("*").alias("changes"),
            max_by("expires_at", when(_is_op(SET), _sort_key())).alias("expires_at"),
        )
    )


def lookup_request_metrics(
    requests: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    default_ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Look up the stored metrics as of each request's ``request_ts``; metrics are null on a miss."""
    found = coalesce("exists", lit(False))
    return _lookup_states(requests, snapshot, changes, default_ttl).select(
        "request_id",
        "video_id",
        found.alias("found"),
        *[when(found, col(name)).alias(name) for name in METRICS],
    )


def find_cache_fill_requests(
    requests: DataFrame, snapshot: DataFrame, changes: DataFrame, ttl: timedelta
) -> DataFrame:
    """Return the requests that miss the cache, assuming each miss caches a row for ``ttl``.

    The first operation after an expiry recreates the row. If it is a request, and no set follows
    within the TTL, the process repeats when the row it cached expires. Cache fills therefore form
    chains, which start at the change log's own expiries and at the minimum timestamp.
    """
    entries = _build_entries(snapshot, changes, ttl)
    request_id = col("request_id")
    request_ts = col("request_ts")
    expiry_key = _tiebreak_key(_EXPIRING)

    def make_entries(
        df: DataFrame, timestamp: Column, tiebreak_key: Column, op: str
    ) -> DataFrame:
        return df.withColumns(
            {"at": timestamp, "turn": tiebreak_key, "op": lit(op)}
        ).drop("request_ts")

    request_entries = (
        make_entries(requests, request_ts, _tiebreak_key(_READING, request_id), READ)
        .union(make_entries(requests, request_ts + ttl, expiry_key, EXPIRE))
        .unionByName(
            make_entries(
                requests.select("video_id").distinct(),
                timestamp_lit(datetime.min),
                expiry_key,
                EXPIRE,
            ),
            True,
        )
    )
    scan = _build_video_scan(
        entries.unionByName(request_entries, allowMissingColumns=True)
    )
    timeline = (
        _build_timeline(entries, scan)
        .unionByName(request_entries, allowMissingColumns=True)
        .select(request_entries.columns)
    )
    scan_columns = {
        "sets": _is_op(SET).cast("int"),
        "starter": when(~_is_op(EXPIRE), struct(request_id)),
    }
    with_set_count = materialize(
        scan.running(timeline.withColumns(scan_columns), totals=["sets"])
    )
    candidate_edges = materialize(
        scan.following(with_set_count, "starter")
        .filter(_is_op(EXPIRE) & col("starter.request_id").isNotNull())
        .select(
            request_id.alias("node"),
            "sets",
            col("starter.request_id").alias("successor"),
        )
    )
    valid_edges = candidate_edges.join(
        with_set_count.filter(_is_op(READ)).select(request_id.alias("node"), "sets"),
        ["node", "sets"],
    )
    root_nodes = candidate_edges.filter("node IS NULL").select(
        col("successor").alias("node")
    )
    return requests.join(
        find_reachable_nodes(root_nodes, valid_edges).toDF("request_id"),
        "request_id",
        "left_semi",
    )


def compute_hit_rate(
    requests: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    default_ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Compute the hourly cache hit rate, splitting misses into expired and never stored."""
    exists = col("exists")
    return (
        _lookup_states(requests, snapshot, changes, default_ttl)
        .groupBy(hour_start("at"))
        .agg(
            count("*").alias("requests"),
            count_if(exists).alias("hits"),
            count_if(~exists).alias("expired"),
            count_if(exists.isNull()).alias("never_stored"),
        )
        .withColumn("hit_rate", col("hits") / col("requests"))
    )


def trending_over_time(
    snapshot: DataFrame,
    changes: DataFrame,
    start: datetime,
    end: datetime,
    interval: timedelta,
    limit: int = TRENDING_LIMIT,
    default_ttl: timedelta = METRICS_TTL,
) -> DataFrame:
    """Return the trending list at every multiple of ``interval`` from ``start`` to ``end``."""
    entries = _build_entries(snapshot, changes, default_ttl)
    scan = _build_video_scan(entries)
    timeline = _build_timeline(entries, scan)
    row_state = struct("exists", "views", "likes", "engagement_rate")
    next_change = lead("first_check").over(
        Window.partitionBy("video_id").orderBy("first_check")
    )
    sampled_states = (
        _compute_states(timeline.filter(col("at") <= timestamp_lit(end)), scan)
        .groupBy(
            "video_id",
            ceil_to(greatest("at", timestamp_lit(start)), interval).alias(
                "first_check"
            ),
        )
        .agg(max_by(row_state, _sort_key()).alias("row"))
        .withColumn("last_check", coalesce(next_change - interval, timestamp_lit(end)))
        .filter("row.exists")
        .select(
            explode(
                timestamp_sequence(col("first_check"), col("last_check"), interval)
            ).alias("check_ts"),
            "video_id",
            "row.*",
        )
    )
    ranked = top_per_group(sampled_states, ["check_ts"], trending_order(), limit)
    return ranked.select("check_ts", *TRENDING_COLUMNS)


def _is_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def _tiebreak_key(phase: int, seq: Column | None = None, step: int = 0) -> Column:
    """Build the key that orders entries with the same timestamp."""
    seq = lit(None).cast("bigint") if seq is None else seq
    return struct(lit(phase).alias("phase"), seq.alias("seq"), lit(step).alias("step"))


def _sort_key() -> Column:
    return struct("at", "turn")


def _build_video_scan(sizing_df: DataFrame) -> OrderedScan:
    return OrderedScan(sizing_df, ["video_id"], "at", ["turn"])


def _to_entries(changes: DataFrame, default_ttl: timedelta) -> DataFrame:
    ttl_seconds = col("ttl_seconds")
    ttl = when(ttl_seconds != 0, lit(SECOND) * ttl_seconds).otherwise(default_ttl)
    return changes.select(
        "video_id",
        col("op_ts").alias("at"),
        _tiebreak_key(_CHANGING, col("seq")).alias("turn"),
        "op",
        *COUNTERS,
        *[when(_is_op(SET), col(name)).alias(name) for name in RATIOS],
        when(_is_op(SET), col("op_ts") + ttl).alias("expires_at"),
    )


def _change_entries(changes: DataFrame, default_ttl: timedelta) -> DataFrame:
    """Return entries for the changes that write at least one metric. All others are no-ops."""

    def any_not_null(names: Iterable[str]) -> Column:
        return reduce(operator.or_, (col(name).isNotNull() for name in names))

    writes_metric = (_is_op(SET, INCR) & any_not_null(COUNTERS)) | (
        _is_op(SET) & any_not_null(RATIOS)
    )
    return _to_entries(changes.filter(writes_metric), default_ttl)


def _snapshot_entries(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to ``set`` entries that sort before every change."""
    return snapshot.select(
        "video_id",
        timestamp_lit(datetime.min).alias("at"),
        _tiebreak_key(_CHANGING).alias("turn"),
        lit(SET).alias("op"),
        *METRICS,
        "expires_at",
    )


def _build_entries(
    snapshot: DataFrame, changes: DataFrame, default_ttl: timedelta
) -> DataFrame:
    return _change_entries(changes, default_ttl).unionByName(
        _snapshot_entries(snapshot)
    )


def _expiry_entries(entries: DataFrame, scan: OrderedScan) -> DataFrame:
    """Return an entry for every expiry that is not superseded by a later set."""
    expires_at = col("expires_at")
    next_set = col("next_set")
    set_entries = entries.filter(_is_op(SET)).select(
        "video_id", "at", "turn", "expires_at", col("at").alias("next_set")
    )
    # A set with a negative TTL is still applied, and expires immediately afterwards.
    tiebreak_key = when(expires_at > col("at"), _tiebreak_key(_EXPIRING)).otherwise(
        _tiebreak_key(_CHANGING, col("turn.seq"), step=1)
    )
    return (
        scan.following(set_entries, "next_set")
        .filter(coalesce(next_set, expires_at) >= expires_at)
        .select(
            "video_id",
            greatest(expires_at, "at").alias("at"),
            tiebreak_key.alias("turn"),
            lit(EXPIRE).alias("op"),
            "next_set",
        )
    )


def _build_timeline(entries: DataFrame, scan: OrderedScan) -> DataFrame:
    return entries.unionByName(
        _expiry_entries(entries, scan).drop("next_set"), allowMissingColumns=True
    )


def _last_set_position(name: str) -> Column:
    """Build an aggregate for the sort position of the last set that supplies ``name``."""
    return F.max(when(_is_op(SET) & col(name).isNotNull(), _sort_key())).alias(
        f"{name}_start"
    )


def _value_since_start(name: str) -> Column:
    start = col(f"{name}_start")
    return when(start.isNull() | (_sort_key() >= start), col(name))


def _compute_states(timeline: DataFrame, scan: OrderedScan) -> DataFrame:
    """Compute the row state after each entry; ``exists`` is null if no row has been stored yet."""
    scan_input = timeline.withColumns(
        {name: when(_is_op(EXPIRE), 0.0).otherwise(col(name)) for name in RATIOS}
        | {"exists": when(~_is_op(READ), ~_is_op(EXPIRE))}
    )
    reset_conditions = {
        name: _is_op(EXPIRE) | (_is_op(SET) & col(name).isNotNull())
        for name in COUNTERS
    }
    states = scan.running(
        scan_input, ["exists", *RATIOS], list(COUNTERS), reset_conditions
    )
    return states.fillna(0, list(RATIOS))


def _lookup_states(
    requests: DataFrame, snapshot: DataFrame, changes: DataFrame, default_ttl: timedelta
) -> DataFrame:
    """Look up each request's row state by adding it to the timeline, which avoids an as-of join."""
    reads = requests.select(
        "request_id",
        "video_id",
        col("request_ts").alias("at"),
        _tiebreak_key(_READING).alias("turn"),
        lit(READ).alias("op"),
    )
    entries = _build_entries(snapshot, changes, default_ttl)
    scan = _build_video_scan(entries.unionByName(reads, allowMissingColumns=True))
    timeline = _build_timeline(entries, scan)
    return _compute_states(
        timeline.unionByName(reads, allowMissingColumns=True), scan
    ).filter(_is_op(READ))
