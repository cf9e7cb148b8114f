"""Streaming jobs that track per-viewer activity and handle arbitrarily late events."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    struct,
    unix_micros,
)

from viewtally.analytics.audience import (
    first_arrivals,
    highest_milestone,
    compute_milestones,
)
from viewtally.analytics.reactions import (
    in_match_slots,
    match_likes_in_buckets,
    select_views_and_likes,
)
from viewtally.analytics.sessions import merge_partial_sessions, build_partial_sessions
from viewtally.defaults import SESSION_GAP, WINDOW_SIZE
from viewtally.functions.events import is_counted_view, is_identified
from viewtally.functions.times import from_micros, timestamp_lit
from viewtally.plans.joins import join_summary
from viewtally.plans.reuse import cached, materialize
from viewtally.plans.spans import TimeSpans
from viewtally.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, record
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.base import BatchJournal, StreamJob

VIEW_LIKE_MATCHES_SCHEMA = record(
    user_id=STRING, video_id=STRING, view_ts=TIMESTAMP, like_ts=TIMESTAMP
)
SESSIONS_SCHEMA = record(
    user_id=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, events=BIGINT
)
MILESTONES_SCHEMA = record(video_id=STRING, milestone=BIGINT, reached_at=TIMESTAMP)


class ViewLikeMatchJob(StreamJob):
    """Write each view to ``table`` with the first like that follows it in the ``within`` interval.

    A stream-stream outer join would buffer a view until the watermark passes and then drop late
    events. This job publishes a view immediately and updates it when an earlier matching like arrives.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        within: timedelta = WINDOW_SIZE,
        name: str = "view_likes",
    ):
        super().__init__(warehouse, name)
        self.within = within
        journal_schema = record(
            user_id=STRING,
            video_id=STRING,
            event_type=STRING,
            event_timestamp=TIMESTAMP,
        )
        self.journal = BatchJournal(
            warehouse, name, journal_schema, "event_timestamp", ["user_id"]
        )
        self.table = warehouse.keyed_table(
            name, VIEW_LIKE_MATCHES_SCHEMA, ["view_ts", "user_id", "video_id"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return select_views_and_likes(source)

    def process(self, batch: DataFrame, load_id: str) -> None:
        bucketed_events = self.journal.record_and_complete(
            batch.distinct(),
            load_id,
            group=["user_id", "video_id", "slot"],
            expand=partial(in_match_slots, within=self.within),
            reach=2 * self.within,
        )
        self.table.upsert(match_likes_in_buckets(bucketed_events, self.within), load_id)


class ViewerSessionsJob(StreamJob):
    """Sessionize events per user into ``table``, extending and merging sessions as events arrive.

    The output table also serves as the state: a batch is merged with its users' stored sessions
    that lie within ``gap`` of it, and superseded sessions are deleted in the same commit.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        gap: timedelta = SESSION_GAP,
        name: str = "viewer_sessions",
    ):
        super().__init__(warehouse, name)
        self.gap = gap
        self.table = warehouse.keyed_table(
            name, SESSIONS_SCHEMA, ["session_start", "user_id"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.filter(is_identified()).select("user_id", "event_timestamp")

    def process(self, batch: DataFrame, load_id: str) -> None:
        if self.table.has_commit(load_id):
            return
        new_sessions = build_partial_sessions(batch, self.gap)
        if self.table.is_unwritten():
            self.table.upsert(merge_partial_sessions(new_sessions, self.gap), load_id)
            return
        spans = TimeSpans.around(batch, "event_timestamp", self.gap)
        candidate_sessions = self.table.read(
            narrow=spans.may_overlap("session_start", "session_end")
        )
        stored = candidate_sessions.join(
            batch.select("user_id").distinct(), "user_id", "left_semi"
        )
        with cached(stored), cached(
            merge_partial_sessions(new_sessions.unionByName(stored), self.gap)
        ) as merged:
            superseded_sessions = stored.join(merged, self.table.keys, "left_anti")
            self.table.upsert(merged, load_id, deletes=superseded_sessions)


class ViewerMilestonesJob(StreamJob):
    """Record in ``table`` when each video reached a viewer milestone (10, 100, 1,000 and so on).

    Spark's state store keeps each viewer's first arrival, so use the RocksDB provider for large
    audiences. A viewer is journaled on their first view of a video, and again if a late event backdates
    that view. The journal is read only when a video passes a milestone or gains a viewer who predates
    its latest milestone, and then only as far back as the earliest arrival in the batch.
    """

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, name: str = "viewer_milestones"):
        super().__init__(warehouse, name)
        journal_schema = record(
            video_id=STRING, user_id=STRING, received_at=TIMESTAMP, is_new=BOOLEAN
        )
        self.journal = BatchJournal(
            warehouse, name, journal_schema, "received_at", ["video_id"]
        )
        self.sizes = warehouse.keyed_table(
            f"{name}_sizes", record(video_id=STRING, size=BIGINT), ["video_id"]
        )
        arrival_schema = record(video_id=STRING, user_id=STRING, received_at=TIMESTAMP)
        self._backdated = warehouse.keyed_table(
            f"{name}_backdated", arrival_schema, ["video_id", "user_id"]
        )
        self.table = warehouse.keyed_table(
            name, MILESTONES_SCHEMA, ["video_id", "milestone"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() identifies the micro-batch and is stable across replays.
        views = source.filter(is_counted_view()).withColumn(
            "batch", current_timestamp()
        )
        return views.groupBy("video_id", "user_id").agg(
            F.min("received_at").alias("received_at"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            (F.min(struct("received_at", "batch"))["batch"] == F.max("batch")).alias(
                "is_news"
            ),
        )

    def process(self, batch: DataFrame, load_id: str) -> None:
        batch_arrivals = self.journal.record(
            materialize(batch.filter("is_news").drop("is_news")), load_id
        )
        earliest = F.min("received_at").alias("earliest")
        viewer_deltas = batch_arrivals.groupBy("video_id").agg(
            count_if("is_new").alias("new"), earliest
        )
        if not self.sizes.has_commit(load_id):
            deltas_with_sizes = viewer_deltas.join(
                self.sizes.read(), "video_id", "left"
            )
            self.sizes.upsert(
                deltas_with_sizes.selectExpr(
                    "video_id", "coalesce(size, 0) + new AS size"
                ),
                load_id,
            )
        backdated = batch_arrivals.filter("NOT is_new").select(
            *self._backdated.schema.names
        )
        if not backdated.isEmpty():
            self._backdated.upsert(backdated, load_id)
        affected_videos = materialize(self._due_videos(viewer_deltas))
        since = affected_videos.select(unix_micros(F.min("earliest"))).first()[0]
        if since is not None:
            self.table.upsert(
                compute_milestones(
                    self._arrivals_since(from_micros(since), affected_videos)
                ),
                load_id,
            )

    def _arrivals_since(self, since: datetime, videos: DataFrame) -> DataFrame:
        """Return first arrivals for ``videos`` at or after ``since``, excluding viewers backdated to before it."""
        journaled = self.journal.table.read_between(since, datetime.max).select(
            *self._backdated.schema.names
        )
        arrivals = first_arrivals(journaled.union(self._backdated.read()))
        recent = arrivals.filter(col("received_at") >= timestamp_lit(since))
        # Rebalance, or downstream aggregations would run in the join's tasks, each holding entire audiences.
        return materialize(
            join_summary(recent, videos.select("video_id", "size"), "video_id").hint(
                "rebalance"
            )
        )

    def _due_videos(self, viewer_deltas: DataFrame) -> DataFrame:
        """Return the videos whose milestones may have changed."""
        latest_milestones = (
            self.table.read()
            .groupBy("video_id")
            .agg(
                F.max("milestone").alias("milestone"),
                F.max("reached_at").alias("reached_at"),
            )
        )
        has_new_milestone = highest_milestone(col("size")) > coalesce(
            "milestone", lit(0)
        )
        return (
            viewer_deltas.join(self.sizes.read(), "video_id")
            .join(latest_milestones, "video_id", "left")
            .filter(has_new_milestone | (col("earliest") < col("reached_at")))
        )
