"""Trend, audience, session and abuse reports built from stored events."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.analytics import (
    abuse,
    audience,
    flow,
    playback,
    reactions,
    sessions,
    similarity,
    sketches,
    trends,
)
from viewtally.sources.inputs import read_input, stream_input
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.viewers import (
    ViewerMilestonesJob,
    ViewerSessionsJob,
    ViewLikeMatchJob,
)


def hourly_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten videos by engagement, with their rank in the previous hour."""
    return trends.compute_hourly_trending(_read_events(spark, data_dir))


def trending_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched videos per country and day, with their reach."""
    return trends.trending_by_country(_read_events(spark, data_dir))


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a video's views spike relative to the preceding day."""
    return trends.view_spikes(_read_events(spark, data_dir))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics by day, country and device, including subtotals."""
    return trends.engagement_cube(_read_events(spark, data_dir))


def referrer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views by referring site and traffic source."""
    return trends.referrer_traffic(_read_events(spark, data_dir))


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent views per video."""
    return playback.peak_concurrent_views(_read_events(spark, data_dir))


def watch_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each video's views that reach each watch time threshold."""
    return playback.compute_watch_time_curve(_read_events(spark, data_dir))


def rolling_day_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct viewer counts per video and hour over a rolling 24-hour window."""
    return audience.count_rolling_viewers(_read_events(spark, data_dir))


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new viewers, returning viewers and cumulative reach per video and day."""
    return audience.compute_audience_growth(_read_events(spark, data_dir))


def viewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active day."""
    return audience.viewer_cohorts(_read_events(spark, data_dir))


def stream_viewer_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and record when each video reaches a viewer milestone (10, 100, 1,000, etc.)."""
    source = stream_input(spark, data_dir, "raw_events")
    return ViewerMilestonesJob(Warehouse.scratch(spark)).catch_up(source).table.read()


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and summarize the viewing activity per session."""
    return sessions.sessionize_events(_read_events(spark, data_dir))


def stream_viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream, merging sessions as late events arrive, and return the sessions."""
    source = stream_input(spark, data_dir, "raw_events")
    return ViewerSessionsJob(Warehouse.scratch(spark)).catch_up(source).table.read()


def next_video_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer transitions from each video to the next."""
    return sessions.compute_transitions(_read_events(spark, data_dir))


def video_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's PageRank in the viewer transition graph."""
    return flow.compute_pagerank(_read_events(spark, data_dir))


def follow_on_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total follow-on views generated by one view of each video."""
    return flow.compute_follow_on_views(_read_events(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's user funnel from view to like to share."""
    return reactions.engagement_funnel(_read_events(spark, data_dir))


def reaction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like, comment and share to the view that led to it, if any."""
    return reactions.attribute_reactions(_read_events(spark, data_dir))


def stream_view_like_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed views to likes within the next five minutes and return the matches."""
    source = stream_input(spark, data_dir, "raw_events")
    return ViewLikeMatchJob(Warehouse.scratch(spark)).catch_up(source).table.read()


def co_viewed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's top ten related videos by audience overlap."""
    return similarity.co_viewed_videos(_read_events(spark, data_dir))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video pairs with high audience overlap. May miss pairs that share only heavy users."""
    return similarity.find_similar_audiences(_read_events(spark, data_dir))


def like_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who like the same video at least ten times within five minutes."""
    return abuse.like_bursts(_read_events(spark, data_dir))


def like_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts that like the same videos at the same time."""
    return abuse.like_rings(_read_events(spark, data_dir))


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of watch time per video."""
    return sketches.estimate_watch_time_quantiles(_read_events(spark, data_dir))


def approx_heavy_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: videos that account for at least 0.5% of a day's events."""
    return sketches.find_heavy_hitters(_read_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience intersection and union sizes for the twenty most viewed videos."""
    return sketches.estimate_audience_overlap(_read_events(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per video and day, then estimate daily and weekly viewers from the sketches alone."""
    table = Warehouse.scratch(spark).audience_sketches()
    table.append(sketches.build_daily_sketches(_read_events(spark, data_dir)))
    return sketches.estimate_rolling_reach(table.read())


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")
