"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, when

from tests.rows import A, at
from viewtally.plans.joins import join_summary
from viewtally.queries import events, messages, metrics, reports, store


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_time_range_and_video_id_filters_are_pushed_down(spark, small_dir, plan):
    scan_plan = plan(metrics.recent_metrics(spark, small_dir, video_ids=[A]))
    assert re.search(
        r"PushedFilters: .*EqualTo\(video_id.*GreaterThanOrEqual\(event_timestamp",
        scan_plan,
    )
    assert "LessThanOrEqual(event_timestamp" in plan(
        events.scan_events_range(spark, small_dir)
    )


def test_time_range_prunes_date_partitions(warehouse, plan):
    scan_plan = plan(
        warehouse.events().read_between(at("23:00"), at("01:00", "2024-01-02"))
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01-01.*<= 2024-01-02", scan_plan)


def test_hourly_rollup_uses_one_column_pruned_scan_and_two_shuffles(
    spark, small_dir, plan
):
    rollup_plan = plan(metrics.hourly_metrics(spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", rollup_plan)
    assert "metadata" not in read_schema and "device_type" not in read_schema
    assert rollup_plan.count("hashpartitioning") == 2


def test_payload_is_parsed_once_despite_downstream_filters(spark, small_dir, plan):
    likes_df = messages.valid_events(spark, small_dir).filter("event_type = 'like'")
    (parse_line,) = [
        line for line in plan(likes_df).splitlines() if "parseJson" in line
    ]
    primary_expr, long_payload_fallback_expr = re.split(
        r"CASE WHEN \(octet_length\(text#\d+\) > 1000\)", parse_line
    )
    assert (
        primary_expr.count("parseJson")
        == long_payload_fallback_expr.count("parseJson")
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan):
    assert "TakeOrderedAndProject" in plan(store.trending_videos(spark, small_dir))
    assert "row_number(), 10, Partial" in plan(
        reports.hourly_trending(spark, small_dir)
    )


@pytest.mark.usefixtures("hot_keys")
def test_join_summary_uses_skew_join_for_hot_key(spark, plan):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50).alias("key")
    skewed_df = spark.range(0, 3000, numPartitions=4).select("id", join_key)
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 3000
    assert "skew=true" in plan(joined_df, "simple")
