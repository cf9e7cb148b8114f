"""Query patterns for time intervals: peak overlap and aggregation over arbitrary ranges."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    struct,
)

from viewtally.functions.times import DAY, EPOCH, floor_to, timestamp_lit
from viewtally.plans.ordered import OrderedScan

# Widths of the pre-aggregated time buckets in :func:`join_ranges`. Each must divide the next.
BUCKET_WIDTHS = (DAY, 32 * DAY)


def compute_peak_overlap(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    copies: Column | int = 1,
) -> DataFrame:
    """Compute the maximum number of concurrent ``[start, end)`` intervals per key.

    Each row represents ``copies`` intervals. Returns the keys, ``intervals``, ``peak`` and
    ``peak_at``, the time the peak is first reached. Uses a sweep line: start and end deltas are
    summed per timestamp before the shuffle, then accumulated in a running total.
    """
    delta = col("step")
    boundaries = array(
        struct(start.alias("at"), lit(copies).alias("step")),
        struct(end.alias("at"), (-lit(copies)).alias("step")),
    )
    net_deltas = (
        intervals.select(*keys, inline(boundaries))
        .groupBy(*keys, "at")
        .agg(
            F.sum(delta).alias("depth"), F.sum(greatest(delta, lit(0))).alias("starts")
        )
    )
    return (
        OrderedScan(intervals.withColumn("at", start), keys, "at")
        .running(net_deltas, totals=["depth"])
        .filter(col("starts") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("starts").alias("intervals"),
            F.max("depth").alias("peak"),
            min_by("at", struct(-col("depth"), "at")).alias("peak_at"),
        )
    )


def join_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    agg_exprs: Sequence[Column],
    widths: Sequence[timedelta] = BUCKET_WIDTHS,
) -> DataFrame:
    """Left-join each range to a few partial aggregates that cover its points exactly once.

    ``ranges`` has ``key`` and the inclusive bounds ``start_time`` and ``end_time``. ``points`` has
    ``key``, ``time_col`` and measures; ``agg_exprs`` aggregate each measure under its own name.

    A naive range join pairs every request for a popular video with its entire history. Instead,
    points are rolled up into nested buckets, as in a segment tree. Each range uses the largest
    buckets strictly inside it, so individual points are matched only near its boundaries.
    """
    start = col("start_time")
    end = col("end_time")

    def parent_bucket(timestamp: Column, level: int) -> Column:
        return (
            floor_to(timestamp, widths[level])
            if level < len(widths)
            else timestamp_lit(EPOCH)
        )

    rollups, probes = [], []
    buckets = points.withColumnRenamed(time_col, "cell")
    for level, width in enumerate([None, *widths]):
        bucket = col("cell")
        first_bucket = start
        last_bucket = end
        if width:
            bucket = floor_to(bucket, width)
            first_bucket = floor_to(start, width) + width
            last_bucket = floor_to(end, width) - width
        buckets = buckets.groupBy(key, bucket.alias("cell")).agg(*agg_exprs)
        rollups.append(
            buckets.withColumns(
                {"level": lit(level), "parent": parent_bucket(col("cell"), level)}
            )
        )
        # Buckets under any other parent are covered by that parent, one level up.
        parents = array_distinct(
            array(parent_bucket(start, level), parent_bucket(end, level))
        )
        probes.append(
            struct(
                lit(level).alias("level"),
                parents.alias("parents"),
                first_bucket.alias("first_cell"),
                last_bucket.alias("last_cell"),
            )
        )

    range_probes = (
        ranges.select("*", inline(array(*probes)))
        .filter((col("level") == 0) | (col("first_cell") <= col("last_cell")))
        .select("*", explode("parents").alias("parent"))
        .alias("asked")
    )
    partial_aggregates = reduce(DataFrame.unionByName, rollups).alias("stored")
    join_conditions = [
        col(f"asked.{name}") == col(f"stored.{name}")
        for name in (key, "level", "parent")
    ]
    join_conditions.append(col("cell").between(col("first_cell"), col("last_cell")))
    measures = [name for name in points.columns if name not in (key, time_col)]
    return range_probes.join(partial_aggregates, join_conditions, "left").select(
        *[f"asked.{name}" for name in ranges.columns], *measures
    )
