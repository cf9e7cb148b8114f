"""Task sizing for workloads where input bytes are a poor estimate of cost."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Rows take over ten times as much memory in a sort or a hash table as they take in Parquet.
SMALL_SPLIT_BYTES = 16 << 20


def task_count(spark: SparkSession, total_work: int, work_per_task: int) -> int:
    """Return a task count that caps each task at about ``work_per_task`` and uses every core."""
    return max(total_work // work_per_task + 1, spark.sparkContext.defaultParallelism)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size, for tasks that hold their entire input in memory.

    The setting is session-wide, so it can affect task sizes in other threads, but never results.
    """
    original_size = spark.conf.get(SPLIT_SETTING)
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_size.lower()).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") <= SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(SPLIT_SETTING, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SETTING, original_size)
