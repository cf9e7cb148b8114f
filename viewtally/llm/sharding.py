"""Seeded uniform shuffling of a corpus into shards, using only DataFrame expressions.

The first pass assigns rows to small buckets by a seeded hash. The second applies a Fisher-Yates
shuffle within each bucket. Concatenating the buckets gives a uniform permutation of the corpus,
which is split into shards whose row counts differ by at most one. Each task handles a contiguous
range of buckets, so the text crosses the network once and each file holds a contiguous range of slots.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    first,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from viewtally.llm.corpus import has_duplicate_ids, get_max_partition_bytes

# Cap the number of tasks because the task offset table is broadcast.
_MAX_TASKS = 1_000_000


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_rows: int = 512,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    On average a bucket holds at most ``bucket_rows`` rows and ``bucket_bytes`` of text. The result
    is deterministic for the given rows and arguments, regardless of input partitioning or task
    retries. Duplicate texts, duplicate rows and rows with a null id are all kept and shuffled like
    any other row. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    n_rows, n_bytes = docs.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    n_buckets = max(
        math.ceil(n_rows / bucket_rows), math.ceil(n_bytes / bucket_bytes), 1
    )
    n_tasks = min(
        max(math.ceil(n_bytes / get_max_partition_bytes(docs.sparkSession)), n_shards),
        n_buckets,
        _MAX_TASKS,
    )

    bucketed = (
        _with_shuffle_hash(docs, seed, bucket_rows)
        .withColumn("bucket", pmod("draw", lit(n_buckets)))
        .withColumn("task", expr(f"int(bucket * {n_tasks} DIV {n_buckets})"))
    )
    n_preceding_rows = F.sum("count").over(Window.orderBy("task")) - col("count")
    task_offsets = (
        bucketed.groupBy("task")
        .count()
        .select("task", n_preceding_rows.alias("task_offset"))
    )

    bucket_window = Window.partitionBy("task", "bucket").orderBy("draw")
    task_row_number = row_number().over(
        Window.partitionBy("task").orderBy("bucket", "draw")
    )
    bucket_size = count("*").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Compute the permutation once, on the bucket's first row; every row then looks up its position in it.
    permutation = when(
        col("index") == 1, fisher_yates(col("size"), xxhash64(lit(seed), "bucket"))
    )
    bucket_positions = first("places").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(broadcast(task_offsets), "task")
        .repartitionById(n_tasks, "task")
        .withColumns(
            {
                "index": row_number().over(bucket_window),
                "size": bucket_size.cast("int"),
                "in_task": task_row_number,
            }
        )
        .withColumn("places", permutation)
        .withColumn("place", element_at(bucket_positions, col("index")))
        .withColumn("position", expr("task_offset + in_task - index + place"))
        .withColumn("shard", expr(f"position * {n_shards} DIV {max(n_rows, 1)}"))
        .withColumn(
            "slot",
            expr(f"position - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards}"),
        )
        .select("record.*", col("shard").cast("int"), "slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to the new directory ``path`` and read it back.

    Each shard is a partition directory ``shard=<n>``. Reading its files in part-number order yields
    the rows in slot order.
    """
    shards = shuffle_into_shards(docs, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shards.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(shards.schema).parquet(path)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a uniform permutation of 0 to ``size - 1`` using the inside-out Fisher-Yates shuffle.

    Each value is placed at a random index in the array built so far, and the displaced value moves to the end.
    """

    def insert(acc: Column, value: Column) -> Column:
        index = pmod(xxhash64(seed, value), value + 1).cast("int")
        before = F.slice(acc, 1, index)
        after = F.slice(acc, index + 2, value)
        return concat(before, array(value), after, F.slice(acc, index + 1, 1))

    return aggregate(sequence(lit(0), size - 1), array().cast("array<int>"), insert)


def _with_shuffle_hash(docs: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Wrap each row in a ``record`` struct and add a seeded per-row hash, ``draw``.

    If ids are not unique, the row content is hashed instead. Exact duplicates are counted and then
    numbered in chunks to avoid skew, even when one row makes up a third of the table.
    """
    if not has_duplicate_ids(docs):
        return docs.select(
            struct("*").alias("record"), xxhash64(lit(seed), "doc_id").alias("draw")
        )
    return (
        docs.select(struct("*").alias("record"))
        .groupBy("record")
        .count()
        .withColumn("run", expr(f"explode(sequence(0, count - 1, {chunk_size}))"))
        .withColumn("content", md5(to_json("record")))
        .repartition("content", "run")
        .withColumn(
            "copy",
            expr(f"explode(sequence(run, least(run + {chunk_size}, count) - 1))"),
        )
        .select("record", xxhash64(lit(seed), "content", "copy").alias("draw"))
    )
