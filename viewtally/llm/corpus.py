"""Corpus table readers and DataFrame helpers shared by several operators."""

import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from viewtally.plans.reuse import materialize, get_checkpoint_dir
from viewtally.session import configure_session

# Maximum number of keys to broadcast. Larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory shared by all executors."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input partition size in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_shingles(words: Column, size: int) -> Column:
    """Return all space-joined shingles of ``size`` consecutive words. Shorter inputs produce an empty array."""

    def build_shingle(word: Column, index: Column) -> Column:
        return concat_ws(
            " ", word, *[words[index + offset] for offset in range(1, size)]
        )

    return transform(
        F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0))), build_shingle
    )


def row_key() -> Column:
    """Return a key that distinguishes rows with null or duplicate ids. Only exact duplicates share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, for each ``doc_id`` whose non-null ``quality`` labels all agree."""
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    return mean_labels.filter("label IN (0, 1)")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows]).cast(
        f"array<struct<{schema_ddl}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(structs))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast join if it is small enough, else a sort-merge join."""
    keys = materialize(keys)
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys.hint("merge")


def exclude_keys(
    docs: DataFrame, join_key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` whose ``join_key`` is not in the single-column ``excluded_keys``."""
    key_alias = f"key_{uuid.uuid4().hex}"
    return docs.join(
        broadcast_if_small(excluded_keys.toDF(key_alias)),
        join_key == col(key_alias),
        "left_anti",
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id`` occurs more than once, treating nulls as equal."""
    return (
        docs.groupBy("doc_id").agg(count("*").alias("rows")).filter("rows > 1").count()
        > 0
    )
