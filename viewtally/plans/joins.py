"""Helpers for joining rows to per-key aggregates without sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, greatest

# A key table with up to this many rows fits comfortably in each executor's memory.
_MAX_BROADCAST_KEYS = 500_000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` just aggregated by ``keys``, preserving skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys and is not reshuffled, which leaves all rows of
    a hot key in one task. Recomputing the keys forces a shuffle of ``summary`` and restores the split.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(
        summary.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized ``keys`` table if it is small enough.

    The planner estimates such a table to be as large as its source, and so shuffles the other side.
    """
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys
