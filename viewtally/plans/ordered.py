"""Running aggregates per key in time order, with skew handling for hot keys.

``Window.partitionBy(key).orderBy(time)`` is the cheapest plan for ordinary keys, but it sends all
rows of a viral video or a crawler to one task. :class:`OrderedScan` uses the plain window for
ordinary keys. It splits hot keys into blocks of similar size, computes the state carried over from
the preceding blocks, and prepends that state to each block as a seed row. The same window,
partitioned by key and block, then gives exactly the same result as the unsplit one.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    from_json,
    get,
    last,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.viewtally.hotKeyRows"
HOT_KEY_ROWS = 20_000
# Only the largest keys are split. Any key beyond this limit holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Approximate upper bound on the number of blocks across all hot keys.
_MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class _RunningAggregates:
    """The aggregates computed by one scan. Each column is replaced by its running value."""

    latest: Sequence[str] = ()
    totals: Sequence[str] = ()
    # Maps each resettable total to the column that counts its resets at each row.
    restarts: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.latest, *self.totals, *self.restarts.values()]

    def over(
        self, df: DataFrame, window: WindowSpec, partition_cols: Sequence[str]
    ) -> DataFrame:
        """Compute the running aggregates over ``window``, which is partitioned by ``partition_cols``.

        Integer totals are reset by subtracting the sum before the reset, so they all share one
        sort. Subtraction would lose precision for fractional totals, so each of those is summed
        in a separate window that is also partitioned by its reset count.
        """
        dtypes = dict(df.dtypes)
        integer_cols = [
            name for name in self.restarts if dtypes[name] in ("int", "bigint")
        ]
        fractional_cols = [name for name in self.restarts if name not in integer_cols]
        sum_cols = [
            name
            for name in self.columns
            if name not in [*self.latest, *fractional_cols]
        ]

        def sum_before_reset(name: str) -> Column:
            previous_sum = F.sum(name).over(window) - coalesce(name, lit(0))
            return when(col(self.restarts[name]) > 0, previous_sum)

        def sum_since_reset(name: str) -> Column:
            offset = last(f"_dropped_{name}", ignorenulls=True).over(window)
            return col(name) - coalesce(offset, lit(0))

        def sum_between_resets(name: str) -> Column:
            return F.sum(name).over(
                window.partitionBy(*partition_cols, self.restarts[name])
            )

        return (
            df.withColumns(
                {
                    name: last(name, ignorenulls=True).over(window)
                    for name in self.latest
                }
                | {name: F.sum(name).over(window) for name in sum_cols}
                | {f"_dropped_{name}": sum_before_reset(name) for name in integer_cols}
            )
            .withColumns({name: sum_since_reset(name) for name in integer_cols})
            .drop(*[f"_dropped_{name}" for name in integer_cols])
            .withColumns({name: sum_between_resets(name) for name in fractional_cols})
        )


class OrderedScan:
    """Computes running aggregates per ``keys``, ordered by ``time`` and then ``tiebreak_cols``.

    Rows may tie in that order only if they do not contribute to the running values.

    Hot keys are detected once from ``stats_df``, reading only its key and ordering columns. It can
    be any cheap DataFrame with roughly the same rows as those scanned later: hot key detection
    affects performance, never the result. If it lacks the tiebreak columns, a key's rows with the
    same timestamp stay in the same block.
    """

    def __init__(
        self,
        stats_df: DataFrame,
        keys: Sequence[str],
        time: str,
        tiebreak_cols: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._order = [time, *tiebreak_cols]
        available_order_cols = list(
            takewhile(stats_df.columns.__contains__, self._order)
        )
        self._block = hot_key_blocks(stats_df, self._keys, available_order_cols)

    def running(
        self,
        df: DataFrame,
        latest: Sequence[str] = (),
        totals: Sequence[str] = (),
        reset_when: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Replace columns with their running value up to and including each row.

        ``latest`` columns are forward-filled and ``totals`` become cumulative sums starting at 0.
        A total named in ``reset_when`` resets at every row where its condition is true.
        """
        reset_when = reset_when or {}
        reset_cols = {name: f"_restarts_{name}" for name in reset_when}
        flagged_df = df.withColumns(
            {
                reset_cols[name]: when(cond, 1).otherwise(0)
                for name, cond in reset_when.items()
            }
        )
        scanned_df = self._scan(
            flagged_df, _RunningAggregates(latest, totals, reset_cols)
        ).drop(*reset_cols.values())
        return scanned_df.withColumns({name: coalesce(name, lit(0)) for name in totals})

    def previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace columns with their last non-null value strictly before each row."""
        return self._scan(df, _RunningAggregates(latest=columns), upto=-1)

    def following(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace columns with their first non-null value strictly after each row."""
        return self._scan(
            df, _RunningAggregates(latest=columns), upto=-1, backwards=True
        )

    def _scan(
        self,
        df: DataFrame,
        aggregates: _RunningAggregates,
        upto: int = 0,
        backwards: bool = False,
    ) -> DataFrame:
        direction = desc if backwards else asc
        order_cols = [direction(name) for name in self._order]
        if self._block is None:
            return aggregates.over(
                df, _window_frame(self._keys, order_cols, upto), self._keys
            )

        block_keys = [*self._keys, "_block"]
        df = df.withColumn("_block", self._block)
        seeds_df = self._openings(
            df.filter("_block IS NOT NULL"), aggregates, order_cols, direction("_block")
        )
        combined_df = df.unionByName(
            seeds_df.withColumn("_opening", lit(True)), allowMissingColumns=True
        )
        window = _window_frame(
            block_keys, [asc_nulls_last("_opening"), *order_cols], upto
        )
        scanned_df = aggregates.over(combined_df, window, block_keys)
        return scanned_df.filter(col("_opening").isNull()).drop("_block", "_opening")

    def _openings(
        self,
        hot_df: DataFrame,
        aggregates: _RunningAggregates,
        order_cols: list[Column],
        block_order: Column,
    ) -> DataFrame:
        """Return a seed row with the initial running values for each block after a key's first."""
        block_keys = [*self._keys, "_block"]
        block_ends_df = (
            aggregates.over(hot_df, _window_frame(block_keys, order_cols), block_keys)
            .withColumn(
                "_next",
                lead("_block").over(
                    Window.partitionBy(*block_keys).orderBy(*order_cols)
                ),
            )
            .filter(col("_next").isNull())
            .select(*block_keys, *aggregates.columns)
        )
        next_block = lead("_block").over(
            Window.partitionBy(*self._keys).orderBy(block_order)
        )
        return (
            aggregates.over(
                block_ends_df, _window_frame(self._keys, [block_order]), self._keys
            )
            .withColumn("_block", next_block)
            .filter(col("_block").isNotNull())
        )


def _window_frame(
    partition_cols: Sequence[str], order_cols: Sequence[Column], upto: int = 0
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, upto)


def hot_key_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Column | None:
    """Return a block ID column that is null except for hot keys, or None if no key is hot.

    Block boundaries are a uniform sample of the hot keys' rows, so blocks have similar row counts
    regardless of the timestamp distribution. The largest key, with n rows, gets about sqrt(n)
    blocks, which keeps both the blocks and the boundary list small.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    key_hash = f"xxhash64({', '.join(keys)})"
    counts_df = df.groupBy(expr(key_hash)).count()
    hot_key_counts = dict(
        counts_df.filter(col("count") > threshold)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None

    is_hot = expr(
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_key_counts)})"
    )
    sort_key = struct(
        expr(key_hash).alias("_key"),
        unix_micros(order_cols[0]).alias("_micros"),
        *order_cols[1:],
    )
    rows_per_block = max(
        math.isqrt(max(hot_key_counts.values())),
        sum(hot_key_counts.values()) // _MAX_BLOCKS,
    )
    is_boundary = pmod(xxhash64(sort_key), lit(rows_per_block)) == 0
    sample_df = df.filter(is_hot & is_boundary).agg(collect_set(sort_key).alias("cuts"))
    (boundaries_json,) = sample_df.select(to_json("cuts")).first()
    # The optimizer constant-folds this array. Each row finds its block by binary search.
    boundaries = sort_array(
        from_json(lit(boundaries_json), sample_df.schema["cuts"].dataType)
    )
    steps = lit(
        [
            1 << bit
            for bit in reversed(range(boundaries_json.count("{").bit_length() + 1))
        ]
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return when(is_hot, aggregate(steps, lit(0), advance_search))
