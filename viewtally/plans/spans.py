"""Time ranges affected by new rows, expressed as a predicate that Spark can push down to a scan."""

import operator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from viewtally.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_to,
    from_micros,
    to_micros,
)

# Above this limit, the closest spans are merged, which makes the filter less selective.
_MAX_SPANS = 16


@dataclass(frozen=True)
class TimeSpans:
    """Sorted, disjoint, closed ranges of epoch microseconds."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def around(
        cls, df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
    ) -> "TimeSpans":
        """Build spans covering all times within ``margin`` of a row. Collects one range per hour."""
        micros = unix_micros(time_col)
        margin_micros = margin // MICROSECOND
        hourly_ranges_df = df.groupBy(floor_to(time_col, HOUR)).agg(
            greatest(F.min(micros) - margin_micros, lit(to_micros(datetime.min))).alias(
                "low"
            ),
            least(F.max(micros) + margin_micros, lit(to_micros(datetime.max))).alias(
                "high"
            ),
        )
        ranges: list[tuple[int, int]] = []
        for low, high in sorted(hourly_ranges_df.select("low", "high").collect()):
            if ranges and low <= ranges[-1][1]:
                low = ranges.pop()[0]
            ranges.append((low, high))
        return cls(tuple(ranges))

    def days(self) -> set[date]:
        """Return the UTC dates that overlap the spans."""
        days = set()
        for low, high in self.ranges:
            first_day, last_day = from_micros(low).date(), from_micros(high).date()
            days.update(
                first_day + offset * DAY
                for offset in range((last_day - first_day).days + 1)
            )
        return days

    def may_overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate matching every row whose interval overlaps a span. Allows false positives."""
        conditions = [
            (col(end_col) >= timestamp_micros(lit(low)))
            & (col(start_col) <= timestamp_micros(lit(high)))
            for low, high in self._coarsened()
        ]
        return reduce(operator.or_, conditions, lit(False))

    def _coarsened(self) -> list[tuple[int, int]]:
        ranges = self.ranges
        if not ranges:
            return []
        indices_by_gap = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        split_indices = sorted(indices_by_gap[: _MAX_SPANS - 1])
        bounds = zip([0, *split_indices], [*split_indices, len(ranges)])
        return [(ranges[start][0], ranges[stop - 1][1]) for start, stop in bounds]
