"""Day-partitioned Parquet catalog tables with idempotent writes."""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewtally.functions.times import as_utc, between
from viewtally.plans.sizing import small_splits
from viewtally.plans.spans import TimeSpans
from viewtally.schemas import DATE, STRING
from viewtally.session import configure_session
from viewtally.sources.folders import CommitFolder, Folder

LOAD_ID_COLUMN = "load_id"

# Use a table option rather than a session config, which other threads could change.
_DYNAMIC_OVERWRITE = "'partitionOverwriteMode' = 'dynamic'"
_STATIC_OVERWRITE = "'partitionOverwriteMode' = 'static'"
_APPLIED_MARKER = "_APPLIED"
# Allows this many write tasks per (day, load) partition, even if its compressed size is small.
_NUM_BUCKETS = 16


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order."""

    schema: StructType
    # The timestamp or date column whose UTC day determines the partition, and the partition column name.
    time: str
    day: str
    # Sort order within each file, which lets readers skip row groups.
    sort_by: tuple[str, ...]
    # Non-nullable columns in addition to ``time``.
    required: tuple[str, ...] = ()


class Partition(NamedTuple):
    """A table partition, identified by day and load ID."""

    day: date
    load_id: str

    @classmethod
    def parse(cls, spec: str) -> "Partition":
        """Parse a ``day/load_id`` partition spec. Each value may have a ``column=`` prefix."""
        day, load_id = (part.rpartition("=")[2] for part in spec.split("/"))
        return cls(date.fromisoformat(day), load_id)


class DayPartitionedTable:
    """A table partitioned by day and then by load ID.

    Retrying a load overwrites it, which makes appends idempotent. Rewrites of existing rows are
    fully staged before any partition is modified, and an interrupted rewrite is completed by the
    next one. Loads may run concurrently; rewrites require a single writer.

    The constructor creates the table if it does not exist and preserves existing data.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, layout: TableLayout
    ):
        if not re.fullmatch(r"\w+(\.\w+)*", name):
            raise ValueError(f"not a table name: {name!r}")
        self.spark = configure_session(spark)
        self.name = name
        self.location = location
        self.layout = layout
        self._schema = (
            StructType(list(layout.schema))
            .add(layout.day, DATE)
            .add(LOAD_ID_COLUMN, STRING)
        )
        self._staging = CommitFolder(spark, f"{location}/_staged")
        self._merged = CommitFolder(spark, f"{location}/_merged")
        self._create_if_absent()

    def read(self) -> DataFrame:
        """Read all rows, with the day and ``load_id`` partition columns after the data columns."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given days. Other partitions are pruned before file listing."""
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days)) or "NULL"
        return self.read().filter(f"{self.layout.day} IN ({date_literals})")

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read an inclusive time range, scanning only the matching day partitions."""
        start_day = as_utc(start).date()
        end_day = as_utc(end).date()
        pruned_df = self.read().filter(
            f"{self.layout.day} BETWEEN DATE '{start_day}' AND DATE '{end_day}'"
        )
        return pruned_df.filter(between(self.layout.time, start, end))

    def read_spans(self, spans: TimeSpans) -> DataFrame:
        """Read all rows within ``spans``. The result may include a few rows outside them."""
        time_col = self.layout.time
        return self.read_days(spans.days()).filter(
            spans.may_overlap(time_col, time_col)
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows with the given load ID."""
        return self.read().filter(col(LOAD_ID_COLUMN) == load_id)

    def partitions(self, load_id: str | None = None) -> set[Partition]:
        """List the partitions in the catalog, optionally filtered by load ID. No data is read."""
        partition_clause = (
            f"PARTITION ({LOAD_ID_COLUMN} = '{load_id}')" if load_id else ""
        )
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_clause}"
        ).collect()
        return {Partition.parse(spec) for (spec,) in partition_rows}

    def days(self) -> set[date]:
        """Return the days that have at least one partition."""
        return {partition.day for partition in self.partitions()}

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append ``df`` without deduplication and return the load ID.

        Reusing the ``load_id`` of a previous attempt overwrites that attempt's rows.
        Raises without modifying the table on a schema mismatch or a null in a required column.
        """
        load_id = load_id or new_load_id()
        load_df = self._stamp(df, load_id)
        existing_days = {part.day for part in self.partitions(load_id)}
        stale_days = existing_days - self.days_of(df) if existing_days else set()
        self._overwrite(self._rebalanced(self._unmerged(load_df)))
        self._empty({Partition(day, load_id) for day in stale_days})
        return load_id

    def append_loads(self, df: DataFrame, load_id_col: Column) -> None:
        """Backfill multiple loads in one write. Each overwrites its own partitions for days it has rows in."""
        load_df = self._stamp(df, new_load_id()).withColumn(LOAD_ID_COLUMN, load_id_col)
        self._overwrite(self._rebalanced(self._unmerged(load_df), buckets=1))

    def merge_loads(self, days: Collection[date]) -> None:
        """Compact each of ``days`` into a single load. Replaying a compacted load is a no-op for those days."""
        if days:
            self._merged.commit(
                new_load_id(),
                self.read_days(days).select(self.layout.day, LOAD_ID_COLUMN).distinct(),
            )
            self.rewrite(
                days, lambda df: df.withColumn(LOAD_ID_COLUMN, lit(new_load_id()))
            )

    def replace(self, df: DataFrame, is_stale: Column, days: Collection[date]) -> None:
        """Replace the rows in ``days`` that match ``is_stale`` with ``df``.

        Only days containing stale rows are rewritten. If there are none, ``df`` is appended.
        """
        self.recover()
        affected_days = self.days() & set(days)
        if affected_days:
            affected_days = self.days_of(self.read_days(affected_days).filter(is_stale))
        if not affected_days:
            self.append(df)
            return
        load_df = self._stamp(df, new_load_id())
        self.rewrite(
            affected_days,
            lambda existing_df: existing_df.filter(~is_stale).unionByName(load_df),
        )

    def replace_between(self, df: DataFrame, start: datetime, end: datetime) -> None:
        """Replace the rows in an inclusive time range with ``df``."""
        days = {
            day
            for day in self.days()
            if as_utc(start).date() <= day <= as_utc(end).date()
        }
        self.replace(df, between(self.layout.time, start, end), days)

    def rewrite(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the rows in ``days`` by applying ``transform``, which must preserve all columns."""
        self.recover()
        if not days:
            return
        replaced_specs = " ".join(
            f"{day}/{load_id}" for day, load_id in self.partitions() if day in days
        )
        staging_id = new_load_id()
        self._staging.commit(
            staging_id,
            transform(self.read_days(days)).select(*self._schema.names),
            replaced_specs,
        )
        self._apply(staging_id)
        self._staging.discard_if_own(staging_id)

    def drop_days(self, days: Collection[date]) -> None:
        """Drop all partitions for ``days`` without reading them."""
        self.recover()
        self._empty(
            {partition for partition in self.partitions() if partition.day in days}
        )

    def recover(self) -> None:
        """Complete any rewrite that was interrupted during the partition swap."""
        applied_ids = self._staging.marked(_APPLIED_MARKER)
        for staging_id in self._staging.committed():
            if staging_id not in applied_ids:
                self._apply(staging_id)

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition days of the rows in ``df``."""
        return {
            day for (day,) in df.select(to_date(self.layout.time)).distinct().collect()
        }

    def _create_if_absent(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            validate_columns(self.read(), self._schema, self.name)
            (ddl,) = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()
            if _DYNAMIC_OVERWRITE.lower() not in ddl.lower():
                raise ValueError(f"{self.name} lacks the option {_DYNAMIC_OVERWRITE}")
            return
        self._define(self.name, _DYNAMIC_OVERWRITE)
        if Folder(self.spark, self.location).children():
            self.spark.catalog.recoverPartitions(self.name)

    def _define(self, name: str, options: str) -> None:
        folder = Folder(self.spark, self.location)
        folder.create()
        location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self._schema.toDDL()}) USING parquet OPTIONS ({options}) "
            f"PARTITIONED BY ({self.layout.day}, {LOAD_ID_COLUMN}) LOCATION '{location}'"
        )

    def _unmerged(self, load_df: DataFrame) -> DataFrame:
        """Filter out rows whose (day, load) partition has already been compacted."""
        manifest_paths = [
            f"{self._merged.path}/{name}" for name in self._merged.committed()
        ]
        if not manifest_paths:
            return load_df
        compacted_loads = self.spark.read.schema(self._schema[-2:]).parquet(
            *manifest_paths
        )
        return load_df.join(
            compacted_loads, compacted_loads.columns, "left_anti"
        ).select(*load_df.columns)

    def _stamp(self, df: DataFrame, load_id: str) -> DataFrame:
        """Validate ``df``, select its columns in table order and add the partition columns."""
        if not re.fullmatch(r"[\w-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id has only letters, digits, _ and -: {load_id!r}"
            )
        layout = self.layout
        validate_columns(df, layout.schema, self.name)
        null_checked_cols = {
            name: coalesce(name, raise_error(f"{self.name}.{name} must not be null"))
            for name in (layout.time, *layout.required)
        }
        return df.withColumns(null_checked_cols).select(
            *layout.schema.names,
            to_date(layout.time).alias(layout.day),
            lit(load_id).alias(LOAD_ID_COLUMN),
        )

    def _rebalanced(self, df: DataFrame, buckets: int = _NUM_BUCKETS) -> DataFrame:
        """Rebalance ``df`` to split large loads across tasks and coalesce small ones."""
        bucket = pmod(xxhash64(*self.layout.sort_by[:1], LOAD_ID_COLUMN), lit(buckets))
        return (
            df.withColumn("_bucket", bucket)
            .hint("rebalance", self.layout.day, LOAD_ID_COLUMN, "_bucket")
            .drop("_bucket")
        )

    def _overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        sorted_df = df.sortWithinPartitions(
            self.layout.day, LOAD_ID_COLUMN, *self.layout.sort_by
        )
        with small_splits(df.sparkSession):
            sorted_df.write.insertInto(self.name, overwrite=True)

    def _apply(self, staging_id: str) -> None:
        """Idempotently replace the partitions listed in the staging commit's note with the staged rows."""
        staged_df = self.spark.read.schema(self._schema).parquet(
            f"{self._staging.path}/{staging_id}"
        )
        replaced_partitions = set(
            map(Partition.parse, self._staging.note(staging_id).split())
        )
        staged_partitions = {
            Partition(*row)
            for row in staged_df.select(self.layout.day, LOAD_ID_COLUMN)
            .distinct()
            .collect()
        }
        self._empty(replaced_partitions - staged_partitions)
        # Rows that stay in their partitions were already rebalanced on the initial write.
        self._overwrite(
            staged_df
            if staged_partitions <= replaced_partitions
            else self._rebalanced(staged_df)
        )
        self._staging.mark(staging_id, _APPLIED_MARKER)

    def _empty(self, partitions: set[Partition]) -> None:
        """Truncate ``partitions`` with an empty overwrite and drop them from the catalog.

        Truncating an entire day takes one statement, regardless of its number of loads. This
        requires static overwrite mode, and therefore a second catalog entry for the table.
        """
        if not partitions:
            return
        spec_prefix = f"PARTITION ({self.layout.day} ="
        null_select = f"SELECT {', '.join('NULL' for _ in self.layout.schema)}"
        specs = {
            part: f"{spec_prefix} '{part.day}', {LOAD_ID_COLUMN} = '{part.load_id}')"
            for part in sorted(partitions)
        }
        load_counts = Counter(part.day for part in partitions)
        whole_days = {day for day in load_counts if load_counts[day] > 1} - {
            part.day for part in self.partitions() - partitions
        }
        if whole_days:
            self._define(f"{self.name}_by_day", _STATIC_OVERWRITE)
        for day in sorted(whole_days):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name}_by_day {spec_prefix} '{day}', {LOAD_ID_COLUMN}) {null_select}, NULL WHERE false"
            )
        for part, spec in specs.items():
            if part.day not in whole_days:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {spec} {null_select} WHERE false"
                )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs.values())}"
        )


# Jobs read their input from a stored table or from any DataFrame with the same columns.
RowSource = DayPartitionedTable | DataFrame


def filter_time_range(
    source: RowSource, time_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter ``source`` to an inclusive time range, with partition pruning if it is a table."""
    if isinstance(source, DayPartitionedTable):
        return source.read_between(start, end)
    return source.filter(between(time_col, start, end))


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"load-{uuid.uuid4().hex}"


def validate_columns(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ValueError unless ``df`` has exactly the columns and types of ``schema``, in any order."""
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if sorted(df.dtypes) != sorted(expected_dtypes.items()):
        raise ValueError(
            f"rows do not fit {table_name}: expected {expected_dtypes}, got {dict(df.dtypes)}"
        )
