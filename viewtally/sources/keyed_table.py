"""Parquet tables with one row per key and atomic upserts.

Plain Parquet does not support MERGE, so ``KeyedTable`` emulates it. It is the only class that
needs to change on a cluster with a transactional table format.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from viewtally.schemas import BIGINT, BOOLEAN
from viewtally.session import configure_session
from viewtally.sources.day_table import validate_columns
from viewtally.sources.folders import CommitFolder


class _Part(NamedTuple):
    """A folder holding the net changes of the writes in the version range ``(base, version]``."""

    version: int
    base: int
    commit_id: str

    @classmethod
    def parse(cls, name: str) -> "_Part":
        version, base, commit_id = name.split(".", 2)
        return cls(int(version), int(base), commit_id)

    @property
    def name(self) -> str:
        return f"{self.version:012d}.{self.base}.{self.commit_id}"


class KeyedTable:
    """A merge-on-read table of versioned parts that resolves each key to its latest row.

    Each write creates a new part that becomes visible only on commit, so an interrupted write
    leaves the table unchanged, and the cost of an upsert scales with the rows it changes. At
    ``max_parts`` parts, an upsert also compacts the newest parts of similar size (size-tiered
    compaction), so a large table is rewritten only after it has roughly doubled. Keys must not be
    null, and concurrent writers are not supported.

    A writer deletes its own superseded parts one compaction later, which gives active readers time
    to finish. It never deletes parts from earlier runs; :meth:`superseded` lists them for cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        self.spark = configure_session(spark)
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self._max_parts = max_parts
        self._folder = CommitFolder(spark, location)
        self._stored = (
            StructType(list(schema)).add("_version", BIGINT).add("_deleted", BOOLEAN)
        )

    def read(self, narrow: Column | None = None) -> DataFrame:
        """Read the current snapshot of the table.

        ``narrow`` is a predicate pushed down before versions are merged, which lets Spark skip row
        groups. If it holds for one version of a key, it must hold for all later versions.
        """
        parts = self._live_parts()
        df = self._load(parts[:1], narrow)
        if parts[1:]:
            changes = self._load(parts[1:], narrow)
            upserts = self._newest(changes).filter("NOT _deleted")
            df = upserts.unionByName(df.join(changes, self.keys, "left_anti"))
        return df.select(*self.schema.names)

    def is_unwritten(self) -> bool:
        """Return whether the table has no commits."""
        return not self._parts()

    def last_commit(self) -> str | None:
        """Return the latest commit id, or ``None`` if there are no commits."""
        parts = self._parts()
        return parts[-1].commit_id if parts else None

    def has_commit(self, commit_id: str) -> bool:
        """Return whether a recent commit has this id. Streams use this to skip replayed batches."""
        return any(part.commit_id == commit_id for part in self._parts())

    def superseded(self) -> list[str]:
        """Return the paths of superseded parts, needed only by readers that predate the last compaction."""
        parts = self._parts()
        live_parts = self._live_parts()
        return [
            f"{self._folder.path}/{part.name}"
            for part in parts
            if part not in live_parts
        ]

    def replace(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version = self.next_version()
        self._commit(self._stamp(df, version), version, 0, commit_id)

    def upsert(
        self,
        df: DataFrame,
        commit_id: str | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete the stored rows in ``deletes``.

        Keys must be unique across both DataFrames.
        """
        version = self.next_version()
        df = self._stamp(df, version)
        if deletes is not None:
            df = df.unionByName(self._stamp(deletes, version, deleted=True))

        retained_parts, parts_to_compact = self._split_for_merge(self._live_parts())
        if parts_to_compact:
            df = self._newest(self._load(parts_to_compact).unionByName(df))
        if not retained_parts:
            df = df.filter("NOT _deleted")
        self._commit(
            df, version, retained_parts[-1].version if retained_parts else 0, commit_id
        )

    def _parts(self) -> list[_Part]:
        return [_Part.parse(name) for name in self._folder.committed()]

    def _live_parts(self) -> list[_Part]:
        """Return the parts in the current snapshot, oldest first."""
        live_parts: list[_Part] = []
        for part in reversed(self._parts()):
            if not live_parts or part.version == live_parts[0].base:
                live_parts.insert(0, part)
        return live_parts

    def _split_for_merge(self, parts: list[_Part]) -> tuple[list[_Part], list[_Part]]:
        """Split ``parts`` into older parts to retain and newer parts to compact in the next write."""
        if len(parts) < self._max_parts:
            return parts, []
        sizes = [self._folder.size(part.name) for part in parts]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        split_index = next(candidates, len(parts) - 1)
        return parts[:split_index], parts[split_index:]

    def _load(self, parts: list[_Part], narrow: Column | None = None) -> DataFrame:
        paths = [f"{self._folder.path}/{part.name}" for part in parts]
        df = self.spark.read.schema(self._stored).parquet(*paths)
        return df if narrow is None else df.filter(narrow)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def next_version(self) -> int:
        """Return a version number higher than that of any part, committed or not."""
        prefixes = (name.partition(".")[0] for name in self._folder.children())
        return (
            max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0) + 1
        )

    def _stamp(self, df: DataFrame, version: int, deleted: bool = False) -> DataFrame:
        validate_columns(df, self.schema, self.location)
        metadata_columns = {
            "_version": lit(version).cast("bigint"),
            "_deleted": lit(deleted),
        }
        return df.select(*self.schema.names).withColumns(metadata_columns)

    def _commit(
        self, df: DataFrame, version: int, base: int, commit_id: str | None
    ) -> None:
        live_parts = self._live_parts()
        superseded_parts = [part for part in self._parts() if part not in live_parts]
        part = _Part(version, base, commit_id or uuid.uuid4().hex)
        self._folder.commit(part.name, df.sortWithinPartitions(*self.keys))
        if live_parts and base < live_parts[-1].version:
            for superseded_part in superseded_parts:
                self._folder.discard_if_own(superseded_part.name)
