"""Folder operations on any file system Spark is configured for: HDFS, object stores or local disk."""

from contextlib import closing
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.times import from_micros, to_micros

_COMMITTED_MARKER = "_COMMITTED"
_METADATA_FILE = "_NOTE"


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for a single path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Fully qualify the path, because the catalog resolves relative paths against its own folder.
        self.path = self._files.makeQualified(self._new_path(path)).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._new_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._new_path(self.path))

    def children(self) -> list[str]:
        """Return the sorted names of the entries in this folder."""
        return sorted(entry.getName() for entry in self._matching("*"))

    def marked(self, marker: str) -> list[str]:
        """Return the sorted names of the subfolders that contain the file ``marker``."""
        return sorted(
            entry.getParent().getName() for entry in self._matching(f"*/{marker}")
        )

    def mark(self, subfolder: str, marker: str, text: str = "") -> None:
        """Write a marker file to ``subfolder``."""
        with closing(
            self._files.create(self._new_path(f"{self.path}/{subfolder}/{marker}"))
        ) as file:
            file.write(text.encode())

    def read_mark(self, subfolder: str, marker: str) -> str:
        """Read the contents of a marker file in ``subfolder``."""
        with closing(
            self._files.open(self._new_path(f"{self.path}/{subfolder}/{marker}"))
        ) as file:
            return bytes(file.readAllBytes()).decode()

    def size(self, subfolder: str) -> int:
        """Return the total size of ``subfolder`` in bytes."""
        return self._files.getContentSummary(
            self._new_path(f"{self.path}/{subfolder}")
        ).getLength()

    def _matching(self, pattern: str) -> list:
        statuses = self._files.globStatus(self._new_path(f"{self.path}/{pattern}"))
        return [status.getPath() for status in statuses or []]


class Watermark(Folder):
    """A persisted, monotonically increasing timestamp that starts at ``datetime.min``."""

    def get(self) -> datetime:
        """Return the current watermark."""
        return from_micros(
            max(
                map(int, self.marked(_COMMITTED_MARKER)),
                default=to_micros(datetime.min),
            )
        )

    def move_to(self, timestamp: datetime) -> None:
        """Advance the watermark to ``timestamp`` if that is later than the current value."""
        if to_micros(timestamp) > to_micros(self.get()):
            self.mark(str(to_micros(timestamp)), _COMMITTED_MARKER)


class CommitFolder(Folder):
    """A folder of Parquet datasets, each committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own: set[str] = set()

    def committed(self) -> list[str]:
        """Return the sorted names of the committed datasets."""
        return self.marked(_COMMITTED_MARKER)

    def commit(
        self,
        name: str,
        df: DataFrame,
        note: str | None = None,
        compression: str | None = None,
    ) -> None:
        """Commit ``df`` and an optional metadata note to subfolder ``name``, failing if it exists."""
        df.write.mode("errorifexists").parquet(
            f"{self.path}/{name}", compression=compression
        )
        if note is not None:
            self.mark(name, _METADATA_FILE, note)
        self.mark(name, _COMMITTED_MARKER)
        self._own.add(name)

    def note(self, name: str) -> str:
        """Read the metadata note committed with a dataset."""
        return self.read_mark(name, _METADATA_FILE)

    def discard_if_own(self, name: str) -> None:
        """Delete a dataset only if this instance wrote it."""
        if name in self._own:
            self._own.remove(name)
            self._files.delete(
                self._new_path(f"{self.path}/{name}/{_COMMITTED_MARKER}"), False
            )
            self._files.delete(self._new_path(f"{self.path}/{name}"), True)
