"""A folder of Parquet tables whose writes are published in one step.

Spark's plain ``mode("overwrite")`` on a Parquet folder deletes the old files
before the new ones exist, so a failed job leaves an empty or partial table.
Here every table is a folder of *segments*:

    <root>/<table>/seg-<number>-<id>-base     a full snapshot of the table
    <root>/<table>/seg-<number>-<id>-delta    rows appended after the last base
    <root>/<table>/_staging/<id>              a write in progress (never read)

A write goes to ``_staging`` first.  Spark's job commit marks it complete with
``_SUCCESS``; an optional check then runs over the staged copy (so it sees
exactly the rows that get published), and only then is the folder renamed into
place.  Readers take the newest base and the deltas after it.  A failed or
killed write therefore leaves the previous contents readable, a restart needs
no cleanup, and a reader never sees half a table.  The rename is atomic on
HDFS and local disks; on object stores, use a table format with a commit log.

A segment's number is one above the highest present when it is published, so a
write that starts after another has finished always comes after it, whatever
the machines' clocks say.  Writes that overlap may take the same number; their
ids then settle one order that every reader sees.

All file-system calls go through Hadoop's ``FileSystem`` API, so the same code
works on local disks, HDFS and cloud stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEGMENT_PREFIX = "seg-"
_STAGING = "_staging"


class TableCheckError(Exception):
    """Raised when a staged table breaks a rule; nothing was published."""

    def __init__(self, table: str, violations: int, message: str = ""):
        self.table = table
        self.violations = violations
        super().__init__(message or f"{table}: {violations} violating rows; table left unchanged")


@dataclass(frozen=True)
class WriteResult:
    table: str
    rows: int
    segment: str


class SnapshotStore:
    """Tables under one root folder, replaced or appended in single commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._published: dict[str, list[str]] = {}
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout -------------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> list[str]:
        folder = self._Path(self.table_path(name))
        if not self._fs.exists(folder):
            return []
        names = []
        for status in self._fs.listStatus(folder):
            child = status.getPath().getName()
            if status.isDirectory() and child.startswith(_SEGMENT_PREFIX):
                names.append(child)
        return sorted(names)

    def segments(self, name: str) -> list[str]:
        """Paths of the segments that make up the table now: the newest base and what follows it."""
        names = self._committed(name)
        bases = [i for i, n in enumerate(names) if n.endswith("-base")]
        return [f"{self.table_path(name)}/{n}" for n in names[bases[-1] if bases else 0:]]

    def exists(self, name: str) -> bool:
        return bool(self.segments(name))

    # -- reading ------------------------------------------------------------

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.segments(name)
        if not paths:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def row_count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    # -- writing ------------------------------------------------------------

    def compact(self, name: str, schema: T.StructType | None = None) -> WriteResult:
        """Rewrite the table's base and deltas as one new base snapshot.

        Appending tables (streaming ledgers) gain one segment per write;
        compacting keeps the number of files a reader lists bounded.
        """
        return self.replace(name, self.read(name, schema))

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create the table empty if it is missing; return whether it was made."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schema))
        return True

    def replace(self, name: str, df: DataFrame,
                check: Callable[[DataFrame], int] | None = None,
                partition_by: tuple[str, ...] = ()) -> WriteResult:
        """Publish ``df`` as the table's full contents in one commit.

        With ``partition_by`` the snapshot is laid out in Hive-style folders
        (``column=value``) so readers can prune by those columns.
        """
        return self._write(name, df, "base", check, partition_by)

    def append(self, name: str, df: DataFrame,
               check: Callable[[DataFrame], int] | None = None, tag: str = "") -> WriteResult:
        """Publish ``df`` as rows added to the table in one commit.

        ``tag`` (letters and digits) becomes part of the segment's name, for
        :meth:`has_tag`.
        """
        return self._write(name, df, "delta", check, tag=tag)

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether an append with this tag was published; reads folder names only."""
        return any(f"-{tag}-" in segment for segment in self._committed(name))

    def drop_superseded(self, name: str, keep: int = 1) -> int:
        """Delete old snapshots that this object published, but for the newest ``keep`` of them.

        For jobs that replace a table many times, such as a stream. The current
        contents and everything other runs wrote stay. Returns how many went.
        """
        current = set(self.segments(name))
        old = [s for s in self._published.get(name, []) if s not in current]
        gone = old[:max(0, len(old) - keep)]
        for segment in gone:
            self._delete_own(segment)
            self._published[name].remove(segment)
        return len(gone)

    def drop(self, name: str) -> None:
        """Delete what this object published of a table, for intermediate results no longer needed."""
        for segment in self._published.pop(name, []):
            self._delete_own(segment)

    def _write(self, name: str, df: DataFrame, kind: str,
               check: Callable[[DataFrame], int] | None,
               partition_by: tuple[str, ...] = (), tag: str = "") -> WriteResult:
        staged = f"{self.table_path(name)}/{_STAGING}/{uuid.uuid4().hex}"
        try:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(staged)
            written = self.spark.read.schema(df.schema).parquet(staged)
            # Row counts of Parquet files come from their footers.
            rows = written.count()
            if check is not None:
                violations = check(written)
                if violations:
                    raise TableCheckError(name, violations)
        except BaseException:
            self._delete_own(staged)
            raise
        number = max((int(n.split("-")[1]) for n in self._committed(name)), default=0) + 1
        label = "-".join([f"{number:020d}", uuid.uuid4().hex[:12], *([tag] if tag else []), kind])
        segment = f"{self.table_path(name)}/{_SEGMENT_PREFIX}{label}"
        if not self._fs.rename(self._Path(staged), self._Path(segment)):
            self._delete_own(staged)
            raise OSError(f"could not publish {staged} as {segment}")
        self._published.setdefault(name, []).append(segment)
        return WriteResult(name, rows, segment)

    def _delete_own(self, staged: str) -> None:
        """Remove a folder that this object wrote."""
        path = self._Path(staged)
        if self._fs.exists(path):
            self._fs.delete(path, True)
