"""Output tables that reruns can overwrite or append to, readable by any Parquet or CSV reader.

Spark writes each version or step to a staging folder, with a commit marker holding the schema and
any progress ``notes``. Renaming the folder commits the data and marker together. Files are never
listed or moved individually; Spark handles their layout and pruning.

Each output supports one writer at a time. Data written by earlier runs is never deleted.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymark.operators.frames import lookup_join, quoted, measure_table
from staymark.sources.folders import Folder
from staymark.sources.workspace import materialize

_COMMIT_MARKER = "_commit.json"
_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true", "escape": '"'}}

CommitMetadata = Mapping[str, Any]
# Callback that writes output to the given folder path, which does not exist yet.
Writer = Callable[[str], None]


class StoredFolder:
    """A versioned folder that is overwritten in full. Its commit metadata is loaded on open.

    A new version is committed to the sibling path ``_versions/<name>/next``. The old version is
    then archived under ``_versions/<name>`` and the new one is moved into place. A crash between
    these renames leaves the folder missing, never partial, and the next open completes the swap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._parent, self._versions = (
            self._folder.parent,
            f"_versions/{self._folder.name}",
        )
        self._complete_swap()
        self._marker = _read_marker(self._folder)
        self._is_written_here = False

    @property
    def path(self) -> str:
        """The path of the current version."""
        return self._folder.path

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return bool(self._marker)

    @property
    def notes(self) -> CommitMetadata:
        """The metadata committed with the current version."""
        return self._marker.get("notes", {})

    def publish(
        self, write: Writer, notes: CommitMetadata | None = None, **layout: Any
    ) -> Self:
        """Replace the current version with the output of the ``write`` callback."""
        is_managed = self._folder.has(_COMMIT_MARKER) or self._parent.has(
            _COMMIT_MARKER
        )
        if not (is_managed or self._folder.is_empty()):
            raise FileExistsError(
                f"{self.path} holds files that are not a stored result"
            )
        version = self._marker.get("version", 0)
        exists = self._parent.has(self._folder.name)
        archive_path = (
            f"{self._versions}/{version:08d}-{uuid4().hex[:8]}" if exists else None
        )

        def write_with_conflict_check(path: str) -> None:
            write(path)
            if _read_marker(self._folder) != self._marker:
                raise FileExistsError(f"{self.path} was written by another job")

        marker = {
            "version": version + 1,
            "retires": archive_path,
            "notes": dict(notes or {}),
            **layout,
        }
        pending_path = f"{self._versions}/next"
        _commit(
            self._parent,
            self._folder.name,
            write_with_conflict_check,
            marker,
            pending_path,
        )
        self._complete_swap()
        if self._is_written_here and archive_path:
            self._parent.remove(archive_path)
        self._marker, self._is_written_here = _read_marker(self._folder), True
        return self

    def _complete_swap(self) -> None:
        pending_path = f"{self._versions}/next"
        if marker := _read_marker(self._parent.below(pending_path)):
            if marker["retires"] and not self._parent.has(marker["retires"]):
                self._parent.move(self._folder.name, marker["retires"])
            self._parent.move(pending_path, self._folder.name)


class StoredTable(StoredFolder):
    """A Parquet or CSV table that is overwritten in full.

    The format is stored in the commit marker, so readers only need the path. A DataFrame read
    from the table is valid until the next write.
    """

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return _load(self._spark, self.path, self._marker)

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        attached: Mapping[str, DataFrame] | None = None,
    ) -> Self:
        """Overwrite the table with ``rows``.

        With ``partition_by``, each partition folder can later be opened and overwritten as its own
        table. ``attached`` tables are committed in the same folder under their names, which must
        start with an underscore so that readers of the main table skip them.
        """

        def write(path: str) -> None:
            _save(rows, path, file_format, partition_by)
            for name, table in (attached or {}).items():
                _save(table, f"{path}/{name}")

        return self.publish(
            write, notes, format=file_format, schema=rows.schema.jsonValue()
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
        withdrawn: DataFrame | None = None,
    ) -> Self:
        """Upsert ``rows`` on ``keys`` and delete existing rows whose key is in ``withdrawn``.

        Keys need not be unique. Unchanged rows are copied, and shuffled only if many rows change.
        """
        if not self.exists:
            return self.replace(rows, notes)
        rows = materialize(rows)
        changed = rows.select(*keys)
        if withdrawn is not None:
            changed = changed.union(withdrawn.select(*keys))
        unchanged = lookup_join(
            self.read(),
            changed,
            keys,
            keys[0],
            "left_anti",
            size=measure_table(changed),
        )
        return self.replace(rows.unionByName(unchanged), notes)


class AppendOnlyTable:
    """An append-only Parquet table that writes each append to a ``step=N`` folder, starting at 1.

    Readers see ``step`` as a partition column. ``partition_by`` further partitions each step, which
    enables partition pruning for filters on that column.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self.steps = _find_last_step(self._folder)
        self._marker = _read_marker(self._folder.below(f"step={self.steps}"))

    @property
    def exists(self) -> bool:
        """Whether any step has been committed."""
        return bool(self._marker)

    @property
    def notes(self) -> CommitMetadata:
        """The metadata committed with the latest step."""
        return self._marker.get("notes", {})

    def read(self, after_step: int = 0) -> DataFrame:
        """Read the rows appended after ``after_step`` (all rows by default)."""
        df = _load(self._spark, self._folder.path, self._marker, "step")
        return df.filter(df.step > after_step).drop("step")

    def read_stream(self) -> DataFrame:
        """Read an unpartitioned table as a stream whose micro-batches contain complete steps."""
        reader = self._spark.readStream.schema(
            StructType.fromJson(self._marker["schema"])
        )
        return reader.parquet(self._folder.path, recursiveFileLookup=True)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Self:
        """Append ``rows`` as the next step."""
        marker = dict(
            format="parquet", schema=rows.schema.jsonValue(), notes=dict(notes or {})
        )
        write = partial(_save, rows, partition_by=self._partition_by)
        _commit(
            self._folder, self._folder.name, write, marker, f"step={self.steps + 1}"
        )
        self.steps, self._marker = self.steps + 1, marker
        return self


def store(rows: DataFrame, path: str, notes: CommitMetadata | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    return StoredTable(rows.sparkSession, path).replace(rows, notes).read()


def result_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve the path of result ``name`` from the job's output folder or the result's own path."""
    base = Folder(spark, folder)
    contains_result = base.has(name) or StoredFolder(spark, base.child(name)).exists
    return base.child(name) if contains_result else base.path


def _commit(
    root: Folder, name: str, write: Writer, marker: CommitMetadata, target: str
) -> None:
    staging_prefix = f"_drafts/{uuid4().hex}"
    staging_folder = root.below(f"{staging_prefix}/{name}")
    write(staging_folder.path)
    staging_folder.publish_text(_COMMIT_MARKER, json.dumps(marker))
    root.move(f"{staging_prefix}/{name}", target)
    root.remove(staging_prefix)


def _read_marker(folder: Folder) -> CommitMetadata:
    return (
        json.loads(folder.read_text(_COMMIT_MARKER))
        if folder.has(_COMMIT_MARKER)
        else {}
    )


def _save(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    writer = rows.write
    if partition_by:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.save(path, file_format, **_FORMAT_OPTIONS[file_format])


def _load(
    spark: SparkSession, path: str, marker: CommitMetadata, *partition_cols: str
) -> DataFrame:
    if not marker:
        raise FileNotFoundError(f"no table has been written to {path}")
    schema = StructType.fromJson(marker["schema"])
    file_format = marker["format"]
    for name in partition_cols:
        schema.add(name, "long")
    options = {"pathGlobFilter": "part-*", **_FORMAT_OPTIONS[file_format]}
    df = spark.read.load(path, file_format, schema, **options)
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def _find_last_step(folder: Folder) -> int:
    """Binary search the consecutive step numbers for the last one, without listing the folder."""
    low, high = 0, 1
    while folder.has(f"step={high}"):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        if folder.has(f"step={mid}"):
            low = mid
        else:
            high = mid
    return low
