"""Parquet tables with atomic writes.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite loses the old
rows. Each write therefore goes to a new numbered subdirectory and is committed with a marker file.
Commits are immutable and only `WorkTable` deletes them, so a DataFrame read earlier remains a stable snapshot.

A write may have a label, such as a micro-batch id. Repeating a label is a no-op, which makes
replays idempotent. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from starload.operators.conform import conform_to_schema, union_by_name
from starload.operators.sizing import with_join_hint, materialize_if_large
from starload.sources import files
from starload.sources.parquet_files import MIN_REPARTITION_BYTES, ensure_parallelism
from starload.sources.splits import (
    KEPT_PARTITION,
    TABLE_CODEC,
    Split,
    read_split,
    write_split,
)

_DONE_MARKER = "_DONE"
_LINK_MARKER = "_LINK"


class MissingTableError(FileNotFoundError):
    """Raised when a job references a table that has not been created."""


class _TableWrite(NamedTuple):
    folder: str
    kind: str
    label: str


def _make_parquet_writer(rows: DataFrame) -> Callable[[str], None]:
    return partial(rows.write.parquet, compression=TABLE_CODEC)


class Table:
    """A Parquet table with atomic appends and overwrites. Columns are matched by name."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(files.glob(self.spark, f"{self.path}/*/{_DONE_MARKER}"))

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists():
            files.write_marker(
                self.spark, f"{self._next_folder('full', '')}/{_DONE_MARKER}"
            )
        return self

    def adopt(self, parquet_path: str) -> Self:
        """Register existing Parquet data as the table's contents, without copying or ever modifying it."""
        write_dir = self._next_folder("link", "")
        files.write_marker(
            self.spark,
            f"{write_dir}/{_LINK_MARKER}",
            files.qualify_path(self.spark, parquet_path),
        )
        files.write_marker(self.spark, f"{write_dir}/{_DONE_MARKER}")
        return self

    def require(self) -> None:
        """Raise `MissingTableError` if the table does not exist."""
        self._finished_writes()

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self._finished_writes())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._live_writes())

    def read_base(self) -> DataFrame:
        """Read the rows with which the table was created, adopted or last replaced."""
        return self._scan(self._live_writes()[:1])

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the table was created, adopted or last replaced."""
        return self._scan(self._live_writes()[1:])

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows and return them as stored."""
        return self._scan(
            [
                self._write(
                    "added",
                    label,
                    _make_parquet_writer(conform_to_schema(rows, self.schema)),
                )
            ]
        )

    def append_annotated(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Append rows and return them as stored, including `extra_cols`, which table reads do not expose."""
        extended_schema = StructType(
            [
                *self.schema,
                *(
                    rows.schema[name]
                    for name in extra_cols
                    if name not in self.schema.names
                ),
            ]
        )
        return self.spark.read.schema(extended_schema).parquet(
            self._write(
                "added",
                "",
                _make_parquet_writer(conform_to_schema(rows, extended_schema)),
            ).folder
        )

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table and return the stored rows. The input may derive from the table itself."""
        return self._scan(
            [
                self._write(
                    "full",
                    label,
                    _make_parquet_writer(conform_to_schema(rows, self.schema)),
                )
            ]
        )

    def append_where(self, rows: DataFrame, keep: Column, label: str = "") -> Split:
        """Append the rows matching `keep`. Return the accepted and rejected rows with all their columns."""
        return self._write_split(rows, keep, "added.split", label)

    def replace_where(self, rows: DataFrame, keep: Column) -> Split:
        """Overwrite the table with the rows matching `keep`. Return accepted and rejected rows with all their columns."""
        return self._write_split(rows, keep, "full.split", "")

    def compact(self) -> None:
        """Compact many small writes into one set of well-sized files."""
        self.replace(self.read().hint("rebalance"))

    def superseded_folders(self) -> list[str]:
        """Return the directories that reads no longer use. A retention job may delete them while no job is running."""
        live_writes = set(self._live_writes())
        return [
            write.folder
            for write in self._finished_writes()
            if write not in live_writes
        ]

    def _write_split(
        self, rows: DataFrame, keep: Column, kind: str, label: str
    ) -> Split:
        extra_fields = [
            field for field in rows.schema if field.name not in self.schema.names
        ]
        rows = conform_to_schema(rows, StructType([*self.schema, *extra_fields]))
        write = self._write(kind, label, partial(write_split, rows, keep))
        return read_split(self.spark, write.folder, rows.schema)

    def _write(
        self, kind: str, label: str, write_fn: Callable[[str], object]
    ) -> _TableWrite:
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(f"The label {label!r} cannot be part of a folder name.")
        for write in self._finished_writes():
            if label and write.label == label:
                return write
        write = _TableWrite(self._next_folder(kind, label), kind, label)
        write_fn(write.folder)
        files.write_marker(self.spark, f"{write.folder}/{_DONE_MARKER}")
        return write

    def _next_folder(self, kind: str, label: str) -> str:
        existing_dirs = files.glob(self.spark, f"{self.path}/[0-9]*")
        next_version = (
            int(existing_dirs[-1].rsplit("/", 1)[1].split("-")[0]) + 1
            if existing_dirs
            else 0
        )
        return f"{self.path}/{next_version:09d}-{kind}" + (f"-{label}" if label else "")

    def _finished_writes(self) -> list[_TableWrite]:
        writes = []
        for marker in files.glob(self.spark, f"{self.path}/*/{_DONE_MARKER}"):
            write_dir = marker.rsplit("/", 1)[0]
            _, kind, *label = write_dir.rsplit("/", 1)[1].split("-", 2)
            writes.append(_TableWrite(write_dir, kind, "".join(label)))
        if not writes:
            raise MissingTableError(f"There is no table at {self.path}.")
        return writes

    def _live_writes(self) -> list[_TableWrite]:
        """Return the latest base write and any later writes not superseded by a `merged` write."""
        live_writes = []
        for write in self._finished_writes():
            num_retained = (
                len(live_writes)
                if write.kind.startswith("added")
                else 1 if write.kind == "merged" else 0
            )
            live_writes[num_retained:] = [write]
        return live_writes

    def _rows_path(self, write: _TableWrite) -> str:
        if write.kind == "link":
            return files.read_marker(self.spark, f"{write.folder}/{_LINK_MARKER}")
        return (
            f"{write.folder}/{KEPT_PARTITION}"
            if write.kind.endswith(".split")
            else write.folder
        )

    def _scan(self, writes: Sequence[_TableWrite]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._rows_path, writes)
        )


class WorkTable(Table):
    """A table that is overwritten on every run and whose previous versions are never read again.

    Overwriting deletes superseded versions written by this process. Versions from earlier processes and
    adopted data are never deleted; they are reported by `superseded_folders`.
    """

    _written_here: ClassVar[set[str]] = set()

    def read_set_aside(self) -> DataFrame:
        """Read the rows rejected by `replace_where`, which must have been the last write."""
        return read_split(
            self.spark, self._live_writes()[-1].folder, self.schema
        ).set_aside

    def _write(
        self, kind: str, label: str, write_fn: Callable[[str], object]
    ) -> _TableWrite:
        def write_and_track(write_dir: str) -> None:
            write_fn(write_dir)
            # Labelled directories must be retained to keep replays idempotent.
            if not label:
                self._written_here.add(files.qualify_path(self.spark, write_dir))

        write = super()._write(kind, label, write_and_track)
        for superseded_dir in self._written_here.intersection(
            self.superseded_folders()
        ):
            filesystem, path = files.locate(self.spark, superseded_dir)
            filesystem.delete(path, True)
            self._written_here.remove(superseded_dir)
        return write


class KeyedTable(Table):
    """A merge-on-read table in which new rows supersede existing rows with the same key.

    An upsert writes only the changed keys, so its cost scales with the input rather than the table.
    Upserts are compacted together, and merged into the base only once they reach a set fraction of its size.
    """

    UPSERTS_BEFORE_COMPACTION = 16
    SHARE_BEFORE_REWRITE = 0.25

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert rows and return them as stored. Keys must be non-null."""
        base, *upserts = self._live_writes()
        if len(upserts) >= self.UPSERTS_BEFORE_COMPACTION:
            if (
                self._scan(upserts).count()
                >= self.SHARE_BEFORE_REWRITE * self._scan([base]).count()
            ):
                self.compact()
            else:
                self._write(
                    "merged", "", _make_parquet_writer(self._newest_rows(upserts))
                )
        return self.append(rows, label)

    def read(self) -> DataFrame:
        base, *upserts = self._live_writes()
        base_df = ensure_parallelism(
            self._scan([base]), *self.keys, min_bytes=MIN_REPARTITION_BYTES
        )
        if not upserts:
            return base_df
        changed_keys_df = with_join_hint(
            materialize_if_large(self._scan(upserts).select(*self.keys))
        )
        unchanged_df = base_df.join(changed_keys_df, self.keys, "left_anti")
        return union_by_name(unchanged_df, self._newest_rows(upserts)).select(
            *self.schema.names
        )

    def _newest_rows(self, upserts: Sequence[_TableWrite]) -> DataFrame:
        if len(upserts) == 1:
            return self._scan(upserts)
        upserts_df = union_by_name(
            *[
                self._scan([write]).withColumn("_write", lit(index))
                for index, write in enumerate(upserts)
            ]
        )
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_write"))
        ranked_df = upserts_df.withColumn("_rank", rank().over(newest_first))
        return ranked_df.filter("_rank = 1").drop("_write", "_rank")


def replace_output(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path`, creating it if needed, and return the stored rows."""
    return Table(rows.sparkSession, path, rows.schema).create().replace(rows)
