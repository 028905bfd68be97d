"""Commit log for exactly-once daily loads and micro-batches over plain Parquet folders.

Each step reads the previous step's state, writes its results to new folders, and commits by adding
one small record that references them. A step that fails or is killed before committing has no
effect. The file system must support atomic renames, as for Spark's streaming checkpoints.

    <folder>/journal/00000042.json    one commit record per step
    <folder>/state/...                state persisted between steps
    <folder>/<table>/<partition>/     the output, readable as ordinary partitioned Parquet
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from seriate.sources.folders import Folder, ManagedFolder, scratch_scope

_DONE_KEY = "done_in_step"
_MAX_STEPS = 2**32


class _Snapshot:
    """A view of the metadata, state and tables described by one commit record."""

    def __init__(self, folder: Folder, record: dict):
        self.folder = folder
        self._record = record

    @property
    def number(self) -> int:
        """The zero-based step number."""
        return self._record["number"]

    @property
    def facts(self) -> dict:
        """Small JSON metadata values, such as a watermark, committed together with the tables."""
        return self._record["facts"]

    def state(self, *names: str, like: DataFrame | None = None) -> DataFrame:
        """Read the named state; if never written, return an empty DataFrame with `like`'s schema.

        Names of the form `<kind>=<part>` share one schema per kind.
        """
        state_dirs = self._record["state"]
        schemas = self._record["schemas"]
        if names and _state_kind(names[0]) in schemas:
            folders = [
                self.folder / "state" / state_dirs[name]
                for name in names
                if name in state_dirs
            ]
            return self._read(schemas[_state_kind(names[0])], folders)
        if like is None:
            raise KeyError(f"{self.folder.path} keeps no state named {list(names)}")
        return like.limit(0)

    def has_table(self, name: str) -> bool:
        return name in self._record["tables"]

    def table(
        self,
        name: str,
        partitions: Sequence[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read an output table or selected partitions; return `like.limit(0)` if never written."""
        if like is not None and not self.has_table(name):
            return like.limit(0)
        table_dir = self.folder / name
        folders = (
            [table_dir]
            if partitions is None
            else [table_dir / part for part in partitions]
        )
        return self._read(
            self._record["tables"][name], list(filter(Folder.exists, folders))
        )

    def _read(self, schema: dict, folders: Sequence[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(StructType.fromJson(schema))
        return reader.option("recursiveFileLookup", True).parquet(
            *(folder.path for folder in folders)
        )


class Step(_Snapshot):
    """One attempt at a step. Nothing it writes is visible until the journal commits it."""

    def __init__(self, folder: Folder, record: dict, label: str):
        super().__init__(folder, record)
        self.label = label
        self.made: list[ManagedFolder] = []

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to an output table as partition `label` and return the staged rows."""
        df.write.parquet((self._new_draft(table, df.schema) / self.label).path)
        return self.written(table)

    def replace(
        self, table: str, partitions: Sequence[str], df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite partitions of an output table with `df`, partitioned by `partition_col`."""
        staging_dir = self._new_draft(table, df.drop(partition_col).schema)
        staging_dir.write(df, partition_by=[partition_col])
        for partition in partitions:
            (staging_dir / partition).create()
        return self.written(table)

    def written(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's staged rows, or `like.limit(0)` if none. Valid until this step ends."""
        if like is not None and table not in self._record["drafts"]:
            return like.limit(0)
        staging_dir = self.folder / "state" / self._record["drafts"][table]
        return self._read(self._record["tables"][table], [staging_dir])

    def with_state(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the matching columns of state `name`, if it exists."""
        if name not in self._record["state"]:
            return df
        return df.union(self.state(name).select(*df.columns))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite state `name` with `df` and return the stored rows."""
        return self._new_state(name, df.schema).store(df)

    def keep_until(self, name: str, df: DataFrame, is_done: Column) -> DataFrame:
        """Return the rows matching `is_done` and save the rest as state `name`.

        Both come from a single write, so `df` is computed once.
        """
        staging_dir = self._new_folder("draft")
        staging_dir.write(
            df.withColumn(_DONE_KEY, coalesce(is_done, lit(False))), [_DONE_KEY]
        )
        done_dir = staging_dir / f"{_DONE_KEY}=true"
        pending_dir = staging_dir / f"{_DONE_KEY}=false"
        done_dir.create()
        pending_dir.create()
        pending_dir.publish_as(self._new_state(name, df.schema))
        return done_dir.read(df.schema)

    def drop(self, *names: str) -> None:
        for name in names:
            del self._record["state"][name]

    def _new_draft(self, table: str, schema: StructType) -> ManagedFolder:
        if table in self._record["drafts"]:
            raise ValueError(f"this step has already written to {table}")
        self._declare("tables", table, schema)
        staging_dir = self._new_folder(table)
        self._record["drafts"][table] = staging_dir.name
        return staging_dir

    def _new_state(self, name: str, schema: StructType) -> ManagedFolder:
        self._declare("schemas", _state_kind(name), schema)
        folder = self._new_folder(name.replace("=", "-"))
        self._record["state"][name] = folder.name
        return folder

    def _declare(self, section: str, name: str, schema: StructType) -> None:
        stored_schema = StructType.fromJson(
            self._record[section].setdefault(name, schema.jsonValue())
        )
        if stored_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{name} in {self.folder.path} has other columns than {schema.names}"
            )

    def _new_folder(self, purpose: str) -> ManagedFolder:
        folder = ManagedFolder(self.folder / "state", purpose)
        self.made.append(folder)
        return folder


class Journal(_Snapshot):
    """The log of committed steps in a folder. Reopening it resumes after the last commit.

    `settings` describes the configuration that the stored state depends on, such as a session gap.
    Resuming with different settings raises ValueError.
    """

    def __init__(self, folder: Folder, settings: str = ""):
        self._records = folder / "journal"
        # Record numbers are contiguous, so binary search finds the last without a directory listing.
        n_steps = bisect_left(
            range(_MAX_STEPS),
            True,
            key=lambda n: not (self._records / _record_filename(n)).exists(),
        )
        record = {"settings": settings, "number": -1}
        record |= {
            section: {} for section in ("facts", "state", "schemas", "tables", "drafts")
        }
        if n_steps:
            record = json.loads(self._records.read_text(_record_filename(n_steps - 1)))
        if record["settings"] != settings:
            raise ValueError(f"{folder.path} was written with {record['settings']}")
        super().__init__(folder, record)
        self._made: list[ManagedFolder] = []
        self._own_partitions: set[str] = set()
        self._publish()

    @contextmanager
    def step(self, label: str) -> Iterator[Step]:
        """Commit the block's writes atomically. `label` is the partition name for appends."""
        self._publish()
        record = deepcopy(self._record) | {"number": self.number + 1, "drafts": {}}
        step = Step(self.folder, record, label)
        try:
            with scratch_scope():
                yield step
        except Exception:
            for folder in step.made:
                folder.remove()
            raise
        self._records.write_text(_record_filename(step.number), json.dumps(record))
        self._record = record
        self._made += step.made
        self._publish()
        self._remove_superseded()

    def _publish(self) -> None:
        """Move any partitions still staged by the last step into their output tables."""
        for table, name in self._record["drafts"].items():
            staging_dir = self.folder / "state" / name
            for partition in staging_dir.names():
                target = self.folder / table / partition
                if target.exists():
                    self._vacate(target)
                (staging_dir / partition).publish_as(target)
                if any(folder.name == name for folder in self._made):
                    self._own_partitions.add(target.path)

    def _vacate(self, partition: Folder) -> None:
        """Move a partition out of its table, marking it for deletion only if this run wrote it."""
        if partition.path in self._own_partitions:
            self._made.append(ManagedFolder(self.folder / "state", "superseded"))
            partition.publish_as(self._made[-1])
        else:
            partition.set_aside(self.folder)

    def _remove_superseded(self) -> None:
        """Delete unreferenced state written by this run. State from earlier runs is retained."""
        in_use = set(self._record["state"].values())
        for folder in self._made:
            if folder.name not in in_use:
                folder.remove()
        self._made = [folder for folder in self._made if folder.name in in_use]


def _state_kind(state_name: str) -> str:
    return state_name.partition("=")[0]


def _record_filename(step_number: int) -> str:
    return f"{step_number:08d}.json"
