"""Output and scratch folders on any file system that Spark can access."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)


class Folder:
    """A directory path bound to the Spark session that reads and writes it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent: Folder | None = None

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._parent = self
        return child

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write `df` to this folder as Parquet, replacing any existing table.

        The existing table stays in place until the new one is fully written. It is then moved to
        the sibling `_replaced` folder and left for its owner to delete.
        """
        parent = Folder(self.spark, posixpath.dirname(self.path) or ".")
        staging = ManagedFolder(parent, "_draft")
        staging.write(df, partition_by)
        if self.exists():
            self.set_aside(parent)
        staging.publish_as(self)

    def set_aside(self, parent: Folder) -> None:
        """Archive this folder under `_replaced` in `parent`, so that its path can be reused."""
        name = f"{posixpath.basename(self.path)}-{uuid.uuid4().hex}"
        self.publish_as(parent / "_replaced" / name)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet table in this folder."""
        return self.spark.read.schema(schema).parquet(self.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` and return a DataFrame that reads the written files."""
        self.write(df)
        return self.read(df.schema)

    def follow(self, schema: StructType | str) -> DataFrame:
        """Stream Parquet files as they appear in this folder or its subfolders."""
        self.create()
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return sorted entry names, skipping those Spark ignores, like `_SUCCESS` and dotfiles."""
        if not self.exists():
            return []
        all_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in all_names if not name.startswith(("_", ".")))

    def publish_as(self, target: Folder) -> None:
        """Rename to `target`, which must not exist, so that readers never see partial content."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def read_text(self, name: str) -> str:
        input_stream = self._files.open((self / name)._location)
        try:
            return bytes(input_stream.readAllBytes()).decode()
        finally:
            input_stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self / f".{name}.draft"
        output_stream = self._files.create(temp_file._location, True)
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()
        temp_file.publish_as(self / name)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        if self._parent:
            return self._parent._files
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._location.getFileSystem(hadoop_conf)


class ManagedFolder(Folder):
    """A new, uniquely named folder. Only these can be deleted, by the run that created them."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._parent = parent

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write `df` without staging, as the folder is private. Delete the folder on failure."""
        try:
            df.write.mode("append").partitionBy(*partition_by).parquet(self.path)
        except Exception:
            self.remove()
            raise

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return this library's subfolder of the shared directory set in `spark.checkpoint.dir`."""
    context = spark.sparkContext
    root = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        root = _get_local_fallback_dir()
    return Folder(spark, root) / "seriate"


@cache
def _get_local_fallback_dir() -> str:
    """Return a temp directory for local mode, where all tasks share this machine's disk."""
    return tempfile.mkdtemp(prefix="seriate-")


def resolve_job_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: `out_dir` if set, or a new one under the shared folder."""
    return (
        Folder(spark, out_dir)
        if out_dir
        else ManagedFolder(get_shared_folder(spark), job_name)
    )


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new shared folder, deleted when the current `scratch_scope` ends or Spark exits."""
    folder = ManagedFolder(get_shared_folder(spark), "scratch")
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and write it to a scratch folder, so that it survives executor loss."""
    return create_scratch_folder(df.sparkSession).store(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs."""
    scoped_folders: list[ManagedFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()
