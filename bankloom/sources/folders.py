"""Hadoop file system helpers, and shared scratch space for materializing DataFrames to truncate their lineage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Writer options that skip the _SUCCESS file, for output that is only read after its job signals completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Writer options for large tables. With zstd, their text takes about half the space it does with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}
# Name prefix for files that are still being written.
STAGING_PREFIX = "_unfinished-"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    """Look up a Java class. Cached because resolving a dotted name searches the JVM classpath for each segment."""
    return getattr(jvm, name)


class Folder:
    """A Hadoop file system wrapper for the file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = _get_java_class(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own_children: dict[str, JavaObject] = {}

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding staging files. Empty if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        paths = _get_java_class(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = (
            _get_java_class(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(STAGING_PREFIX))

    def uri(self) -> str:
        """Return the fully qualified URI, for readers and writers that lack the Hadoop configuration."""
        return self._files.makeQualified(self._path).toUri().toString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Like ``write_text``, but stage and then rename, so an interrupted job never exposes a partial file."""
        staging_name = f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        target = self._path.suffix(f"/{name}")
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        self.write_text(staging_name, text)
        if not self._files.rename(self._path.suffix(f"/{staging_name}"), target):
            raise OSError(f"{target.toString()} could not be published")

    def child_until_exit(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child()
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def child_for_block(self) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        child = self._new_child()
        try:
            yield child.toString()
        finally:
            self._files.delete(child, True)

    def own_child(self) -> str:
        """Create a uniquely named subdirectory that persists until this instance's ``free_own_children`` deletes it."""
        child = self._new_child()
        self._own_children[child.toString()] = child
        return child.toString()

    def free_own_children(self, paths: Collection[str]) -> None:
        """Delete the subdirectories in ``paths`` that were created by ``own_child``. Other paths are ignored."""
        for name in [name for name in self._own_children if name in paths]:
            self._files.delete(self._own_children.pop(name), True)

    def _new_child(self) -> JavaObject:
        child = self._files.makeQualified(
            self._path.suffix(f"/bankloom-{uuid.uuid4().hex}")
        )
        self._files.mkdirs(child)
        return child


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = Folder(spark, shared_dir).child_until_exit()
    return _scratch_roots[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique path in this application's scratch directory under ``spark.checkpoint.dir``.

    It is deleted with the enclosing ``scratch_scope``, or at application exit if there is none or ``lasting`` is set.
    """
    scope_dir = None if lasting else _current_scratch_scope.get()
    return f"{scope_dir or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch data when the block exits, so it does not accumulate across micro-batches."""
    with Folder(spark, _get_scratch_root(spark)).child_for_block() as scope_dir:
        token = _current_scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    path: str | None = None,
    **options: str,
) -> DataFrame:
    """Write ``df`` to shared scratch space with the given Parquet ``options`` and read it back.

    The result survives executor loss, supports column pruning, and gives Spark an accurate size for broadcast
    decisions. A ``path`` allocated before entering a ``scratch_scope`` outlives that scope.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS, **options).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints a loop's intermediate results, deleting old ones so disk usage does not grow with each iteration."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_path(spark, "iterations"))
        self._tables: dict[str, DataFrame] = {}

    def store(self, df: DataFrame, replacing: Sequence[DataFrame] = ()) -> DataFrame:
        """Materialize ``df``, then delete the checkpoints in ``replacing``. ``df`` may safely depend on them."""
        path = self._folder.own_child()
        self._tables[path] = materialize(df, path=f"{path}/rows")
        self.free(*replacing)
        return self._tables[path]

    def free(self, *dfs: DataFrame) -> None:
        """Delete the checkpoints backing ``dfs``. DataFrames that were not returned by ``store`` are ignored."""
        paths = {
            path
            for path, stored_df in self._tables.items()
            if any(stored_df is df for df in dfs)
        }
        self._folder.free_own_children(paths)
        self._tables = {
            path: stored_df
            for path, stored_df in self._tables.items()
            if path not in paths
        }
