"""Helpers for scratch space, outputs and marker files on the cluster's shared file system."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricframes.session import changed_settings, local_shared_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Delete executor shuffle files as soon as a write finishes, without waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_SCOPE: ContextVar["ScratchTables | None"] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a session on one machine may do without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = local_shared_folder().name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_root(spark)}/{unique_name(prefix)}"


def unique_name(prefix: str) -> str:
    """Generate a folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so Spark has accurate sizes for join planning.

    The table is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there
    is no scope.
    """
    return (_SCOPE.get() or ScratchTables(rows.sparkSession)).keep(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread created with ``write_scratch_table`` in the block."""
    with ScratchTables(spark) as scratch:
        token = _SCOPE.set(scratch)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def write_new_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write a Parquet table to a path that must not exist yet, and read it back."""
    _write_new(rows, path, **options)
    return read_folder(rows.sparkSession, path, rows.schema)


def _write_new(rows: DataFrame, path: str, **options: object) -> None:
    with changed_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(path)


def replace_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite an entire partitioned Parquet table with ``rows``, and read it back.

    The rows are fully staged first, so a failed run leaves the previous output intact.
    The previous output is not deleted, but moved to the ``_replaced`` folder next to the table.
    """
    _publish(
        rows.sparkSession, rows.write.partitionBy(*partition_columns).parquet, path
    )
    return read_folder(rows.sparkSession, path, rows.schema)


def replace_line_files(
    lines: DataFrame, path: str, *partition_columns: str, gzip: bool = False
) -> DataFrame:
    """Like ``replace_table``, but write the ``line`` column as UTF-8 text and read it back."""
    writer = lines.select("line", *partition_columns).write.partitionBy(
        *partition_columns
    )
    _publish(
        lines.sparkSession, writer.options(**_FAST_GZIP if gzip else {}).text, path
    )
    return lines.sparkSession.read.text(path, lineSep="\n").selectExpr("value as line")


def _publish(spark: SparkSession, write: Callable[[str], None], path: str) -> None:
    parent, _, name = path.rpartition("/")
    version = unique_name(name)
    write(f"{parent}/_{version}")
    if exists(spark, path):
        make_folder(spark, f"{parent}/_replaced")
        _rename(spark, path, f"{parent}/_replaced/{version}")
    _rename(spark, f"{parent}/_{version}", path)


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def append_new_rows(
    rows: DataFrame, path: str, keys: Sequence[str], *partition_columns: str
) -> DataFrame:
    """Append rows whose ``keys`` are not yet in a partitioned table, and return the full table.

    Batches may overlap, repeat, or contain late rows for old partitions. Only existing rows within
    the batch's range of the first key are compared, so that key should increase over time.
    """
    if exists(rows.sparkSession, path):
        in_range = F.col(keys[0]).between(
            *rows.agg(F.min(keys[0]), F.max(keys[0])).first()
        )
        existing_rows = read_folder(rows.sparkSession, path, rows.schema).where(
            in_range
        )
        new_rows = rows.join(
            existing_rows.select(*keys).distinct(), list(keys), "left_anti"
        )
        rows = new_rows.select(*rows.columns)
    rows.write.mode("append").partitionBy(*partition_columns).parquet(path)
    return read_folder(rows.sparkSession, path, rows.schema)


def write_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``rows``, which must hold their full contents."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for use outside Spark."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write metadata, such as job progress, to a small JSON marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON marker file, or return None if it is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


class ScratchFolders:
    """Manages uniquely named folders under ``parent`` that can be deleted once superseded."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._own: set[str] = set()

    def create(self, prefix: str) -> str:
        """Reserve a new folder and return its name."""
        name = unique_name(prefix)
        self._own.add(name)
        return name

    def path(self, name: str) -> str:
        """Return the path of the named folder."""
        return f"{self._parent}/{name}"

    def discard(self, name: str | None) -> None:
        """Delete a folder created by this instance. Other folders are ignored."""
        if name in self._own:
            file_system, hadoop_path = _resolve_hadoop_path(
                self._spark, self.path(name)
            )
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)
            self._own.remove(name)


class ScratchTables:
    """Manages intermediate Parquet tables in the shared folder.

    A table is deleted by ``discard``, when the ``with`` block exits, or at application exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = ScratchFolders(spark, shared_root(spark))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._names)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a scratch table and read it back."""
        name = self._folders.create("table")
        path = self._folders.path(name)
        _write_new(rows, path)
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.deleteOnExit(hadoop_path)
        table = read_folder(self._spark, path, rows.schema)
        self._names[table] = name
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``."""
        for table in tables:
            self._folders.discard(self._names.pop(table))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, with the same credentials as Spark readers."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
