"""Partitioned Parquet tables that are maintained through incremental loads."""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricframes.sources.folders import (
    ScratchFolders,
    exists,
    read_folder,
    read_marker,
    write_marker,
    write_partitions,
)

Rewrite = Callable[[DataFrame], DataFrame]


class MergedTable:
    """A single-writer table at ``<path>/rows`` that applies each named load exactly once.

    All affected partitions are fully staged before any of them is overwritten. If a run fails
    during the overwrite, the next load first completes it from the staged data, so no data is
    lost and no load is merged twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_column: str,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_column = partition_column
        self._staging = ScratchFolders(spark, f"{path}/staging")

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_folder(self._spark, f"{self._path}/rows", self._schema)

    def is_new(self) -> bool:
        """Return whether the table has yet to receive its initial load."""
        self._finish_staged_load()
        return not exists(self._spark, f"{self._path}/rows")

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been committed."""
        self._finish_staged_load()
        return self._is_done(load)

    def note_of(self, load: str) -> object:
        """Return the ``note`` metadata committed with a load."""
        return read_marker(self._spark, self._done_marker(load))["note"]

    def upsert(
        self,
        load: str,
        changes: DataFrame,
        merge: Rewrite,
        touching: DataFrame | None = None,
        note: object = None,
    ) -> None:
        """Merge ``changes`` into the table.

        ``merge`` receives the union of the existing rows and the changes, with missing columns
        filled with nulls, and reduces it to one row per key. ``touching`` enables partition
        pruning: its partition column lists the partitions that the changes can affect, and no
        others are read or written.
        """

        def merge_changes(existing: DataFrame) -> DataFrame:
            if self.is_new():
                return merge(changes)
            if touching is not None:
                partitions = touching.agg(
                    F.collect_set(self._partition_column)
                ).first()[0]
                existing = existing.where(
                    F.col(self._partition_column).isin(partitions)
                )
            return merge(existing.unionByName(changes, allowMissingColumns=True))

        self.rewrite(load, merge_changes, note)

    def rewrite(self, load: str, transform: Rewrite, note: object = None) -> None:
        """Apply ``transform`` to the table and overwrite the partitions present in its result."""
        if self.has_load(load):
            return
        folder = self._staging.create("load")
        df = transform(self.read()).select(*self._schema.names)
        df.write.parquet(self._staging.path(folder))
        manifest = {"load": load, "folder": folder, "note": note}
        write_marker(self._spark, self._staging.path("latest"), manifest)
        self._finish_staged_load()

    def _finish_staged_load(self) -> None:
        manifest = read_marker(self._spark, self._staging.path("latest"))
        if manifest is None or self._is_done(manifest["load"]):
            return
        df = read_folder(
            self._spark, self._staging.path(manifest["folder"]), self._schema
        )
        write_partitions(df, f"{self._path}/rows", self._partition_column)
        write_marker(self._spark, self._done_marker(manifest["load"]), manifest)
        self._staging.discard(manifest["folder"])

    def _is_done(self, load: str) -> bool:
        return read_marker(self._spark, self._done_marker(load)) is not None

    def _done_marker(self, load: str) -> str:
        return f"{self._path}/loads/{quote(load, safe='')}.done"


class ChangeLogTable:
    """A merge-on-read table for frequent, small batches of changes, added in batch ID order.

    Each batch writes only its own rows to ``<path>/changes``, and readers ``merge`` them with the
    compacted data. Every ``cycle`` batch IDs, the change log is compacted into a ``MergedTable``
    and its partitions are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        merge: Rewrite,
        cycle: int,
    ):
        self._spark = spark
        self._log = f"{path}/changes"
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._compacted = MergedTable(spark, path, schema, partition_column)
        self._merge = merge
        self._cycle = cycle

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a recent batch has written any rows to the change log."""
        cycle, slot = divmod(batch_id, self._cycle)
        return not self._logged().where(f"place = {slot} and cycle = {cycle}").isEmpty()

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Write a batch to the change log. Retrying the latest batch is idempotent."""
        cycle, slot = divmod(batch_id, self._cycle)
        if (pending_cycle := self._pending_cycle()) not in (None, cycle):
            pending = self._changes_of(pending_cycle)
            self._compacted.upsert(
                f"cycle-{pending_cycle}", pending, self._merge, touching=pending
            )
        log_entries = changes.selectExpr(
            *self._columns, f"{cycle}L as cycle", f"{slot} as place"
        )
        write_partitions(log_entries, self._log, "place")

    def read(self, compacted_filter: str = "true") -> DataFrame:
        """Read the current rows, skipping compacted rows that don't match ``compacted_filter``."""
        pending_cycle = self._pending_cycle()
        df = self._compacted.read().where(compacted_filter)
        if pending_cycle is not None:
            df = self._merge(df.unionByName(self._changes_of(pending_cycle)))
        return df.select(*self._columns)

    def _pending_cycle(self) -> int | None:
        """Return the cycle awaiting compaction, if any. Only the latest cycle can be pending."""
        if not exists(self._spark, self._log):
            return None
        cycle = self._logged().agg(F.max("cycle")).first()[0]
        return None if self._compacted.has_load(f"cycle-{cycle}") else cycle

    def _changes_of(self, cycle: int) -> DataFrame:
        return self._logged().where(F.col("cycle") == cycle).select(*self._columns)

    def _logged(self) -> DataFrame:
        return read_folder(
            self._spark, self._log, f"{self._schema}, cycle bigint, place int"
        )
