"""Parquet tables written in numbered batches, used as sinks and state stores by incremental jobs.

Each batch is an atomically committed directory, so a write costs only that batch's rows, writes
are idempotent, and the table can be read as of any batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from livetally.operators.changelog import WEIGHT, net
from livetally.operators.lookup import RowFilter
from livetally.operators.sizes import is_small
from livetally.storage.folders import LATEST_NUMBER, HadoopPath, NumberedFolders

# Tiered compaction: a keyed table merges this many batches, then this many merged batches, and so
# on. It writes a new snapshot instead once the changes exceed a fraction of the last one's size.
_MERGE_BATCHES = 8
_SNAPSHOT_SIZE_RATIO = 0.25

# Rows per Parquet page. A lookup in a sorted table reads one page per key.
_PAGE_ROWS = 512

_BATCH_FIELD = StructField("batch", IntegerType())
_ACTION_FIELD = StructField("action", StringType())


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class AppendTable:
    """An append-only table that a plain Parquet reader can also read from ``path``.

    Set ``sorted_by`` to sort each batch, enabling data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.sorted_by = sorted_by
        self.batches = NumberedFolders(spark, path)

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write ``rows`` as ``batch`` unless already committed, and return the committed rows."""
        self.batches.commit(
            batch, partial(self._write, rows.selectExpr(*self.schema.names))
        )
        return self.read_batches([batch])

    def read(self, as_of: int = LATEST_NUMBER) -> DataFrame:
        """Read the table up to and including batch ``as_of``."""
        return self.read_batches(self.batches.numbers(as_of))

    def read_batches(
        self, batch_ids: Sequence[int], numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, adding a ``batch`` column if ``numbered`` is set."""
        fields = [*self.schema.fields, _BATCH_FIELD] if numbered else self.schema.fields
        reader = self.spark.read.schema(StructType(fields))
        if not batch_ids:
            # limit(0) lets the optimizer prune joins and unions with this empty relation.
            return reader.parquet().limit(0)
        if numbered:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.batches.folder, batch_ids))

    def stream(self) -> DataFrame:
        """Read the table as a streaming source for a downstream job."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def size_in_bytes(self, batch_ids: Sequence[int]) -> int:
        return sum(
            HadoopPath(self.spark, self.batches.folder(n)).size_in_bytes()
            for n in batch_ids
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        if not self.sorted_by:
            rows.write.parquet(path)
            return
        if not is_small(rows):
            rows = rows.repartitionByRange(*self.sorted_by)
        # Disable dictionary encoding for the keys, or every lookup would read the whole dictionary.
        options = {
            f"parquet.enable.dictionary#{name}": False for name in self.sorted_by
        }
        options["parquet.page.row.count.limit"] = _PAGE_ROWS
        rows.sortWithinPartitions(*self.sorted_by).write.options(**options).parquet(
            path
        )


class _TableManifest(NamedTuple):
    """The batch IDs in each tier that make up a keyed table as of a given batch."""

    snapshots: list[int]
    merged: list[int]
    changes: list[int]


def _get_compaction_span(batch: int) -> int:
    """Return the number of batches to compact once ``batch`` is written, including itself."""
    span = 1
    while (batch + 1) % (span * _MERGE_BATCHES) == 0:
        span *= _MERGE_BATCHES
    return span


class KeyedTable(ABC):
    """A merge-on-read table: the latest snapshot in ``snapshots/`` plus later ``changes/``.

    Consecutive change batches are compacted into ``merged/``, so small batches neither accumulate
    nor force a large snapshot to be rewritten. All directories are sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.keys = list(keys)
        self.snapshots = AppendTable(spark, f"{path}/snapshots", schema, keys)
        self.columns = self.snapshots.schema.names
        self.merged = AppendTable(spark, f"{path}/merged", self._change_schema(), keys)
        self.changes = AppendTable(
            spark, f"{path}/changes", self._change_schema(), keys
        )
        self._tiers = (self.snapshots, self.merged, self.changes)

    @abstractmethod
    def read(
        self, as_of: int = LATEST_NUMBER, key_filter: RowFilter = _identity
    ) -> DataFrame:
        """Read one row per key at batch ``as_of``, applying ``key_filter`` before the merge."""

    @abstractmethod
    def _net_changes(
        self, manifest: _TableManifest, key_filter: RowFilter = _identity
    ) -> DataFrame:
        """Consolidate the changes since the snapshot into at most one change per key."""

    def last_batch(self, as_of: int = LATEST_NUMBER) -> int:
        """Return the last committed batch ID up to ``as_of``, or -1 if there is none."""
        return max(
            (batch_id for ids in self._parts(as_of) for batch_id in ids), default=-1
        )

    def size_in_bytes(self, as_of: int = LATEST_NUMBER) -> int:
        """Return the size of a full table scan at batch ``as_of``."""
        return sum(map(AppendTable.size_in_bytes, self._tiers, self._parts(as_of)))

    def compact(self, as_of: int) -> None:
        """Write a snapshot at batch ``as_of`` so that later reads skip older directories."""
        self.snapshots.append(self.read(as_of), as_of)

    def superseded(self, as_of: int) -> Iterator[tuple[NumberedFolders, int]]:
        """Yield the directories no longer needed for reads at batch ``as_of`` or later."""
        for tier, active in zip(self._tiers, self._parts(as_of)):
            yield from (
                (tier.batches, n)
                for n in tier.batches.numbers(as_of)
                if n not in active
            )

    def _change_schema(self) -> StructType:
        return self.snapshots.schema

    def _parts(self, as_of: int) -> _TableManifest:
        snapshots, merged, changes = (
            tier.batches.numbers(as_of) for tier in self._tiers
        )
        manifest = _TableManifest(snapshots[-1:], [], [])
        snapshot_id = max(snapshots, default=-1)
        for batch_id in sorted({*merged, *changes}, reverse=True):
            if snapshot_id < batch_id <= as_of and batch_id in merged:
                manifest.merged.append(batch_id)
                as_of = batch_id - _get_compaction_span(batch_id)
            elif snapshot_id < batch_id <= as_of:
                manifest.changes.append(batch_id)
        return manifest

    def _pending(self, manifest: _TableManifest, numbered: bool = False) -> DataFrame:
        rows = self.changes.read_batches(manifest.changes, numbered)
        if manifest.merged:
            rows = rows.unionByName(self.merged.read_batches(manifest.merged, numbered))
        return rows

    def _apply(self, rows: DataFrame, batch: int) -> DataFrame:
        committed = self.changes.append(rows, batch)
        if _get_compaction_span(batch) > 1 and (manifest := self._parts(batch)).changes:
            max_size = (1 + _SNAPSHOT_SIZE_RATIO) * self.snapshots.size_in_bytes(
                manifest.snapshots
            )
            if self.size_in_bytes(batch) > max_size:
                self.compact(batch)
            else:
                self.merged.append(
                    self._net_changes(self._last_run(manifest, batch)), batch
                )
        return committed

    @staticmethod
    def _last_run(manifest: _TableManifest, batch: int) -> _TableManifest:
        cutoff = batch - _get_compaction_span(batch)
        return _TableManifest(
            [], *([n for n in ids if n > cutoff] for ids in manifest[1:])
        )


class NetTable(KeyedTable):
    """Job state stored as signed rows, with ``weight`` and all value columns summed per key."""

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Add signed rows as ``batch`` and return the committed rows.

        Earlier batches will not be retried, so directories that this run created and only those
        batches need are deleted.
        """
        for directories, batch_id in self.superseded(batch - 1):
            directories.remove_own(batch_id)
        return self._apply(rows, batch)

    def signed_rows(
        self, as_of: int = LATEST_NUMBER, key_filter: RowFilter = _identity
    ) -> DataFrame:
        """Return the unaggregated signed rows, for callers that do their own aggregation."""
        manifest = self._parts(as_of)
        rows = self._pending(manifest)
        if manifest.snapshots:
            rows = rows.unionByName(self.snapshots.read_batches(manifest.snapshots))
        return key_filter(rows) if any(manifest) else rows

    def read(
        self, as_of: int = LATEST_NUMBER, key_filter: RowFilter = _identity
    ) -> DataFrame:
        return self._net(self.signed_rows(as_of, key_filter))

    def _net_changes(
        self, manifest: _TableManifest, key_filter: RowFilter = _identity
    ) -> DataFrame:
        return self._net(key_filter(self._pending(manifest)))

    def _net(self, rows: DataFrame) -> DataFrame:
        return net(
            rows, self.keys, [c for c in self.columns if c not in (*self.keys, WEIGHT)]
        )


class UpsertTable(KeyedTable):
    """A table of the latest row per key. Its ``changes/`` also serve as a per-batch change feed."""

    def merge(self, rows: DataFrame, batch: int) -> DataFrame:
        """Merge ``rows`` (at most one per key) as ``batch`` and return the committed rows.

        A row whose ``action`` is ``delete`` removes its key. Any other action is an upsert.
        """
        return self._apply(rows, batch)

    def replace(self, rows: DataFrame, batch: int, key_filter: RowFilter) -> DataFrame:
        """Replace the stored rows matching ``key_filter`` with ``rows`` in a single ``merge``."""
        deletes = self.read(batch - 1, key_filter).join(rows, self.keys, "left_anti")
        upserts = rows.selectExpr(*self.columns, "'upsert' AS action")
        return self.merge(
            upserts.unionByName(deletes.selectExpr("*", "'delete' AS action")), batch
        )

    def read(
        self, as_of: int = LATEST_NUMBER, key_filter: RowFilter = _identity
    ) -> DataFrame:
        manifest = self._parts(as_of)
        snapshot = self.snapshots.read_batches(manifest.snapshots)
        if not manifest.merged and not manifest.changes:
            return key_filter(snapshot) if manifest.snapshots else snapshot
        changes = self._net_changes(manifest, key_filter)
        upserts = changes.filter("action != 'delete'").selectExpr(*self.columns)
        if not manifest.snapshots:
            return upserts
        return upserts.unionByName(
            key_filter(snapshot).join(changes, self.keys, "left_anti")
        )

    def _change_schema(self) -> StructType:
        return StructType([*self.snapshots.schema.fields, _ACTION_FIELD])

    def _net_changes(
        self, manifest: _TableManifest, key_filter: RowFilter = _identity
    ) -> DataFrame:
        if len(manifest.merged + manifest.changes) == 1:
            return key_filter(self._pending(manifest))
        value_columns = [
            name for name in self.changes.schema.names if name not in self.keys
        ]
        latest = (F.expr(f"max_by({name}, batch) AS {name}") for name in value_columns)
        return (
            key_filter(self._pending(manifest, numbered=True))
            .groupBy(*self.keys)
            .agg(*latest)
        )
