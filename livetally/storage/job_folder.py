"""The directory that stores an incremental job's checkpoints, state and outputs."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from livetally.storage.folders import HadoopPath
from livetally.storage.scratch import scratch_dir
from livetally.storage.tables import AppendTable, NetTable, UpsertTable

# Increment whenever the state format changes, so that older job directories are rejected.
_STATE_FORMAT_VERSION = 2


class JobDirectory:
    """A directory bound to one job and its ``parameters``; ``path`` defaults to scratch space.

    State contains only rows that passed the job's filters, so resuming with different parameters
    would produce incorrect totals and is rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, job: str, **parameters: object
    ):
        self.spark = spark
        self.job = job
        self.path = path or scratch_dir(spark, job)
        self._states: dict[str, NetTable] = {}
        metadata = {"job": job, "state_format": _STATE_FORMAT_VERSION, **parameters}
        self._bind(json.dumps(metadata, default=str, sort_keys=True))

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{name}", schema)

    def upsert_table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.path}/{name}", schema, keys)

    def state(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> NetTable:
        """Return a state table that is internal to the job."""
        if name not in self._states:
            self._states[name] = NetTable(
                self.spark, f"{self.path}/state/{name}", schema, keys
            )
        return self._states[name]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream.

        Without its checkpoint a stream restarts its batch IDs at 0, and the tables would treat new
        batches as retries. A lost checkpoint therefore raises ``FileNotFoundError``.
        """
        checkpoint = HadoopPath(self.spark, f"{self.path}/checkpoints/{stream_name}")
        start_marker = HadoopPath(self.spark, f"{self.path}/started/{stream_name}")
        if not start_marker.exists():
            checkpoint.make_folder()
            start_marker.write_text("")
        elif not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint.path} is gone; start over in a new output folder"
            )
        return checkpoint.path

    def _bind(self, metadata_json: str) -> None:
        metadata_file = HadoopPath(self.spark, f"{self.path}/job.json")
        if not metadata_file.exists():
            metadata_file.write_text(metadata_json)
        elif metadata_file.read_text() != metadata_json:
            raise ValueError(
                f"{self.path} belongs to {metadata_file.read_text()}, not to {metadata_json}"
            )


def find_obsolete_state_dirs(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the state directories that a job no longer needs, even for crash recovery.

    A run cleans up only the ones it created. The rest can be deleted at any time.
    """
    for name in sorted(HadoopPath(spark, f"{output_dir}/state").child_names()):
        table = NetTable(spark, f"{output_dir}/state/{name}", StructType(), keys=[])
        for directories, number in table.superseded(table.last_batch() - 1):
            yield directories.folder(number)


class Batch(NamedTuple):
    """One batch of an incremental job.

    A batch reads state as of ``previous`` and writes only directories with its own ``number``.
    Retrying after a crash at any point is therefore idempotent: only missing output is written.
    """

    folder: JobDirectory
    number: int

    @property
    def previous(self) -> int:
        return self.number - 1
