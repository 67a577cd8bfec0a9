"""Tuning settings read from the Spark session config. None of them affects results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs below this size skip hot key sampling and pre-join filtering.
SMALL_BYTES = Setting("spark.livetally.smallBytes", 4 << 20)

# Target rows per slice when splitting a hot key for ordered processing.
SLICE_ROWS = Setting("spark.livetally.sliceRows", 16_384)

# Maximum number of keys a lookup pushes down to the scan. Larger key sets use a join.
MAX_LISTED_KEYS = Setting("spark.livetally.maxListedKeys", 8192)

# Maximum number of keys a lookup broadcasts. Larger key sets use a shuffle.
MAX_BROADCAST_KEYS = Setting("spark.livetally.maxBroadcastKeys", 2_000_000)

# Stored orders are looked up by key once they are this many times the size of a batch's changes.
# Below that ratio the batch touches much of the state, so a full scan is cheaper.
LOOKUP_RATIO = Setting("spark.livetally.lookupRatio", 16)

# Approximate bytes read from each input per micro-batch; 0 reads all available data.
BATCH_BYTES = Setting("spark.livetally.batchBytes", 0)

# Interval at which a stream polls for new files until stopped; with 0 it exits once caught up.
POLL_SECONDS = Setting("spark.livetally.pollSeconds", 0)
