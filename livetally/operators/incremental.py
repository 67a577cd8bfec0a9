"""Incremental operators that process one batch of changes at a time and store state in tables.

State is stored as net rows: a delete cancels its insert, so state size scales with the live data
rather than the history. Each batch is pre-aggregated and reads only the state for its own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.operators.changelog import (
    WEIGHT,
    get_latest_records,
    negate_changes,
    net,
    sum_by,
)
from livetally.operators.joins import skew_join, live_join
from livetally.operators.lookup import KeySet, RowFilter
from livetally.session import run_concurrently
from livetally.storage.job_folder import Batch
from livetally.storage.scratch import materialize
from livetally.storage.tables import NetTable, UpsertTable


def join_changes(
    parents: DataFrame,
    children: DataFrame,
    on: Mapping[str, str],
    batch: Batch,
    name: str,
) -> DataFrame:
    """Return the join delta, as signed rows, for a batch of net parent and child changes.

    Child changes are joined to the current parents, and parent changes to the children stored by
    earlier batches. ``on`` must have one integer join key, and ``name`` prefixes the state tables.
    """
    ((parent_key, child_key),) = on.items()

    def get_state_table(side: str, df: DataFrame, key: str) -> NetTable:
        value_cols = [column for column in df.columns if column not in (key, WEIGHT)]
        return batch.folder.state(f"{name}_{side}", df.schema, [key, *value_cols])

    parent_state = get_state_table("parents", parents, parent_key)
    child_state = get_state_table("children", children, child_key)
    parents, children = run_concurrently(
        batch.folder.spark,
        [
            partial(parent_state.add, parents, batch.number),
            partial(child_state.add, children, batch.number),
        ],
    )
    if parent_state.last_batch(batch.previous) < 0:
        return live_join(parents, children, on)

    parent_filter = KeySet(children.select(child_key)).at_least(parent_key)
    child_filter = KeySet(parents.select(parent_key)).at_least(child_key)
    current_parents = parent_state.read(batch.number, parent_filter)
    prior_children = child_state.read(batch.previous, child_filter)
    joined = live_join(current_parents, children, on).unionByName(
        live_join(parents, prior_children, on)
    )
    return net(joined, [column for column in joined.columns if column != WEIGHT])


class StoredSet:
    """A job's persistent set of rows with the schema of ``template_df``, identified by ``keys``.

    The first key column may be heavily skewed, so rows are stored and looked up by that column and
    then by a hash of the full key.
    """

    def __init__(
        self, batch: Batch, name: str, template_df: DataFrame, keys: Sequence[str]
    ):
        self._batch = batch
        self._identity = list(keys)
        self._digest = f"xxhash64({', '.join(keys)}) AS digest"
        other_cols = [
            column for column in template_df.columns if column not in (keys[0], WEIGHT)
        ]
        schema = template_df.selectExpr("*", self._digest).schema
        self.table = batch.folder.state(
            f"held_{name}", schema, [keys[0], "digest", *other_cols]
        )

    def members_like(self, records: DataFrame) -> DataFrame:
        """Return the rows stored before this batch whose key appears in ``records``."""
        key = self._identity[0]
        key_filter = KeySet(records.select(key)).at_least(key)
        digest_filter = KeySet(records.selectExpr(self._digest)).at_least("digest")
        candidates = self.table.read(
            self._batch.previous, lambda df: digest_filter(key_filter(df))
        )
        lookup_keys = records.select(*self._identity).distinct()
        return candidates.drop("digest").join(lookup_keys, self._identity, "left_semi")

    def add(self, changes: DataFrame) -> DataFrame:
        """Store this batch's signed rows and return the net changes."""
        net_changes = net(changes.selectExpr("*", self._digest), self.table.keys)
        return self.table.add(net_changes, self._batch.number).drop("digest")


def set_changes(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    batch: Batch,
    name: str,
    value_cols: Sequence[str] = (),
    source: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Apply a batch of upserts and deletes to a stored set and return the delta as signed rows.

    A key is in the set, once, if its latest record by ``order`` is an insert, and takes its
    ``value_cols`` from that record. Reinserting an existing row or deleting a missing key is a no-op.

    The set keeps no tombstones, so it cannot tell whether a late record has been superseded.
    Late records are instead resolved against the records with the same key from ``source``.
    """
    columns = [*keys, *value_cols]
    required_cols = [*dict.fromkeys([*columns, *order]), WEIGHT]
    records = candidates = records.select(*required_cols)
    late_records = _track_late_records(records, order, batch, name) if source else None
    if late_records is not None:
        history = from_first_filter(late_records, order)(
            source().select(*required_cols)
        )
        join_keys = dict(zip(keys, keys))
        key_history = skew_join(
            late_records.select(*keys).distinct(), history, join_keys, "left_semi"
        )
        candidates = records.unionByName(key_history)
    upserts = get_latest_records(candidates, keys, order).filter(f"{WEIGHT} > 0")
    upserts = upserts.selectExpr(*columns, f"1L AS {WEIGHT}")
    stored_set = StoredSet(batch, name, upserts, keys)
    return stored_set.add(
        upserts.unionByName(negate_changes(stored_set.members_like(records)))
    )


def _track_late_records(
    records: DataFrame, order: Sequence[str], batch: Batch, name: str
) -> DataFrame | None:
    """Store the batch's high-water mark and return records behind an earlier mark, or None."""
    latest = (
        records.orderBy(*map(F.desc, order))
        .limit(1)
        .selectExpr(*order, f"1L AS {WEIGHT}")
    )
    high_water_marks = batch.folder.state(f"reached_{name}", latest.schema, order)
    high_water_marks.add(latest, batch.number)
    if high_water_marks.last_batch(batch.previous) < 0:
        return None
    late_records = _before_last_filter(
        high_water_marks.signed_rows(batch.previous), order
    )(records)
    return None if late_records.isEmpty() else late_records


def _before_last_filter(records: DataFrame, order: Sequence[str]) -> RowFilter:
    upper_bound = records.select(F.max(F.struct(*order))).scalar()
    return lambda df: df.filter(F.struct(*order) < upper_bound)


def from_first_filter(records: DataFrame, order: Sequence[str]) -> RowFilter:
    """Build a filter for rows at or after the earliest record, pruning the scan on ``order[0]``."""
    scan_start = records.select(F.min(order[0])).scalar()
    lower_bound = records.select(F.min(F.struct(*order))).scalar()
    return lambda df: df.filter(
        (F.col(order[0]) >= scan_start) & (F.struct(*order) >= lower_bound)
    )


def read_journal_after(
    records: DataFrame, journal: NetTable, order: Sequence[str], batch: Batch
) -> DataFrame:
    """Read prior batches from a journal sorted by ``order``, starting at the earliest of ``records``."""
    tail = journal.read(batch.previous, from_first_filter(records, order))
    return materialize(tail) if journal.last_batch(batch.previous) >= 0 else tail


class OutOfOrderRecords(NamedTuple):
    """A batch's ``late`` records, and the records from earlier batches that are ``ahead`` of any."""

    late: DataFrame
    ahead: DataFrame


def journal_records(
    records: DataFrame, order: Sequence[str], batch: Batch
) -> OutOfOrderRecords | None:
    """Append the batch's signed records to the journal and return out-of-order records, or None."""
    records = records.withColumn(WEIGHT, F.col(WEIGHT).cast("long"))
    other_cols = [
        column for column in records.columns if column not in (*order, WEIGHT)
    ]
    journal = batch.folder.state("journal", records.schema, [*order, *other_cols])
    journal.add(records, batch.number)
    tail = read_journal_after(records, journal, order, batch)
    return (
        None
        if tail.isEmpty()
        else OutOfOrderRecords(_before_last_filter(tail, order)(records), tail)
    )


def update_running_sums(
    deltas: DataFrame, totals: UpsertTable, batch: Batch, lookup: str
) -> DataFrame:
    """Return the sum of ``deltas`` and the stored ``totals`` for each key in ``deltas``.

    ``lookup`` is an integer SQL expression over the keys, used to look up the stored rows.
    """
    sum_cols = [column for column in deltas.columns if column not in totals.keys]
    prior_totals = totals.read(
        batch.previous, KeySet(deltas.selectExpr(lookup)).exactly(lookup)
    )
    return sum_by(
        deltas.unionByName(prior_totals.selectExpr(*deltas.columns)),
        totals.keys,
        sum_cols,
    )
