"""A foreign-key join replayed change by change.

Each pair of a parent change and a child change takes effect at the later of the two. Enumerating
those pairs would cost O(parents * children) per key. Instead, both sides are unioned into one
sequence per key, where running sums give the other side's state at each change. The cost is then
proportional to the size of the input and the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from livetally.operators.changelog import WEIGHT, union_all
from livetally.operators.joins import span_join
from livetally.operators.lookup import KeySet
from livetally.operators.sequences import Sequences
from livetally.storage.scratch import materialize

# A key's changes are range-joined in blocks of at most this many changes from each side.
_PARENTS_PER_BLOCK = 64
_CHILDREN_PER_BLOCK = 16_384

# Each key has two logical clocks. The epoch advances on every parent change. The tick advances on
# every change, scaled so that either side alone can fill a block.
_CLOCK_INCREMENTS = {
    "epoch": "int(is_parent)",
    "tick": f"if(is_parent, {_CHILDREN_PER_BLOCK // _PARENTS_PER_BLOCK}, 1)",
}
_BLOCK_SIZES = {"epoch": _PARENTS_PER_BLOCK, "tick": _CHILDREN_PER_BLOCK}


class JoinTimeline:
    """Signed parent and child changes with the integer join key ``key``, applied in ``order``.

    A parent's *version* is the value of its ``parent_columns``, and a child is identified by its
    ``child_columns``. Rows of one key may tie in ``order`` only if they are different versions.
    ``amounts`` are the child columns to sum.
    """

    def __init__(
        self,
        parents: DataFrame,
        children: DataFrame,
        key: str,
        order: Sequence[str],
        parent_columns: Sequence[str] = (),
        child_columns: Sequence[str] = (),
        amounts: Sequence[str] = (),
    ):
        self.key = key
        self.order = list(order)
        self.parent_columns = list(parent_columns)
        self.child_columns = list(child_columns)
        self.sums = [WEIGHT, *amounts]
        self._parents = parents.selectExpr(
            key, *order, *parent_columns, WEIGHT, "true AS is_parent"
        )
        self._children = children.selectExpr(
            key, *order, *child_columns, *self.sums, "false AS is_parent"
        )

    def effects(self) -> DataFrame:
        """Return the weight and amount deltas that each change contributes to its key's join.

        Every parent change has a row. A child change whose parent never arrives may be omitted.
        """
        return self._by_key.selectExpr(
            self.key,
            *self.order,
            *(
                f"if(is_parent, {WEIGHT} * held_{name}, {name} * parent_weight) AS {name}"
                for name in self.sums
            ),
        )

    def running_totals(self) -> DataFrame:
        """Return each parent version's running totals at every change that affects it.

        ``weight`` and the amounts are the totals after the change, and the ``<name>_change``
        columns are the deltas.
        """
        has_changed = " OR ".join(f"{name}_change != 0" for name in self.sums)
        return self._totals(self._stored()).filter(has_changed)

    def sign_changes(self) -> DataFrame:
        """Return the ``running_totals`` where a version's weight changes sign (-1, 0 or 1)."""
        sign_changed = f"sign(held_{WEIGHT}) != sign(held_{WEIGHT} - {WEIGHT})"
        totals = self._totals(self._stored(f"is_parent OR {sign_changed}"))
        return totals.filter(f"sign({WEIGHT}) != sign({WEIGHT} - {WEIGHT}_change)")

    def switches(self) -> DataFrame:
        """Return the ``running_totals`` where a version's weight starts or stops being positive."""
        return self.sign_changes().filter(
            f"({WEIGHT} > 0) != ({WEIGHT} - {WEIGHT}_change > 0)"
        )

    def joined_changes(self) -> DataFrame:
        """Return the join's change log: a signed row for each joined row inserted or retracted."""
        changes = self._stored()
        columns = [self.key, *self.order, *self.parent_columns, *self.child_columns]
        columns.append(f"{WEIGHT} * balance AS {WEIGHT}")
        parent_deltas = self._parents_with_held_children(changes).selectExpr(*columns)
        return parent_deltas.unionByName(
            self._children_with_versions(changes).selectExpr(*columns)
        )

    @cached_property
    def _changes(self) -> DataFrame:
        children = KeySet(self._parents.select(self.key)).thin_out(
            self._children, self.key
        )
        return union_all([self._parents, children])

    @cached_property
    def _sequences(self) -> Sequences:
        return Sequences.of(
            self._changes, [self.key], [*self.order, *self.parent_columns]
        )

    @cached_property
    def _by_key(self) -> DataFrame:
        """Each change with its key's logical clocks and running sums."""
        child_sums = {f"held_{name}": f"if(is_parent, 0, {name})" for name in self.sums}
        return self._sequences.scan(
            self._changes,
            running={
                **_CLOCK_INCREMENTS,
                "parent_weight": f"if(is_parent, {WEIGHT}, 0)",
                **child_sums,
            },
            totals={
                f"last_{clock}": increment
                for clock, increment in _CLOCK_INCREMENTS.items()
            },
        )

    def _stored(self, predicate: str = "true") -> DataFrame:
        """Filter and materialize ``_by_key`` for reuse, dropping keys that never have a parent."""
        return materialize(self._by_key.filter(f"last_epoch > 0 AND ({predicate})"))

    def _totals(self, changes: DataFrame) -> DataFrame:
        """Multiply each version's balance by its key's child sums. A change affects one factor."""
        columns = [self.key, *self.order, *self.parent_columns]
        columns += [f"balance * held_{name} AS {name}" for name in self.sums]
        versions = self._with_balances(changes.filter("is_parent"), self.parent_columns)
        parent_totals = versions.selectExpr(
            *columns,
            *(f"{WEIGHT} * held_{name} AS {name}_change" for name in self.sums),
        )
        child_totals = self._children_with_versions(changes, versions).selectExpr(
            *columns, *(f"balance * {name} AS {name}_change" for name in self.sums)
        )
        return parent_totals.unionByName(child_totals)

    def _with_balances(
        self, changes: DataFrame, id_columns: Sequence[str]
    ) -> DataFrame:
        """Add the running weight and the next change's clocks, per key and ``id_columns``."""
        return self._sequences.refine(changes, id_columns).scan(
            changes,
            running={"balance": WEIGHT},
            following={f"next_{clock}": clock for clock in _CLOCK_INCREMENTS},
        )

    def _with_held(
        self,
        changes: DataFrame,
        balances: DataFrame,
        id_columns: Sequence[str],
        clock: str,
    ) -> DataFrame:
        """Range-join each change to the other side's rows with a nonzero ``balance`` at that time."""
        spans = balances.filter("balance != 0").selectExpr(
            self.key,
            *id_columns,
            "balance",
            f"{clock} + 1 AS held_from",
            f"coalesce(next_{clock}, last_{clock}) AS held_to",
        )
        points = changes.drop(*id_columns)
        return span_join(
            spans,
            points,
            [self.key],
            "held_from",
            "held_to",
            clock,
            _BLOCK_SIZES[clock],
        )

    def _children_with_versions(
        self, changes: DataFrame, versions: DataFrame | None = None
    ) -> DataFrame:
        children = changes.filter("NOT is_parent")
        if not self.parent_columns:
            return children.withColumnRenamed("parent_weight", "balance").filter(
                "balance != 0"
            )
        if versions is None:
            versions = self._with_balances(
                changes.filter("is_parent"), self.parent_columns
            )
        return self._with_held(children, versions, self.parent_columns, "tick")

    def _parents_with_held_children(self, changes: DataFrame) -> DataFrame:
        children = changes.filter("NOT is_parent AND epoch < last_epoch")
        balances = self._with_balances(children, self.child_columns)
        return self._with_held(
            changes.filter("is_parent"), balances, self.child_columns, "epoch"
        )
