"""Data quality checks for change log errors that would distort downstream joins and aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.times import micros_between
from livetally.model import (
    CUSTOMER,
    FOREIGN_KEYS,
    ORDER,
    RELATIONS,
    ForeignKey,
    Relation,
)
from livetally.operators.changelog import (
    WEIGHT,
    get_live_rows,
    union_all,
    find_violations,
)
from livetally.operators.joins import skew_join
from livetally.operators.lookup import KeySet
from livetally.operators.sequences import Sequences
from livetally.session import run_concurrently
from livetally.sources.logs import ARRIVAL_ORDER, read_changes, source_column_expr
from livetally.storage.scratch import materialize


def changelog_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find rows with an invalid history: live more than once, or with more deletes than inserts."""

    def check_relation(relation: Relation) -> DataFrame:
        string_columns = ", ".join(f"string({name})" for name in relation.core)
        return find_violations(
            read_changes(spark, tables_dir, relation), relation.core
        ).selectExpr(
            source_column_expr(relation),
            f"concat_ws('|', {string_columns}) AS row_text",
            f"{relation.key} AS row_key",
            "n_inserts",
            "n_deletes",
            "net",
        )

    return union_all(map(check_relation, RELATIONS))


def _count_live_per_key(
    changes: DataFrame, relation: Relation, key: str, count_alias: str
) -> DataFrame:
    """Count live rows per ``parent_key``: distinct as ``count_alias`` and total as ``n_copies``."""
    groups = get_live_rows(changes, relation.core).groupBy(
        F.expr(f"{key} AS parent_key")
    )
    return groups.agg(
        F.expr(f"count(*) AS {count_alias}"), F.expr(f"sum({WEIGHT}) AS n_copies")
    )


def parent_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate live customer and order keys, which inflate revenue through join fan-out."""

    def check_relation(relation: Relation) -> DataFrame:
        changes = read_changes(spark, tables_dir, relation)
        key_counts = _count_live_per_key(changes, relation, relation.key, "n_versions")
        return key_counts.filter("n_copies > 1").selectExpr(
            source_column_expr(relation), "*"
        )

    return union_all(map(check_relation, (CUSTOMER, ORDER)))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find parent keys that have live child rows but were deleted or never inserted."""

    def check_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        parent, child, column = foreign_key
        versions = (
            read_changes(spark, tables_dir, parent)
            .groupBy(*parent.core)
            .agg(
                F.expr(f"sum({WEIGHT}) > 0 AS live"),
                F.expr(f"max({WEIGHT}) > 0 AS inserted"),
            )
        )
        parents = versions.groupBy(F.expr(f"{parent.key} AS parent_key")).agg(
            F.expr("any(live) AS live"), F.expr("any(inserted) AS inserted")
        )
        child_counts = _count_live_per_key(
            read_changes(spark, tables_dir, child), child, column, "n_rows"
        )
        orphans = child_counts.join(parents, "parent_key", "left").filter(
            "live IS NOT TRUE"
        )
        return orphans.selectExpr(
            source_column_expr(child),
            "parent_key",
            "if(inserted, 'deleted', 'never_inserted') AS reason",
            "n_rows",
            "n_copies",
        )

    return union_all(map(check_foreign_key, FOREIGN_KEYS))


def early_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count child records that arrived before their parent, with the longest wait per parent."""

    def check_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        parent, child, column = foreign_key
        inserts = read_changes(spark, tables_dir, parent, ["arrived_at"]).filter(
            f"{WEIGHT} > 0"
        )
        parents = inserts.groupBy(parent.key).agg(
            F.expr("min(arrived_at) AS parent_arrived_at")
        )
        children = read_changes(spark, tables_dir, child, ["arrived_at"])
        joined = skew_join(parents, children, {parent.key: column})
        max_wait_micros = micros_between("min(arrived_at)", "parent_arrived_at")
        return (
            joined.filter("arrived_at < parent_arrived_at")
            .groupBy(F.expr(f"{column} AS parent_key"), "parent_arrived_at")
            .agg(
                F.expr("count(*) AS n_early"),
                F.expr(f"{max_wait_micros} DIV 1000000 AS max_wait_seconds"),
            )
            .selectExpr(source_column_expr(child), "*")
        )

    return union_all(map(check_foreign_key, FOREIGN_KEYS))


def unmatched_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find deletes with no matching live row, and when a later insert offset each one, if any."""

    def check_relation(relation: Relation) -> DataFrame:
        changes = read_changes(spark, tables_dir, relation, ["arrived_at"])
        row_hash = f"xxhash64({', '.join(relation.core)})"
        deleted_hashes = KeySet(changes.filter(f"{WEIGHT} < 0").selectExpr(row_hash))
        changes = deleted_hashes.thin_out(changes, row_hash)
        row_sequences = Sequences.of(changes, relation.core, ARRIVAL_ORDER)
        balances = row_sequences.scan(changes, running={"balance": WEIGHT})
        # Each record moves the balance between "level" and "level" + 1. Transitions at a given
        # level alternate, so the one after a delete is the insert that offsets it.
        transitions = balances.selectExpr(
            "*", f"least(balance, balance - {WEIGHT}) AS level"
        )
        transitions = materialize(transitions.filter("level < 0"))
        paired = row_sequences.refine(transitions, ["level"]).scan(
            transitions, following={"settled_at": "arrived_at"}
        )
        return paired.filter(f"{WEIGHT} < 0").selectExpr(
            source_column_expr(relation),
            "change_id",
            "arrived_at",
            f"{relation.key} AS row_key",
            "balance",
            "settled_at",
        )

    return union_all(
        run_concurrently(
            spark, (partial(check_relation, relation) for relation in RELATIONS)
        )
    )
