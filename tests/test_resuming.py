"""Test that incremental job results do not depend on batch boundaries or crash points."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path
from random import Random

import pytest

from livetally.catalog import INCREMENTAL_JOBS, QUERIES
from livetally.model import RELATIONS
from livetally.settings import LOOKUP_RATIO
from livetally.storage.folders import NumberedFolders
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql_definition,
    run_cases_concurrently,
    new_session_with_settings,
    write_tables,
)

NUM_PARTS = 3
MAX_COMMITS_PER_BATCH = 20

JOBS = [job.__name__ for job in INCREMENTAL_JOBS]

# These jobs take a different code path when all records arrive in order.
ORDERED_JOBS = [
    "duplicate_order_alerts",
    "order_revenue_daily_merge",
    "order_revenue_liveness_job",
    "order_revenue_resume_job",
    "order_revenue_strict_stream",
    "revenue_movement_stream",
]


class Crash(Exception):
    pass


def _split_inputs(in_order: bool) -> list[dict[str, list[dict]]]:
    """Split the logs and feeds into parts. Each log part also duplicates some earlier records.

    Unless ``in_order`` is set, every day and every delivery is spread across all parts.
    """
    rng = Random(5)
    tables = generate_edge_case_tables(seed=2)
    parts = [
        {name: [] for r in RELATIONS for name in (r.log, r.feed)}
        for _ in range(NUM_PARTS)
    ]
    for relation in RELATIONS:
        for line in tables[relation.feed]:
            part = line["delivery"] // 5 if in_order else rng.randrange(NUM_PARTS)
            parts[part][relation.feed].append(line)
        days = sorted({record["arrived_at"].date() for record in tables[relation.log]})
        for record in tables[relation.log]:
            part = (
                days.index(record["arrived_at"].date())
                if in_order
                else rng.randrange(NUM_PARTS)
            )
            parts[part][relation.log].append(record)
            if rng.random() < 0.2:
                parts[rng.randrange(part, NUM_PARTS)][relation.log].append(record)
    return parts


@pytest.fixture(scope="module")
def crashing():
    """Yield a set of directories under which each commit fails once, after writing its files."""
    crash_dirs, failed_targets = set(), set()
    original_commit = NumberedFolders.commit

    def flaky_commit(self, number, write):
        def write_and_fail(staging_dir):
            write(staging_dir)
            target = self.folder(number)
            if target.startswith(tuple(crash_dirs)) and target not in failed_targets:
                failed_targets.add(target)
                raise Crash(target)

        return original_commit(self, number, write_and_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(NumberedFolders, "commit", flaky_commit)
        yield crash_dirs


@pytest.fixture(scope="module")
def resumed_runs(request, spark, as_if_large, crashing, tmp_path_factory):
    root = tmp_path_factory.mktemp("resuming")

    def run_incrementally(name: str) -> None:
        job = QUERIES[name]
        output_dir = f"{root}/{name}/output"
        first_part, second_part, third_part = _split_inputs(in_order=False)

        def run_and_verify(session, tables_dir):
            result_df = job(session, tables_dir, output_dir)
            reference_query = job
            if name == "order_revenue_resume_job":
                # This job's first run finishes before the later parts arrive.
                result_df = result_df.filter("run_no = 2").drop("run_no")
                reference_query = QUERIES["order_revenue_stream_job"]
            assert_matches_sql_definition(result_df, reference_query, tables_dir)

        run_and_verify(spark, write_tables(root / name, first_part))

        tables_dir = write_tables(root / name, second_part)
        crashing.add(output_dir)
        with pytest.raises(Crash):
            run_and_verify(spark, tables_dir)
        for _ in range(MAX_COMMITS_PER_BATCH):
            with suppress(Crash):
                run_and_verify(spark, tables_dir)
                break
        else:
            pytest.fail("the job never got through its batch")
        crashing.remove(output_dir)

        run_and_verify(as_if_large, write_tables(root / name, third_part))

        output_files = set(Path(output_dir).rglob("part-*"))
        run_and_verify(spark, tables_dir)
        assert set(Path(output_dir).rglob("part-*")) == output_files

    yield from run_cases_concurrently(request, run_incrementally)


@pytest.mark.parametrize("name", JOBS)
def test_job_resumes_after_stops_and_crashes(request, resumed_runs, name):
    resumed_runs[request.node.name].result()


@pytest.fixture(scope="module")
def runs_in_order(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("in-order")
    session = new_session_with_settings(spark, {LOOKUP_RATIO.key: 0})

    def run_incrementally(name: str) -> None:
        for part in [*_split_inputs(in_order=True), {}]:
            tables_dir = write_tables(root / name, part)
            result_df = QUERIES[name](session, tables_dir, f"{root}/{name}/output")
            assert_matches_sql_definition(result_df, QUERIES[name], tables_dir)

    yield from run_cases_concurrently(request, run_incrementally)


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_job_processes_in_order_input_and_rerun_is_idempotent(
    request, runs_in_order, name
):
    runs_in_order[request.node.name].result()
