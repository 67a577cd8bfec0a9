"""Run a corpus operator on a directory of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from livetally.llm import queries
from livetally.session import build_session

_QUERIES = (
    queries.quality_classifier,
    queries.host_quality_rules,
    queries.url_verdicts,
    queries.license_scan,
    queries.simhash_near_dedup,
    queries.fingerprint_classes,
    queries.substring_dedup,
    queries.soft_domain_mixing,
    queries.best_fit_packing,
    queries.minimax_sharding,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="livetally.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="OPERATOR")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        command.add_argument("tables_dir", help="the folder that holds <table>.parquet")
        command.add_argument("output_dir", help="a new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.query.__name__), args.tables_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
