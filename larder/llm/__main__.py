"""Run one corpus operator over a directory of tables, and print or save its report."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from larder.llm import queries
from larder.session import build_session

REPORTS = (
    queries.license_scan,
    queries.quality_rules,
    queries.url_filter,
    queries.bpe_round_trip,
    queries.jaccard_join,
    queries.toxicity_scores,
    queries.line_dedup,
    queries.exact_dedup,
    queries.best_fit_packing,
    queries.secret_scan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(prog="python -m larder.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        command = commands.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        command.set_defaults(report=report)
        command.add_argument("--input", required=True, help="folder of Parquet tables")
        command.add_argument(
            "--save",
            help="write the report to this new Parquet folder instead of printing its start",
        )
    arguments = parser.parse_args(argv)
    result = arguments.report(build_session(), arguments.input)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
