"""CLI entry point. Run with ``python -m viewtally.llm <report> --data-dir ...`` or through ``spark-submit``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from viewtally.llm.queries import REPORTS
from viewtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and either show the result or write it as Parquet."""
    parser = ArgumentParser(
        prog="python -m viewtally.llm", description="Reports on a corpus of documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument("--output", help="a new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    result = args.report(build_session(args.report.__name__), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
