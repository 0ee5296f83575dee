"""CLI for the corpus jobs: ``python -m postpulse.llm JOB --data IN --output OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from postpulse.llm import queries
from postpulse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(prog="postpulse.llm", description=queries.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            subparser.add_argument(
                "--data", required=True, help="the folder of the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(job=job)
    settings = parser.parse_args(argv)
    settings.job(build_session(settings.master), settings.data).write.parquet(
        settings.output
    )


if __name__ == "__main__":
    main()
