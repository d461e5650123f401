"""Runs one corpus job over a folder of tables and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from facetwise.llm.jobs import JOBS
from facetwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m facetwise.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables of the job as NAME.parquet",
    )
    parser.add_argument(
        "--save",
        required=True,
        metavar="FOLDER",
        help="write the result to this new folder",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.master), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
