"""Command line: ``python -m metricframes <job> <data folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from metricframes.plans.catalog import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a built-in job and show its first rows or write the full result to Parquet."""
    jobs = all_jobs()
    job_help = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="metricframes",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", help="where a job that writes keeps its tables and files"
    )
    parser.add_argument(
        "--result", help="save the returned rows as a new Parquet table here"
    )
    args = parser.parse_args(argv)

    job, options = jobs[args.job], {}
    if args.output is not None:
        if "output_dir" not in inspect.signature(job).parameters:
            parser.error(
                f"{args.job} writes nothing itself; use --result to save its rows"
            )
        options["output_dir"] = args.output

    logging.basicConfig(format="%(message)s")
    logging.getLogger("metricframes").setLevel(logging.INFO)
    result = job(SparkSession.builder.getOrCreate(), args.data_dir, **options)
    if args.result is None:
        result.show()
    else:
        result.write.parquet(args.result)


if __name__ == "__main__":
    main()
