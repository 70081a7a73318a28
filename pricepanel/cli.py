"""Run a job from the command line and save its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs import JOBS
from pricepanel.plans.shared.publishing import full_refresh
from pricepanel.session import build_session
from pricepanel.sources.inputs import Source
from pricepanel.sources.loads import Delivery


def run_job(
    spark: SparkSession,
    name: str,
    source: Source,
    output: str,
    database: str | None = None,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Run a job, saving its result under the job name unless it writes its own tables.

    If ``database`` is given, the results are published as catalog tables in that database.
    """
    job = JOBS[name]
    job_params = inspect.signature(job).parameters
    options = {"delivery": delivery} if delivery != Delivery() else {}
    if database and "output" in job_params:
        options["database"] = database
    if unsupported := sorted(options.keys() - job_params.keys()):
        raise ValueError(f"{name} takes no {' and no '.join(unsupported)}")
    if "output" in job_params:
        return job(spark, source, output, **options)
    return full_refresh(spark, output, name, lambda: job(spark, source), database)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and print the first rows of its result."""
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="pricepanel",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--database", help="catalog database in which to publish the results"
    )
    parser.add_argument(
        "--delivery", type=int, help="number of the one load that the input holds"
    )
    parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of arrival to read"
    )
    parser.add_argument(
        "--show", type=int, default=10, help="rows to print (default: 10)"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricepanel").setLevel(logging.INFO)
    delivery = Delivery(args.delivery, args.since)
    result = run_job(
        build_session(), args.job, args.input, args.output, args.database, delivery
    )
    if args.show:
        result.show(args.show)
