"""Run clinic jobs from the command line, also under spark-submit.

``run`` loads deliveries into a warehouse: validation, cleaning, exports, loads and the audit log.
``query`` runs one job of ``caremart.jobs`` and prints its result or writes it to a folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from caremart import jobs
from caremart.plans import etl
from caremart.plans.warehouse import Warehouse
from caremart.session import build_session, scratch_dir
from caremart.sources.csv import write_csv

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__ and not name.startswith("_")}


def parse_arguments(words: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="caremart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="load deliveries into a warehouse")
    run.add_argument("deliveries", help="folder with the tables patients, appointments and treatments")
    run.add_argument("warehouse", help="folder of the warehouse, made if it is new")
    run.add_argument("--run-dir", help="new folder for reports and exports; by default one under spark.checkpoint.dir")
    run.add_argument("--csv", action="store_true", help="deliveries are headered CSV files, not Parquet")
    run.add_argument("--no-line-breaks", action="store_true", help="no CSV cell holds a line break: share large files between tasks")
    query = commands.add_parser("query", help="run one job")
    query.add_argument("job", choices=sorted(JOBS), metavar="job", help="name of a function in caremart.jobs")
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with one Parquet table per name")
    source.add_argument("--warehouse", help="folder of a warehouse that run has loaded")
    query.add_argument("--out", help="write the result to this new folder as headered CSV")
    arguments = parser.parse_args(words)
    if arguments.command == "query" and arguments.warehouse and "source" not in inspect.signature(JOBS[arguments.job]).parameters:
        parser.error(f"{arguments.job} reads deliveries, not a warehouse")
    return arguments


def result_of(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.command == "query":
        return JOBS[arguments.job](spark, arguments.data or Warehouse(spark, arguments.warehouse))
    warehouse, run_dir = Warehouse(spark, arguments.warehouse), arguments.run_dir or scratch_dir(spark, "run")
    if arguments.csv:
        return etl.run_csv_deliveries(spark, arguments.deliveries, warehouse, run_dir, dt.datetime.now(),
                                      multiline=not arguments.no_line_breaks)
    return jobs.run_clinic_etl(spark, arguments.deliveries, warehouse, run_dir)


def main(words: Sequence[str] | None = None) -> None:
    arguments = parse_arguments(words)
    result = result_of(build_session(), arguments)
    if arguments.command == "query" and arguments.out:
        print(f"{write_csv(result, arguments.out)} rows")
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
