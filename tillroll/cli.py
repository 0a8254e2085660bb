"""Command-line interface to load or purge a store, merge deliveries, publish or export reports, and run SQL or jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.jobs import all_jobs
from tillroll.plans.loading.screening import InvalidDelivery
from tillroll.plans.loading.store import Store
from tillroll.plans.merging.purge import MINIMUM_AGE, purge_store, purge_warehouse
from tillroll.plans.merging.warehouse import DeliveryBatch, Warehouse
from tillroll.plans.reports.publishing import digest, export_all, publish_all
from tillroll.plans.reports.self_service import run_sql
from tillroll.session import build_session
from tillroll.sources.csv_delivery import CSV_OPTIONS, CsvDelivery
from tillroll.sources.results import ResultFolder
from tillroll.specs import TABLES

_MAX_DISPLAY_ROWS = 40
_LOAD_OPTIONS = (
    "strict",
    "keep_items",
    "rescue_dates",
    "lenient",
    "regional_dates",
    "loose_dates",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        result = arguments.command(arguments)
    except (InvalidDelivery, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
    if result is None:
        return
    if arguments.output is None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif arguments.format == "csv":
        result.write.options(
            **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).csv(arguments.output)
    else:
        result.write.parquet(arguments.output)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> DataFrame:
    job = all_jobs()[arguments.job]
    options = {"work_dir": arguments.work_dir} if arguments.work_dir else {}
    if options and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} keeps no tables and takes no --work-dir")
    return job(build_session(), arguments.data_dir, **options)


def _load(arguments: argparse.Namespace) -> DataFrame:
    options = {name: getattr(arguments, name) for name in _LOAD_OPTIONS}
    if arguments.numbered and (arguments.regional_dates or arguments.loose_dates):
        raise SystemExit(
            "--regional-dates and --loose-dates are for plain files, without line numbers"
        )
    store = Store(build_session(), arguments.store, **options)
    layout = arguments.numbered, not arguments.no_line_breaks, arguments.by_records
    store.load_missing(CsvDelivery(store.spark, arguments.source, *layout))
    return store.audit()


def _deliver(arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(build_session(), arguments.warehouse)
    if arguments.start_from:
        warehouse.create(Store(warehouse.spark, arguments.start_from))
    source = CsvDelivery(
        warehouse.spark,
        arguments.source,
        numbered=False,
        by_records=arguments.by_records,
    )
    warehouse.apply(
        DeliveryBatch.of_files(source, arguments.regional_dates, arguments.loose_dates)
    )
    return (
        warehouse.reports()
        .select("report", "place", "label", "total_sales")
        .orderBy("report", "place")
    )


def _purge(arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(build_session(), arguments.store)
    if warehouse.exists():
        return purge_warehouse(warehouse, arguments.min_age).where("purged")
    return purge_store(warehouse.spark, arguments.store, arguments.min_age).where(
        "purged"
    )


def _report(arguments: argparse.Namespace) -> DataFrame:
    spark = build_session()
    results = ResultFolder(spark, arguments.results)
    publish_all(Store(spark, arguments.store), results)
    return digest(results).orderBy("report", "place")


def _export(arguments: argparse.Namespace) -> DataFrame:
    exported = export_all(Store(build_session(), arguments.store), arguments.folder)
    return (
        exported.groupBy("report")
        .count()
        .withColumnRenamed("count", "rows")
        .orderBy("report")
    )


def _sql(arguments: argparse.Namespace) -> DataFrame:
    store = Store(build_session(), arguments.store)
    tables = {spec.name: store.table(spec).read() for spec in TABLES}
    return run_sql(store.spark, tables, arguments.text, dict(arguments.parameter))


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    output.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    files = argparse.ArgumentParser(add_help=False, parents=[output])
    files.add_argument(
        "--by-records",
        action="store_true",
        help="split large files although values hold line breaks",
    )
    files.add_argument(
        "--regional-dates",
        action="store_true",
        help="find each file's day-month order by a vote",
    )
    files.add_argument(
        "--loose-dates",
        action="store_true",
        help="the same, and read 25.7.24 or July 4th, 2024 9 PM",
    )

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[output], help="run a job on a data folder"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--work-dir", help="where the job keeps its tables, instead of a scratch folder"
    )
    run.set_defaults(command=_run)

    load = commands.add_parser(
        "load",
        parents=[files],
        help="load the tables that a store lacks from CSV files",
    )
    load.add_argument(
        "source", help="the folder with products.csv, transactions.csv and users.csv"
    )
    load.add_argument("store")
    layout = load.add_mutually_exclusive_group()
    layout.add_argument(
        "--numbered", action="store_true", help="each row starts with its line number"
    )
    layout.add_argument(
        "--lenient",
        action="store_true",
        help="pad short rows and set broken lines aside",
    )
    load.add_argument(
        "--rescue-dates",
        action="store_true",
        help="also read times such as 7/4/2024 or Jul 4, 2024",
    )
    load.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="values hold none, so large files can be split",
    )
    load.add_argument(
        "--strict", action="store_true", help="refuse a table with any invalid cell"
    )
    load.add_argument(
        "--keep-items",
        action="store_true",
        help="keep every item of a duplicated receipt",
    )
    load.set_defaults(command=_load)

    deliver = commands.add_parser(
        "deliver",
        parents=[files],
        help="merge CSV files into a warehouse and its reports",
    )
    deliver.add_argument(
        "source",
        help="the folder with any of products.csv, transactions.csv and users.csv",
    )
    deliver.add_argument("warehouse")
    deliver.add_argument(
        "--start-from", metavar="STORE", help="the store that a new warehouse begins as"
    )
    deliver.set_defaults(command=_deliver)

    purge = commands.add_parser(
        "purge", parents=[output], help="delete the accounts opened or used under age"
    )
    purge.add_argument(
        "store", help="a store, or a warehouse whose reports are then corrected too"
    )
    purge.add_argument("--min-age", type=int, default=MINIMUM_AGE)
    purge.set_defaults(command=_purge)

    report = commands.add_parser(
        "report", parents=[output], help="publish the headline reports of a store"
    )
    report.add_argument("store")
    report.add_argument("results")
    report.set_defaults(command=_report)

    export = commands.add_parser(
        "export", parents=[output], help="write the headline reports as plain CSV files"
    )
    export.add_argument("store")
    export.add_argument("folder")
    export.set_defaults(command=_export)

    sql = commands.add_parser(
        "sql", parents=[output], help="query a store's products, transactions and users"
    )
    sql.add_argument("store")
    sql.add_argument("text")
    sql.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    sql.set_defaults(command=_sql)
    return parser
