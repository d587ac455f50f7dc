"""The command line: settle or watch a folder of reports, verify sheets, or run a query."""

import argparse
import inspect
import math
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from haulpay import queries
from haulpay.operators.report_tables import resolve_aliases
from haulpay.plans.settle import export_csv, export_sheets, settle_report_folder
from haulpay.rules import STANDARD_POLICY, Policy
from haulpay.schemas import TABLE_SCHEMAS
from haulpay.session import build_session
from haulpay.sources.datasets import load_rules, stage
from haulpay.sources.discovery import DEFAULT_CACHE_TTL
from haulpay.sources.filesystem import literal_path
from haulpay.sources.publication import publish_dataset
from haulpay.sources.report_sheets import verify_report_sheets
from haulpay.standard_rules import build_standard_rules
from haulpay.streaming.reports import settle_report_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit``."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(build_session(), arguments)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``haulpay.queries``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            if is_public and "data_dir" in inspect.signature(function).parameters:
                queries_by_name[name] = function
    return queries_by_name


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument("reports", help="folder of HTML trip reports")
    job_parser.add_argument("output", help="folder for the results")
    job_parser.add_argument(
        "--fuel-price",
        type=price,
        default=STANDARD_POLICY.fuel_price,
        help="baht per litre (default: %(default)s)",
    )
    job_parser.add_argument(
        "--file-prices",
        help="CSV with the header report_id,fuel_price, for files that have a price of their own",
    )
    job_parser.add_argument(
        "--aliases",
        help="CSV with the header alias_id,header,alias_for: other names for headers",
    )
    job_parser.add_argument(
        "--skip",
        help="regular expression for names that are only audited, such as partial uploads",
    )
    rules_group = job_parser.add_mutually_exclusive_group()
    rules_group.add_argument(
        "--rules", help="folder with the three rule tables as Parquet"
    )
    rules_group.add_argument(
        "--entitlements",
        help="CSV with the header entry_id,driver,amount, to use with the standard fleet and rates",
    )

    parser = argparse.ArgumentParser(prog="haulpay", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    settle = subparsers.add_parser(
        "settle", parents=[job_parser], help="settle all reports in a folder"
    )
    settle.add_argument(
        "--csv", action="store_true", help="also write both sheets as CSV"
    )
    settle.add_argument(
        "--sheets", action="store_true", help="also write CSV files per report"
    )
    settle.add_argument(
        "--archive", help="folder for replaced results (default: in the output)"
    )
    settle.set_defaults(run=_settle)
    verify = subparsers.add_parser(
        "verify", help="fail if a report's sheet was changed or lost"
    )
    verify.add_argument("output", help="folder that was settled with --sheets")
    verify.set_defaults(run=_verify)
    watch = subparsers.add_parser(
        "watch", parents=[job_parser], help="settle reports not yet settled"
    )
    watch.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    watch.add_argument(
        "--relist-hours",
        type=float,
        default=DEFAULT_CACHE_TTL / timedelta(hours=1),
        help="list even an unchanged folder again after this long (default: %(default)s)",
    )
    watch.set_defaults(run=_watch)
    query = subparsers.add_parser(
        "query", help="run a ready-made query and write its result"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data", help="folder of Parquet tables")
    query.add_argument(
        "output", help="folder for the result and whatever else the job writes"
    )
    query.set_defaults(run=_query)
    return parser


def price(text: str) -> float:
    """Parse a finite number. Invalid input raises instead of falling back to the default price."""
    if not math.isfinite(value := float(text)):
        raise ValueError(text)
    return value


def _read_csv(spark: SparkSession, path: str | None, schema: str) -> DataFrame | None:
    reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    )
    return reader.csv(literal_path(path), schema) if path else None


def _build_job_options(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    policy = Policy(fuel_price=arguments.fuel_price)
    if arguments.rules:
        rules = load_rules(spark, arguments.rules, policy)
    else:
        entitlements = _read_csv(
            spark, arguments.entitlements, TABLE_SCHEMAS["entitlements"]
        )
        rules = build_standard_rules(spark, entitlements, policy)
    if arguments.aliases:
        aliases_df = _read_csv(
            spark, arguments.aliases, TABLE_SCHEMAS["header_aliases"]
        )
        rules = replace(rules, header_aliases=resolve_aliases(aliases_df))
    prices = _read_csv(
        spark, arguments.file_prices, "report_id string, fuel_price string"
    )
    return {"rules": rules, "fuel_prices": prices, "skip": arguments.skip}


def _settle(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _build_job_options(spark, arguments)
    options["exports"] = [export_csv] * arguments.csv + [
        export_sheets
    ] * arguments.sheets
    options["archive"] = arguments.archive
    settlement = settle_report_folder(
        spark, arguments.reports, arguments.output, **options
    )
    settlement.file_audit.groupBy("status").count().show()


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    results = stage(verify_report_sheets(spark, arguments.output))
    results.groupBy("status").count().show()
    if not (failures := results.filter("status IN ('changed', 'missing')")).isEmpty():
        failures.show(truncate=False)
        raise SystemExit(
            "some sheets are not as published; settle again to restore them"
        )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _build_job_options(spark, arguments)
    options["trust"] = timedelta(hours=arguments.relist_hours)
    job = settle_report_stream(spark, arguments.reports, arguments.output, **options)
    job.start(arguments.every).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = query(
        spark,
        arguments.data,
        **({"output": arguments.output} if accepts_output else {}),
    )
    publish_dataset(result, arguments.output, arguments.name)
