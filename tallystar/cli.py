"""The command line: the steps of a production schedule, each working on a warehouse folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallystar.plans import build, ingest, maintenance, pages, publication
from tallystar.plans.star import StarSchema
from tallystar.schema import CHANGE_SCHEMA, REPORT_SCHEMA, SELECTION_SCHEMA, to_ddl
from tallystar.session import create_session
from tallystar.sources import csv
from tallystar.sources.warehouse import Warehouse

DEFAULT_SHOW_ROWS = 25


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(create_session(), args.warehouse)
    args.run(warehouse, args).show(DEFAULT_SHOW_ROWS, truncate=60)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Convert CSV files into Parquet at export/records, replacing an earlier export."""
    schema = (
        csv.inferred_types(warehouse.spark, args.folder)
        if args.infer
        else REPORT_SCHEMA
    )
    exported = ingest.export_csv(warehouse.spark, args.folder, warehouse.root, schema)
    return exported.agg(count("*").alias("n_exported"))


def _import(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Append the CSV files that are not loaded yet to the raw table."""
    import_log = ingest.import_csv(args.folder, warehouse)
    counts = (
        F.sum(name).alias(name) for name in import_log.columns if name.startswith("n_")
    )
    return import_log.agg(count("*").alias("n_files"), *counts)


def _build(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Build, check and publish the star schema."""
    if args.reports:
        reports = warehouse.spark.read.parquet(args.reports)
    else:
        reports = warehouse.read(ingest.RAW_TABLE)
    flags = {name: getattr(args, name) for name in ("resume", "strict", "ignore_case")}
    build.build_star(reports, warehouse, **flags)
    return build.star_inventory(warehouse)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Merge a change log into the raw table and republish the star schema."""
    changes = warehouse.spark.read.schema(to_ddl(CHANGE_SCHEMA)).parquet(args.changes)
    return maintenance.refresh_star(warehouse, changes).filter("changed")


def _update(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Import new CSV files, merge a change log, and publish the star schema and page tables."""
    changes = warehouse.spark.read.schema(to_ddl(CHANGE_SCHEMA)).parquet(args.changes)
    maintenance.update_dashboard(warehouse, args.folder, changes)
    return warehouse.read("country_page").orderBy("rank_terror_attacks")


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Publish the stored star schema as plain Parquet and as catalog tables for other tools."""
    paths = publication.publish_star(
        StarSchema.load(warehouse), args.folder, args.database
    )
    return publication.published_rows(warehouse.spark, paths, args.database)


def _pages(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Publish the dashboard page tables from the stored star schema."""
    star = StarSchema.load(warehouse)
    selections = warehouse.spark.read.schema(to_ddl(SELECTION_SCHEMA)).parquet(
        args.selections
    )
    tables = (
        pages.global_page(star, selections)
        | pages.country_page(star)
        | pages.group_page(star)
    )
    return warehouse.publish(tables).read("global_page")


def _show(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the first rows of a stored table, in ascending order with nulls first."""
    table = warehouse.read(args.table)
    return table.orderBy(*(args.order_by or table.columns[:1]))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds the stored tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    export_cmd = add_command("export", _export)
    export_cmd.add_argument("folder", help="the folder with the CSV files")
    export_cmd.add_argument(
        "--infer", action="store_true", help="take the schema from the files"
    )
    add_command("import", _import).add_argument(
        "folder", help="the folder with the CSV files"
    )
    build_cmd = add_command("build", _build)
    build_cmd.add_argument(
        "--reports", help="Parquet reports to use instead of the raw table"
    )
    build_cmd.add_argument(
        "--resume", action="store_true", help="finish an interrupted build"
    )
    build_cmd.add_argument(
        "--strict", action="store_true", help="refuse to publish broken keys"
    )
    build_cmd.add_argument(
        "--ignore-case", action="store_true", help="and trailing spaces too"
    )
    update_cmd = add_command("update", _update)
    update_cmd.add_argument("folder", help="the folder with the CSV files")
    update_cmd.add_argument("changes", help="the change log, as Parquet")
    publish_cmd = add_command("publish", _publish)
    publish_cmd.add_argument(
        "folder", help="the folder in which star/<table> is written"
    )
    publish_cmd.add_argument(
        "--database", default="tallystar", help="where to name the tables"
    )
    add_command("refresh", _refresh).add_argument(
        "changes", help="the change log, as Parquet"
    )
    add_command("pages", _pages).add_argument(
        "selections", help="the saved selections, as Parquet"
    )
    show_cmd = add_command("show", _show)
    show_cmd.add_argument("table", help="the table's name")
    show_cmd.add_argument(
        "--order-by", nargs="+", help="sort columns (default: the first)"
    )
    return parser
