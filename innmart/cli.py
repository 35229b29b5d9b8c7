"""Build, extend and inspect a hotel booking warehouse."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from innmart.catalog import all_queries, star_reports
from innmart.model.tables import EXPORT_LINES, FACT_KEYS
from innmart.plans.facts import stored_star
from innmart.plans.rebuild import LAYERS, RebuildOptions, rebuild
from innmart.plans.refresh import refresh
from innmart.plans.repairs import deduplicate_dimensions, repair_orphans
from innmart.plans.retractions import create_layers_with_lineage, retract_deliveries
from innmart.plans.staging import RETRACTED_FILES, Dialect, append_new_deliveries
from innmart.plans.upkeep import LAYER_TABLES, compact_table, find_unused_folders
from innmart.quality.constraints import LoadValidationError
from innmart.reports.dashboard import RESORT
from innmart.reports.drill_through import get_bookings_by_key
from innmart.session import build_session
from innmart.sources.archive import archive_exports
from innmart.sources.scratch import Workspace
from innmart.sources.warehouse import Warehouse
from innmart.streaming.corrections import APPENDED_TABLES, STATE_CHANGES, compact_state
from innmart.streaming.loads import start_export_load


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.database, args.root)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _rebuild(args: argparse.Namespace) -> None:
    """Drop the database and rebuild it from a folder of CSV exports."""
    options = RebuildOptions(
        args.hotel,
        args.corrected,
        args.strict_dates,
        args.fold_spellings,
        Dialect(args.dialect),
    )
    rebuild(
        build_session(),
        args.folder,
        args.database,
        args.through,
        root=args.root,
        options=options,
        resume=args.resume,
    )


def _append(args: argparse.Namespace) -> None:
    """Append deliveries that have not been loaded yet to staging, using the warehouse's CSV dialect."""
    warehouse = _open_warehouse(args)
    if args.traceable:
        create_layers_with_lineage(warehouse)
    print(f"{append_new_deliveries(warehouse, args.folder)} new deliveries")


def _retract(args: argparse.Namespace) -> None:
    """Remove deliveries from every layer of a warehouse created with `append --traceable`."""
    warehouse = _open_warehouse(args)
    retractions = [(file_id, args.reason) for file_id in args.file_ids]
    retract_deliveries(
        warehouse, warehouse.spark.createDataFrame(retractions, RETRACTED_FILES.schema)
    )


def _drill(args: argparse.Namespace) -> None:
    """Fetch the bookings for a given key without scanning the full fact table."""
    _output_result(
        get_bookings_by_key(_open_warehouse(args), args.key_column, args.key), args
    )


def _watch(args: argparse.Namespace) -> None:
    """Ingest each CSV file that arrives in a folder into staging and silver exactly once."""
    start_export_load(_open_warehouse(args), args.folder, args.every).awaitTermination()


def _refresh(args: argparse.Namespace) -> None:
    """Load the batches staged since the last rebuild or refresh into silver and the star schema."""
    print(f"{refresh(_open_warehouse(args))} new batches")


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement in a warehouse's database."""
    warehouse = _open_warehouse(args)
    catalog = warehouse.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(warehouse.database)
    try:
        _output_result(warehouse.spark.sql(args.statement), args)
    finally:
        catalog.setCurrentDatabase(previous_database)


def _report(args: argparse.Namespace) -> None:
    """Run a check or a report on a warehouse's star schema."""
    _output_result(
        star_reports()[args.report](stored_star(_open_warehouse(args))), args
    )


def _repair(args: argparse.Namespace) -> None:
    """Deduplicate dimension members, then remap orphaned foreign keys to unknown members."""
    warehouse = _open_warehouse(args)
    with Workspace(warehouse.spark) as workspace:
        deduplicate_dimensions(warehouse, stored_star(warehouse), workspace.save)
    print(
        f"{repair_orphans(warehouse, stored_star(warehouse)).count()} bookings had keys without a member"
    )


def _tidy(args: argparse.Namespace) -> None:
    """Compact appended batches, then list the folders that are no longer used by any table."""
    warehouse = _open_warehouse(args)
    for table in (*LAYER_TABLES, *APPENDED_TABLES):
        if len(warehouse.batches(table)) > 1:
            compact_table(warehouse, table)
    if len(warehouse.batches(STATE_CHANGES)) > 1:
        compact_state(warehouse)
    print(*find_unused_folders(warehouse), sep="\n")


def _archive(args: argparse.Namespace) -> None:
    """Store a folder of CSV exports as a dataset's export_lines table, for the delivery checks."""
    spark = build_session()
    with Workspace(spark) as workspace:
        archive_exports(spark, args.folder, workspace).write.parquet(
            f"{args.data_dir}/{EXPORT_LINES.name}.parquet"
        )


def _list(_: argparse.Namespace) -> None:
    """List the queries and reports available to `run` and `report`."""
    for command, functions in (("run", all_queries()), ("report", star_reports())):
        for name, function in functions.items():
            print(f"{command} {name}: {inspect.getdoc(function).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a query on a dataset."""
    _output_result(all_queries()[args.query](build_session(), args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "folder": {"help": "folder of CSV exports"},
        "database": {"help": "name of the warehouse's database"},
        "data_dir": {"help": "folder with one <table>.parquet per table"},
        "query": {
            "choices": all_queries(),
            "metavar": "query",
            "help": "a name that `list` prints",
        },
        "report": {
            "choices": star_reports(),
            "metavar": "report",
            "help": "a name that `list` prints",
        },
        "statement": {"help": "Spark SQL"},
        "file_ids": {
            "type": int,
            "nargs": "+",
            "help": "ids of deliveries, as in the table loaded_files",
        },
        "key_column": {"choices": FACT_KEYS},
        "key": {"type": int},
        "--traceable": {
            "action": "store_true",
            "help": "in a new warehouse, keep the file_id in all layers",
        },
        "--reason": {"default": "manual", "help": "why the deliveries are retracted"},
        "--root": {
            "help": "folder that holds warehouses (default: spark.sql.warehouse.dir)"
        },
        "--through": {
            "choices": LAYERS,
            "default": "gold",
            "help": "last layer to build",
        },
        "--resume": {
            "action": "store_true",
            "help": "continue a rebuild that stopped, keeping its finished tables",
        },
        "--hotel": {
            "default": RESORT,
            "help": "hotel that the dashboard views are about",
        },
        "--corrected": {
            "action": "store_true",
            "help": "load each booking exactly once; keep unknowns out of KPIs",
        },
        "--strict-dates": {
            "action": "store_true",
            "help": "refuse impossible or malformed dates",
        },
        "--fold-spellings": {
            "action": "store_true",
            "help": "ignore case and accents in dimension values",
        },
        "--dialect": {
            "choices": [dialect.value for dialect in Dialect],
            "default": Dialect.POSITIONAL.value,
            "help": "bind fields by position, by header name, or by position with backslash escapes",
        },
        "--every": {
            "help": "keep running at this interval, such as '5 minutes' (default: catch up and stop)"
        },
        "--output": {"help": "new folder to write the whole result to, as Parquet"},
        "--rows": {"type": int, "default": 50, "help": "rows to print"},
    }
    parser = argparse.ArgumentParser(prog="innmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *argument_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])

    rebuild_flags = (
        "--hotel",
        "--corrected",
        "--strict-dates",
        "--fold-spellings",
        "--dialect",
    )
    add_command(
        "rebuild",
        _rebuild,
        "folder",
        "database",
        "--root",
        "--through",
        "--resume",
        *rebuild_flags,
    )
    add_command("append", _append, "folder", "database", "--root", "--traceable")
    add_command("retract", _retract, "database", "file_ids", "--root", "--reason")
    add_command("watch", _watch, "folder", "database", "--root", "--every")
    add_command("refresh", _refresh, "database", "--root")
    add_command("sql", _sql, "database", "statement", "--root", "--output", "--rows")
    add_command("report", _report, "database", "report", "--root", "--output", "--rows")
    add_command(
        "drill", _drill, "database", "key_column", "key", "--root", "--output", "--rows"
    )
    add_command("repair", _repair, "database", "--root")
    add_command("tidy", _tidy, "database", "--root")
    add_command("archive", _archive, "folder", "data_dir")
    add_command("list", _list)
    add_command("run", _run, "query", "data_dir", "--output", "--rows")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If a load fails validation, exit with the error message and a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("innmart").setLevel(logging.INFO)
    try:
        args.action(args)
    except LoadValidationError as error:
        sys.exit(f"load refused: {error}")
