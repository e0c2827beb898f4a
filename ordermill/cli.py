"""Load, build, validate and query a marketplace's order warehouse."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import cards
from ordermill.catalog import QUERIES, register_views
from ordermill.models.marts import LINE_FACT, MARTS, derive_model
from ordermill.models.staging import Staging, stage_extracts
from ordermill.models.status_history import EXTRACT_HISTORY
from ordermill.plans import (
    backfill,
    daily,
    gate,
    incremental,
    landing,
    rates,
    refresh,
    upkeep,
)
from ordermill.quality.checks import FAIL
from ordermill.quality.suites import ALL_CHECKS
from ordermill.session import build_session
from ordermill.sources.exports import (
    MULTILINE_TABLES,
    convert_exports,
    export_source,
    read_csv,
    read_response_log,
)
from ordermill.sources.raw import RawSource, parquet_source
from ordermill.sources.schemas import EXPORTED_TABLES, RAW_COLUMNS
from ordermill.sources.store import Table
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.jobs import STREAM_JOBS
from ordermill.streaming.runner import (
    FILE_FORMATS,
    run_available_now,
    run_at_interval,
    read_inbox,
)

type Command = Callable[[Warehouse, Namespace], int | None]

CHECK_FAILED = 3

_CHECKS = {
    f"{model}.{check.column}.{check.name}": (model, check)
    for model, checks in ALL_CHECKS.items()
    for check in checks
}


def _run_day(warehouse: Warehouse, args: Namespace) -> int:
    """Ingest one day of data, then build and validate all models."""
    results = daily.run_day(_create_source(warehouse.spark, args), warehouse, args.day)
    return _report_build(warehouse, results, args)


def _convert(warehouse: Warehouse, args: Namespace) -> None:
    """Convert the exports to Parquet in a target directory, for later loads with --parquet."""
    source = _create_source(warehouse.spark, args)
    convert_exports(warehouse.spark, source, EXPORTED_TABLES, warehouse.root)


def _backfill(warehouse: Warehouse, args: Namespace) -> int:
    """Backfill a date range and its exchange rates, then build and validate all models."""
    source = _create_source(warehouse.spark, args)
    results = backfill.backfill_warehouse(source, warehouse, args.start, args.end)
    return _report_build(warehouse, results, args)


def _land(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest orders and order lines for a long date range, resuming any interrupted run."""
    backfill.resume_backfill(
        _create_source(warehouse.spark, args), warehouse.raw, args.start, args.end
    )
    _write_or_show(
        backfill.backfill_progress(warehouse.raw, args.start, args.end), args
    )


def _load_rates(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert exchange rates from a log of single-day and date-range responses."""
    rates.load_rates(warehouse.raw, read_response_log(warehouse.spark, args.responses))
    _write_or_show(rates.stored_rates(warehouse.raw), args)


def _merge_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Merge nightly status extracts, in any order, into the history used by status reports."""
    extracts = stage_extracts(warehouse.spark.read.parquet(args.extracts))
    EXTRACT_HISTORY.merge(warehouse.snapshots, extracts, "extracted_at")


def _merge_reviews(warehouse: Warehouse, args: Namespace) -> None:
    """Merge late-arriving reviews and newly ingested orders into the order fact table."""
    reviews = read_csv(warehouse.spark, args.reviews, RAW_COLUMNS["raw_order_reviews"])
    incremental.merge_late_reviews(warehouse, reviews)


def _build(warehouse: Warehouse, args: Namespace) -> int:
    """Build and validate all models from the raw layer."""
    results = gate.build_models(
        Staging.landed(warehouse.raw),
        warehouse,
        day=args.day
        or incremental.high_water_mark(warehouse.raw.view(), landing.LANDED_ORDERS),
        full_refresh=args.full_refresh,
    )
    return _report_build(warehouse, results, args)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild some or all marts from the raw layer, skipping data quality checks."""
    refresh.refresh_marts(
        Staging.landed(warehouse.raw), warehouse.marts, args.marts or MARTS
    )


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the dates for which the line fact table is out of sync with the raw layer."""
    expected_df = derive_model(Staging.landed(warehouse.raw), LINE_FACT.name)
    _write_or_show(incremental.repair_line_fact(warehouse.marts, expected_df), args)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run streaming jobs concurrently, each processing the files added since its last run."""

    def read_stream(table: str) -> DataFrame:
        spark = warehouse.spark
        path = f"{args.inbox}/{table}"
        options = (
            {"multiLine": str(table in args.multiline)} if args.format == "csv" else {}
        )
        return read_inbox(
            spark, path, table, args.format, args.files_per_batch, options
        )

    writers = [STREAM_JOBS[job](read_stream, warehouse) for job in args.jobs]
    if args.every:
        run_at_interval(args.every, *writers)
    else:
        run_available_now(*writers)


def _dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Compute the seven dashboard cards from the stored marts."""
    _write_or_show(cards.dashboard(warehouse.marts.view()), args)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a predefined query on the raw layer or a directory of raw Parquet tables."""
    query = QUERIES[args.name]
    kwargs = {"as_of": args.as_of} if args.as_of else {}
    if kwargs and "as_of" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} takes no --as-of")
    _write_or_show(query(warehouse.spark, warehouse.root, **kwargs), args)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query over the stored tables and staging models."""
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _offenders(warehouse: Warehouse, args: Namespace) -> None:
    """List the rows, values or metric that fail a data quality check."""
    register_views(warehouse)
    model, check = _CHECKS[args.check]
    _write_or_show(
        check.offenders(*map(warehouse.spark.table, (model, *check.needs))), args
    )


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the current marts to plain Parquet directories, each named after its table."""
    marts = warehouse.marts.view()
    upkeep.export_tables(
        marts, [*map(Table, args.marts)] or marts.tables(), args.folder
    )


def _tidy(warehouse: Warehouse, args: Namespace) -> None:
    """Compact fragmented date partitions of the given tables and list unused directories."""
    for store in warehouse.layers.values():
        for table in store.view().tables():
            if table.name in args.compact:
                upkeep.compact(store, table)
        for path in upkeep.unused_folders(store):
            print(path)


def _create_source(spark: SparkSession, args: Namespace) -> RawSource:
    if args.parquet:
        return parquet_source(spark, args.exports)
    return export_source(spark, args.exports, dict(args.file), multiline=args.multiline)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _report_build(
    warehouse: Warehouse, results: list[gate.ModelResult], args: Namespace
) -> int:
    _write_or_show(gate.build_report(warehouse.spark, results), args)
    return CHECK_FAILED if any(result.status == FAIL for result in results) else 0


def _parser() -> ArgumentParser:
    csv_opts = ArgumentParser(add_help=False)
    csv_opts.add_argument(
        "--multiline",
        nargs="*",
        choices=RAW_COLUMNS,
        default=MULTILINE_TABLES,
        metavar="TABLE",
        help="tables with line breaks in values, whose files cannot be split (default: reviews)",
    )
    source_opts = ArgumentParser(add_help=False, parents=[csv_opts])
    source_opts.add_argument(
        "--exports", required=True, help="folder of <table>.csv exports"
    )
    source_opts.add_argument(
        "--parquet", action="store_true", help="read <table>.parquet instead"
    )
    source_opts.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="a table's export goes by another name",
    )
    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--show", type=int, default=100, help="otherwise, rows to print"
    )

    parser = ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser, root: str = "warehouse"
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.add_argument(
            "warehouse", metavar=root, help=f"the {root}'s root folder"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("convert", _convert, source_opts, root="target")
    add_command("run-day", _run_day, source_opts, output_opts).add_argument(
        "day", type=date.fromisoformat
    )
    for range_parser in (
        add_command("backfill", _backfill, source_opts, output_opts),
        add_command("land", _land, source_opts, output_opts),
    ):
        range_parser.add_argument("start", type=date.fromisoformat)
        range_parser.add_argument(
            "end", type=date.fromisoformat, help="the last day, included"
        )
    add_command("load-rates", _load_rates, output_opts).add_argument(
        "responses", help="JSON lines"
    )
    add_command("merge-extracts", _merge_extracts).add_argument(
        "extracts", help="Parquet files"
    )
    add_command("merge-reviews", _merge_reviews).add_argument(
        "reviews", help="CSV files"
    )
    build_parser = add_command("build", _build, output_opts)
    build_parser.add_argument(
        "--day", type=date.fromisoformat, help="default: the last landed day"
    )
    build_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the incremental line fact too",
    )
    add_command("refresh", _refresh).add_argument(
        "marts", nargs="*", choices=list(MARTS), metavar="MART"
    )
    add_command("repair", _repair, output_opts)

    stream_parser = add_command("stream", _stream, csv_opts)
    stream_parser.add_argument("jobs", nargs="+", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="holds a folder for each raw table"
    )
    stream_parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add_command("dashboard", _dashboard, output_opts)
    query_parser = add_command("query", _query, output_opts)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day a forecast sees"
    )
    add_command("sql", _sql, output_opts).add_argument("statement")
    add_command("offenders", _offenders, output_opts).add_argument(
        "check",
        choices=_CHECKS,
        metavar="MODEL.COLUMN.CHECK",
        help="one of %(choices)s",
    )
    export_parser = add_command("export", _export)
    export_parser.add_argument("folder", help="a new folder")
    export_parser.add_argument("marts", nargs="*", metavar="MART", help="default: all")
    add_command("tidy", _tidy).add_argument(
        "--compact", nargs="+", default=[], metavar="TABLE"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code, which is `CHECK_FAILED` if a model failed."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    return args.command(Warehouse(spark or build_session(), args.warehouse), args) or 0
