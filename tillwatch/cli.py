"""Command-line interface: ``python -m tillwatch COMMAND ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillwatch.deliveries.loading import Delivered
from tillwatch.jobs import Job, all_jobs
from tillwatch.operators.augment import COPIES
from tillwatch.plans.staging import StagedStar
from tillwatch.plans.star import audit_table
from tillwatch.quality.profiles import profile_columns
from tillwatch.reports.categories import category_fraud_rates
from tillwatch.reports.dashboard import Dashboard
from tillwatch.reports.merchants import (
    most_vulnerable_merchants,
    ranked_merchant_losses,
)
from tillwatch.reports.velocity import first_purchase_gaps, purchase_gaps
from tillwatch.session import build_session
from tillwatch.sources.csv_files import SourceError, extract, import_csv
from tillwatch.sources.jdbc import Database
from tillwatch.sources.tables import Sources
from tillwatch.streaming.behaviour import CustomerSessions, VelocityAlerts
from tillwatch.streaming.ingest import FactLoader, FragmentJoiner
from tillwatch.streaming.totals import (
    CategoryIndicators,
    DailyClose,
    MerchantWindows,
    ReviewedLosses,
)
from tillwatch.warehouse.etl import etl
from tillwatch.warehouse.incremental import append_increment
from tillwatch.warehouse.late_members import load_with_placeholders, merge_master_data
from tillwatch.warehouse.load import Load
from tillwatch.warehouse.publish import publish, published_totals
from tillwatch.warehouse.resume import load_in_steps
from tillwatch.warehouse.schema import PLACEHOLDERS, STAR
from tillwatch.warehouse.store import Warehouse
from tillwatch.warehouse.strict import load_if_valid

REPORTS = {
    "velocity": first_purchase_gaps,
    "all-velocity": purchase_gaps,
    "top-merchants": most_vulnerable_merchants,
    "all-merchants": ranked_merchant_losses,
    "categories": category_fraud_rates,
    "audit": audit_table,
}
STREAMS = {
    "facts": FactLoader,
    "fragments": FragmentJoiner,
    "indicators": CategoryIndicators,
    "windows": MerchantWindows,
    "reviewed-losses": ReviewedLosses,
    "daily-close": DailyClose,
    "velocity": VelocityAlerts,
    "sessions": CustomerSessions,
}

SOURCE_FORMATS = {
    "parquet": Sources.open,
    "csv": extract,
    "catalog": Sources.catalog,
    "deliveries": lambda spark, data: Delivered.read(spark, data).sources,
}

# Job parameter parsers by type. Durations are given in seconds.
_PARAMETER_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}
_MAX_DISPLAY_ROWS = 100


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse, args.namespace)


def _open_sources(args: argparse.Namespace) -> Sources:
    return SOURCE_FORMATS[args.format](_get_session(args), args.data)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_job_arguments(
    job: Job, settings: Sequence[tuple[str, str]]
) -> dict[str, object]:
    parsers = {
        parameter.name: _PARAMETER_PARSERS[param_type]
        for parameter in inspect.signature(job).parameters.values()
        for param_type in get_args(parameter.annotation) or (parameter.annotation,)
        if param_type in _PARAMETER_PARSERS and parameter.default is not parameter.empty
    }
    unknown = [name for name, _ in settings if name not in parsers]
    if unknown:
        raise SystemExit(
            f"{job.__name__} has no parameter {unknown[0]}; it has {list(parsers)}"
        )
    return {name: parsers[name](text) for name, text in settings}


def _etl(args: argparse.Namespace) -> None:
    for table, row_count in etl(
        args.csv_folder, _warehouse(args), args.copies, args.stride
    ).items():
        print(f"{table}: {row_count} rows staged")


def _load(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    delivered = (
        Delivered.read(warehouse.spark, args.data)
        if args.format == "deliveries"
        else None
    )

    def stage_sources() -> StagedStar:
        return StagedStar.of(delivered.sources if delivered else _open_sources(args))

    if args.strict:
        report = load_if_valid(stage_sources(), warehouse)
        _write_or_show(report)
        if not report.first().loaded:
            raise SystemExit("tillwatch: rules are broken; the warehouse is unchanged")
    elif args.resumable:
        load_in_steps(stage_sources, warehouse, args.resumable)
    elif args.increment is not None:
        append_increment(warehouse, stage_sources(), args.increment)
    elif args.placeholders:
        load_with_placeholders(stage_sources(), warehouse)
    elif args.master_data:
        merge_master_data(warehouse, stage_sources().sources)
        _write_or_show(warehouse.read(PLACEHOLDERS).groupBy("tabla").count())
    else:
        Load.prepare(stage_sources()).write(warehouse)
    if delivered:
        delivered.report_to(warehouse)


def _superseded(args: argparse.Namespace) -> None:
    print(*_warehouse(args).superseded(), sep="\n")


def _import_csv(args: argparse.Namespace) -> None:
    _write_or_show(
        profile_columns(import_csv(_get_session(args), args.path, args.target))
    )


def _reset(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    warehouse.reset()
    _write_or_show(warehouse.describe())


def _report(args: argparse.Namespace) -> None:
    _write_or_show(REPORTS[args.report](_warehouse(args)), args.output)


def _sql(args: argparse.Namespace) -> None:
    _write_or_show(_warehouse(args).sql(args.statement), args.output)


def _dashboard(args: argparse.Namespace) -> None:
    dashboard = Dashboard(_warehouse(args))
    if args.output:
        dashboard.save(args.selection, args.output)
    else:
        for tile in (
            dashboard.indicators,
            dashboard.top_merchants,
            dashboard.category_rates,
        ):
            _write_or_show(tile(args.selection))


def _publish(args: argparse.Namespace) -> None:
    warehouse = _warehouse(args)
    lines = (
        args.properties.read_text(encoding="utf-8").splitlines()
        if args.properties
        else []
    )
    properties = dict(_setting(line) for line in lines if line)
    database = Database(warehouse.spark, args.url, properties, schema=args.schema)
    publish({table: warehouse.read(table) for table in STAR}, database)
    _write_or_show(published_totals(database))


def _stream(args: argparse.Namespace) -> None:
    stream_job = STREAMS[args.stream](_open_sources(args), args.folder)
    if args.compact:
        print(*stream_job.compact(), sep="\n")
    elif args.once:
        stream_job.catch_up(args.inbox)
        _write_or_show(stream_job.result(), args.output)
    else:
        stream_job.start(args.inbox).awaitTermination()


def _run(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    job_kwargs = _parse_job_arguments(job, args.set)
    _write_or_show(
        job(_get_session(args), _open_sources(args), **job_kwargs), args.output
    )


def _bucket(args: argparse.Namespace) -> None:
    _open_sources(args).save_bucketed(args.namespace, args.buckets)


def _jobs(args: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data", help="the folder or catalog namespace of the source tables"
    )
    parser.add_argument("--format", choices=SOURCE_FORMATS, default="parquet")


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Retail fraud analytics."
    )
    parser.add_argument("--master", help="where to run, unless spark-submit says so")
    parser.add_argument("--conf", help="a Spark setting", **setting_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument("warehouse", help="the warehouse's folder")
    warehouse_opts.add_argument("--namespace", help="its name in the catalog")
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    etl_parser = add_command(
        "etl", _etl, "reload a warehouse from ten CSV exports", warehouse_opts
    )
    etl_parser.add_argument(
        "--from", dest="csv_folder", required=True, help="the exports' folder"
    )
    etl_parser.add_argument(
        "--copies", type=int, default=COPIES, help="1 loads the sales as they are"
    )
    etl_parser.add_argument("--stride", type=int, help="the id offset between copies")

    load_parser = add_command(
        "load",
        _load,
        "load the sales as they are; a full reload by default",
        warehouse_opts,
    )
    _add_source_arguments(load_parser)
    mode = load_parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="refuse sources that break a rule"
    )
    mode.add_argument(
        "--resumable", metavar="ID", help="continue the load of this name, if begun"
    )
    mode.add_argument(
        "--increment", metavar="NO", type=int, help="append only the new sales"
    )
    mode.add_argument(
        "--placeholders", action="store_true", help="keep sales of unknown parties"
    )
    mode.add_argument(
        "--master-data", action="store_true", help="only fill in those parties"
    )

    add_command(
        "reset", _reset, "drop a warehouse's star and create it empty", warehouse_opts
    )
    add_command(
        "superseded",
        _superseded,
        "list the folders that a warehouse no longer uses",
        warehouse_opts,
    )

    import_parser = add_command(
        "import-csv", _import_csv, "store any header CSV as a typed table"
    )
    import_parser.add_argument(
        "path", help="a CSV file, or a folder of files with equal headers"
    )
    import_parser.add_argument("target", help="a new Parquet folder")

    report_parser = add_command(
        "report",
        _report,
        "run a standing report on a warehouse",
        warehouse_opts,
        output_opts,
    )
    report_parser.add_argument("report", choices=REPORTS)

    sql_parser = add_command(
        "sql",
        _sql,
        "query a warehouse's tables with Spark SQL",
        warehouse_opts,
        output_opts,
    )
    sql_parser.add_argument("statement")

    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        "get the dashboard's numbers",
        warehouse_opts,
        output_opts,
    )
    dashboard_parser.add_argument(
        "--category", dest="selection", action="append", help="default: all"
    )
    dashboard_parser.add_argument(
        "--uncategorized", dest="selection", action="append_const", const=None
    )

    publish_parser = add_command(
        "publish", _publish, "copy a warehouse to a relational database", warehouse_opts
    )
    publish_parser.add_argument("url", help="a JDBC URL")
    publish_parser.add_argument(
        "--schema", help="an existing schema; default: the connection's own"
    )
    publish_parser.add_argument(
        "--properties", type=Path, help="a file of NAME=VALUE connection settings"
    )

    stream_parser = add_command("stream", _stream, "run a streaming job", output_opts)
    stream_parser.add_argument("stream", choices=STREAMS)
    _add_source_arguments(stream_parser)
    stream_parser.add_argument(
        "inbox", help="holds a folder of arriving Parquet files for each feed"
    )
    stream_parser.add_argument(
        "folder", help="where the job keeps its tables and progress"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="catch up, emit the result and stop"
    )
    stream_parser.add_argument(
        "--compact", action="store_true", help="only fold the stopped job's state"
    )

    run_parser = add_command(
        "run", _run, "run any job on the source tables", output_opts
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    _add_source_arguments(run_parser)
    run_parser.add_argument("--set", help="a parameter of the job", **setting_kwargs)

    bucket_parser = add_command(
        "bucket", _bucket, "copy the sources into the catalog, bucketed by key"
    )
    _add_source_arguments(bucket_parser)
    bucket_parser.add_argument("namespace")
    bucket_parser.add_argument("--buckets", type=int, required=True)

    add_command("jobs", _jobs, "list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except SourceError as error:
        raise SystemExit(f"tillwatch: {error}") from error
