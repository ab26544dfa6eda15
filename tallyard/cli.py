"""Command-line interface: ``python -m tallyard <command>``. Exits non-zero on error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyard.operators.detail import ReportScope
from tallyard.operators.enrichment import Agents, Taxonomy
from tallyard.plans import exports, intake
from tallyard.plans.csv_report import run_csv_report
from tallyard.plans.delivery_store import DeliveryStore
from tallyard.plans.monthly_reports import publish_dashboard, publish_months
from tallyard.plans.report import run_report
from tallyard.plans.restatement import publish_as_saved, restate_months
from tallyard.plans.scorecard_store import ScorecardStore
from tallyard.plans.work_item_store import WorkItemStore
from tallyard.plans.workbook_report import run_workbook_report
from tallyard.queries.catalog import all_queries
from tallyard.rules import TAXONOMY
from tallyard.schema import PLANT_SNAPSHOTS, TASK_CATEGORIES, TEAM_AGENTS
from tallyard.sources.csv_files import read_csv_files
from tallyard.sources.tables import read_with_schema, read_incidents, read_plants
from tallyard.sources.workbooks import read_workbook_files
from tallyard.storage.scratch import materialize
from tallyard.storage.tables import FORMATS, write_table
from tallyard.streaming.arrivals import arriving_files, arriving_workbooks
from tallyard.streaming.job import StreamJob
from tallyard.streaming.lock_bursts import LockBurstStream
from tallyard.streaming.open_items import OpenItemStream
from tallyard.streaming.rows import DetailStream, DistinctRowStream
from tallyard.streaming.totals import DailyCountStream, InventoryStream, IssueMixStream
from tallyard.streaming.workbook_intake import WorkbookStream

log = logging.getLogger(__name__)

Args = argparse.Namespace
Parser = argparse.ArgumentParser
Command = Callable[[SparkSession, Args], DataFrame | None]

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its summary DataFrame, if it returns one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    summary = args.command(SparkSession.builder.appName("tallyard").getOrCreate(), args)
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=60)


def build_parser() -> Parser:
    """Build the argument parser with all subcommands."""
    parser = Parser(
        prog="tallyard", description="Billing-incident reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    scope_options = (_add_plants_option, _add_team_options, _add_taxonomy_option)
    input_options = (_add_incidents_option, *scope_options)
    _add_command(subparsers, "report", _run_report, *input_options, _add_output_options)
    _add_command(
        subparsers,
        "report-workbooks",
        _run_report_workbooks,
        *input_options,
        _add_output_options,
    )
    _add_command(
        subparsers,
        "report-csv",
        _run_report_csv,
        _add_extracts_option,
        *scope_options,
        _add_output_options,
    )
    monthly_options = (*input_options, _add_months_option, _add_resume_option)
    _add_command(
        subparsers, "publish", _run_publish, *monthly_options, _add_output_options
    )
    _add_command(
        subparsers, "publish-dashboard", _run_publish_dashboard, *monthly_options
    )
    _add_command(
        subparsers,
        "publish-as-saved",
        _run_publish_as_saved,
        *input_options,
        _add_output_options,
    )
    _add_command(subparsers, "restate", _run_restate, *input_options)
    _add_command(
        subparsers, "scorecard", _run_scorecard, *input_options, _add_months_option
    )
    _add_command(subparsers, "clean", _run_clean, _add_incidents_option).add_argument(
        "--agents",
        nargs="+",
        metavar="CODE",
        help="keep only the incidents of these agents",
    )
    _add_command(subparsers, "upsert", _run_upsert, _add_incidents_option).add_argument(
        "--batch", help="a name for this batch in the log; default: its path"
    )
    _add_command(
        subparsers, "load-csv", _run_load_csv, _add_paths_argument, _add_month_option
    )
    _add_command(
        subparsers,
        "load-workbooks",
        _run_load_workbooks,
        _add_paths_argument,
        _add_month_option,
    )
    _add_command(
        subparsers,
        "merge-deliveries",
        _run_merge_deliveries,
        _add_delivery_options,
        _add_month_option,
    )

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current while files arrive."
    )
    job_subparsers = stream_parser.add_subparsers(required=True, metavar="job")
    for name, job_cls, options in (
        ("detail", DetailStream, scope_options),
        ("issue-mix", IssueMixStream, scope_options),
        ("inventory", InventoryStream, scope_options),
        ("daily-counts", DailyCountStream, [_add_taxonomy_option]),
        ("open-items", OpenItemStream, [_add_taxonomy_option]),
        ("distinct-rows", DistinctRowStream, []),
        ("lock-bursts", LockBurstStream, []),
        ("workbooks", WorkbookStream, []),
    ):
        _add_command(
            job_subparsers,
            name,
            _run_stream,
            _add_stream_options,
            *options,
            about=job_cls,
        ).set_defaults(job=job_cls)

    _add_query_command(subparsers)
    return parser


def _run_report(spark: SparkSession, args: Args) -> DataFrame:
    """Write the seven report tables from Parquet inputs."""
    return run_report(
        spark, *_resolve_report_inputs(spark, args), **_get_output_options(args)
    )


def _run_report_workbooks(spark: SparkSession, args: Args) -> DataFrame:
    """Write the seven report tables from folders of .xlsx files."""
    return run_workbook_report(
        spark, *_resolve_report_inputs(spark, args), **_get_output_options(args)
    )


def _run_report_csv(spark: SparkSession, args: Args) -> DataFrame:
    """Write the seven report tables from the latest CSV extract for each file name."""
    return run_csv_report(
        spark,
        args.incidents,
        _scope(spark, args),
        args.output,
        **_get_output_options(args),
    )


def _run_publish(spark: SparkSession, args: Args) -> DataFrame:
    """Write the report tables month by month."""
    inputs = read_incidents(spark, args.incidents), _scope(spark, args)
    manifest = publish_months(
        *inputs, args.output, args.months, args.resume, **_get_output_options(args)
    )
    return manifest.orderBy("report_month", "table_name")


def _run_publish_dashboard(spark: SparkSession, args: Args) -> DataFrame:
    """Write each month's tables as CSV with display headers, and list their columns."""
    inputs = read_incidents(spark, args.incidents), _scope(spark, args)
    columns = publish_dashboard(*inputs, args.output, args.months, args.resume)
    return columns.orderBy("report_month", "table_name", "column_no")


def _run_publish_as_saved(spark: SparkSession, args: Args) -> DataFrame:
    """Backfill missing months using point-in-time lookups; --plants holds the snapshots."""
    plant_snapshots = read_with_schema(spark, args.plants, PLANT_SNAPSHOTS)
    scope = ReportScope(
        plant_snapshots, _resolve_agents(spark, args), _taxonomy(spark, args)
    )
    incidents = read_incidents(spark, args.incidents)
    manifest = publish_as_saved(
        incidents, scope, args.output, **_get_output_options(args)
    )
    return manifest.orderBy("report_month", "table_name")


def _run_restate(spark: SparkSession, args: Args) -> DataFrame:
    """Restate the months published in --output using a corrected lookup, and log the changes."""
    inputs = read_incidents(spark, args.incidents), _scope(spark, args)
    changes = restate_months(*inputs, args.output)
    return changes.orderBy(
        "restatement", "report_month", "plant", ascending=[False, True, True]
    )


def _run_scorecard(spark: SparkSession, args: Args) -> DataFrame:
    """Add months to the stored cumulative scorecard."""
    store = ScorecardStore(spark, args.output)
    store.add_months(
        read_incidents(spark, args.incidents), _scope(spark, args), args.months
    )
    return store.read().orderBy("through_month", "agent", ascending=[False, True])


def _run_clean(spark: SparkSession, args: Args) -> None:
    """Write the incidents with normalised text and without lock messages."""
    required_columns = (
        ["work_item_text", "agent"] if args.agents else ["work_item_text"]
    )
    incidents = read_incidents(spark, args.incidents, required_columns)
    exports.export_cleaned(incidents, args.output, args.agents)


def _run_upsert(spark: SparkSession, args: Args) -> None:
    """Merge an extract into the stored table of current work items."""
    incidents = read_incidents(spark, args.incidents, required=["id"])
    WorkItemStore(spark, args.output).merge(incidents, args.batch or args.incidents)


def _run_load_csv(spark: SparkSession, args: Args) -> DataFrame:
    """Load CSV extracts into a typed table and a quarantine table."""
    tables = intake.load_csv_extracts(
        *read_csv_files(spark, args.paths, args.month), args.output
    )
    return tables["quarantine"].groupBy("reason").count()


def _run_load_workbooks(spark: SparkSession, args: Args) -> DataFrame:
    """Load .xlsx extracts into a typed table."""
    workbooks = read_workbook_files(spark, args.paths, args.month)
    tables = intake.load_incident_workbooks(workbooks, args.output)
    return tables["workbooks"].groupBy("status").count()


def _run_merge_deliveries(spark: SparkSession, args: Args) -> DataFrame:
    """Merge CSV and .xlsx files into a table of current work items, applying corrections."""
    if not args.csv and not args.workbooks:
        raise ValueError("name the deliveries with --csv, --workbooks or both")
    store = DeliveryStore(spark, args.output)
    store.load_paths(args.csv, args.workbooks, args.month)
    return store.deliveries().groupBy("source_kind", "status").count()


def _run_stream(spark: SparkSession, args: Args) -> DataFrame:
    if "plants" in args:
        job: StreamJob = args.job(spark, args.output, _scope(spark, args))
    elif "taxonomy" in args:
        job = args.job(spark, args.output, _taxonomy(spark, args))
    else:
        job = args.job(spark, args.output)
    read_stream = arriving_workbooks if args.job is WorkbookStream else arriving_files
    stream = read_stream(spark, args.watch, files_per_batch=args.files_per_batch)
    job.start(stream, args.every).awaitTermination()
    return job.read()


def _run_query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a predefined query on a data folder."""
    query = all_queries()[args.name]
    available_options = {
        "output": args.output,
        "store": args.store,
        "counts": Observation(),
    }
    options = {
        name: available_options[name]
        for name in inspect.signature(query).parameters.keys() & available_options
    }
    if args.store and "store" not in options:
        raise ValueError(f"{args.name} cannot start from a store")
    result = query(spark, args.data, **options)
    if args.output:
        path = f"{args.output}/result" if "output" in options else args.output
        result = write_table(result, path, file_format=args.format)
    if "counts" in options:
        result = result if args.output else materialize(result)
        log.info("%s: %s", args.name, options["counts"].get)
    return result


def _resolve_report_inputs(
    spark: SparkSession, args: Args
) -> tuple[str, str, Agents, str, Taxonomy]:
    return (
        args.incidents,
        args.plants,
        _resolve_agents(spark, args),
        args.output,
        _taxonomy(spark, args),
    )


def _get_output_options(args: Args) -> dict:
    return {"file_format": args.format, "display_headers": args.display_headers}


def _scope(spark: SparkSession, args: Args) -> ReportScope:
    return ReportScope(
        read_plants(spark, args.plants),
        _resolve_agents(spark, args),
        _taxonomy(spark, args),
    )


def _resolve_agents(spark: SparkSession, args: Args) -> Agents:
    return args.agents or read_with_schema(spark, args.team, TEAM_AGENTS)


def _taxonomy(spark: SparkSession, args: Args) -> Taxonomy:
    return (
        read_with_schema(spark, args.taxonomy, TASK_CATEGORIES)
        if args.taxonomy
        else TAXONOMY
    )


def _add_command(
    subparsers, name: str, command: Command, *options: Callable, about=None
) -> Parser:
    """Add a subcommand with ``--output``, using the first line of a docstring as its help text."""
    summary = (about or command).__doc__.splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    for add_option in options:
        add_option(parser)
    parser.add_argument("--output", required=True, help="the folder for the results")
    parser.set_defaults(command=command)
    return parser


def _add_query_command(subparsers) -> None:
    queries = all_queries()
    help_lines = (
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser = subparsers.add_parser(
        "query",
        help=_run_query.__doc__,
        epilog="\n".join(["queries:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument(
        "--data", required=True, help="a folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output",
        help="store the whole result here; a job keeps its own files here, and that in 'result'",
    )
    parser.add_argument(
        "--store", help="take the current work items from this output of 'upsert'"
    )
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.set_defaults(command=_run_query)


def _add_incidents_option(parser: Parser) -> None:
    parser.add_argument("--incidents", required=True, help="the path of the incidents")


def _add_extracts_option(parser: Parser) -> None:
    parser.add_argument(
        "--incidents", required=True, nargs="+", help="files, or folders of them"
    )


def _add_plants_option(parser: Parser) -> None:
    parser.add_argument("--plants", required=True, help="the path of the plant lookup")


def _add_team_options(parser: Parser) -> None:
    team_group = parser.add_mutually_exclusive_group(required=True)
    team_group.add_argument(
        "--agents", nargs="+", metavar="CODE", help="the agents to report on"
    )
    team_group.add_argument(
        "--team", help="a Parquet table that lists them in a column 'agent'"
    )


def _add_taxonomy_option(parser: Parser) -> None:
    parser.add_argument(
        "--taxonomy", help="a Parquet table to use instead of the built-in one"
    )


def _add_output_options(parser: Parser) -> None:
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument(
        "--display-headers",
        action="store_true",
        help="head the columns as readers know them",
    )


def _add_months_option(parser: Parser) -> None:
    parser.add_argument(
        "--months", nargs="+", metavar="YYYY-MM", help="default: all in the input"
    )


def _add_resume_option(parser: Parser) -> None:
    parser.add_argument(
        "--resume", action="store_true", help="skip the months that are complete"
    )


def _add_paths_argument(parser: Parser) -> None:
    parser.add_argument("paths", nargs="+", help="files, or folders of them")


def _add_delivery_options(parser: Parser) -> None:
    for option in ("--csv", "--workbooks"):
        parser.add_argument(
            option, nargs="+", default=[], help="files, or folders of them"
        )


def _add_month_option(parser: Parser) -> None:
    parser.add_argument(
        "--month", metavar="YYYY-MM", help="default: the one in each file's name"
    )


def _add_stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--watch", required=True, help="the folder in which files arrive"
    )
    parser.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
