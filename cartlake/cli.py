"""Command-line interface: one subcommand per pipeline stage, and ``run`` for all other jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cartlake.entities import ENTITIES, EVENT_ENTITIES, REFERENCE_ENTITIES
from cartlake.jobs import Job, get_all_jobs
from cartlake.plans.export.publishing import publish_export, republish
from cartlake.plans.export.validation import validate_export
from cartlake.plans.gold.refresh import export_to_gold, refresh_gold
from cartlake.plans.gold.snapshots import GoldSnapshots
from cartlake.session import build_session
from cartlake.sources.csv_blocks import ExportError
from cartlake.sources.lake import Lake
from cartlake.sources.mart import get_configured_mart
from cartlake.sources.storage import materialize, overwrite
from cartlake.sources.topics import Topics, open_topics
from cartlake.streaming.ingestion import Ingestion
from cartlake.streaming.live_kpis import MartPayments
from cartlake.streaming.runner import LiveTable, supervise_queries

log = logging.getLogger("cartlake")

TABLE_GROUPS = {
    "events": EVENT_ENTITIES,
    "reference": REFERENCE_ENTITIES,
    "all": ENTITIES,
    **{entity.name: (entity,) for entity in ENTITIES},
}


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def _open_topics_from_args(spark: SparkSession, args: argparse.Namespace) -> Topics:
    partitions = {name: int(count) for name, count in args.partitions}
    return open_topics(spark, args.topics, dict(args.option), partitions)


def _get_live_tables() -> dict[str, type[LiveTable]]:
    return {table_cls.name: table_cls for table_cls in LiveTable.__subclasses__()}


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a validation report for a CSV export; fail if any records block publishing."""
    report_df = materialize(validate_export(spark, args.export), "report")
    report_df.orderBy("file_name").show(truncate=False)
    if not report_df.filter("blocking_records > 0").isEmpty():
        raise ExportError("The export has orders without a valid purchase time.")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a folder of CSV files, one topic per file."""
    publish_export(args.export, _open_topics_from_args(spark, args))


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill topics from the lake."""
    lake = Lake.open(spark, args.lake)
    for entity in TABLE_GROUPS[args.tables]:
        republish(lake.table(entity), entity, _open_topics_from_args(spark, args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream topics into the lake until a stream ends or fails."""
    ingestion = Ingestion(
        _open_topics_from_args(spark, args), args.lake, args.checkpoints, args.history
    )
    if args.once:
        ingestion.catch_up(TABLE_GROUPS[args.tables])
    else:
        ingestion.follow(TABLE_GROUPS[args.tables], args.every)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the three KPI tables in the gold folder and the mart."""
    refresh_gold(
        Lake.open(spark, args.lake), args.gold, get_configured_mart(spark, args.mart)
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore an archived snapshot of the KPI tables to the gold folder and the mart."""
    GoldSnapshots(spark, args.snapshots).restore(
        args.number, args.gold, get_configured_mart(spark, args.mart)
    )


def _run_end_to_end(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish an export, ingest it and compute the KPIs, all under one folder."""
    export_to_gold(
        spark, args.export, args.folder, get_configured_mart(spark, args.mart)
    )


def _run_live_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table from the topics."""
    table_cls = _get_live_tables()[args.table]
    table_kwargs = (
        {"mart": get_configured_mart(spark, args.mart)}
        if table_cls is MartPayments
        else {}
    )
    if None in table_kwargs.values():
        raise UsageError(f"{args.table} needs --mart.")
    table = table_cls(
        _open_topics_from_args(spark, args),
        Lake.open(spark, args.lake),
        f"{args.folder}/{table_cls.name}",
        **table_kwargs,
    )
    supervise_queries(
        [table.start(None if args.once else args.every)], until_all_end=True
    )


def _parse_job_arguments(
    job: Job, args: argparse.Namespace
) -> dict[str, str | int | date]:
    """Build the job's keyword arguments from ``--output`` and the integer and date values of ``--set``."""
    parameters = inspect.signature(job).parameters
    if args.output and "output" not in parameters:
        raise UsageError(
            f"{args.job} stores nothing by itself. Use --save to keep its result."
        )
    parsers_by_type = {int: int, date: date.fromisoformat}
    param_parsers = {
        name: parsers_by_type[type(param.default)]
        for name, param in parameters.items()
        if type(param.default) in parsers_by_type
    }
    job_kwargs = {"output": args.output} if args.output else {}
    for name, value in args.set:
        try:
            job_kwargs[name] = param_parsers[name](value)
        except (KeyError, ValueError):
            raise UsageError(
                f"Cannot set {name} to {value}. {args.job} has the settings {[*param_parsers]}"
            ) from None
    return job_kwargs


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a data folder and show its result."""
    job = get_all_jobs()[args.job]
    result_df = job(spark, args.data, **_parse_job_arguments(job, args))
    (overwrite(result_df, args.save) if args.save else result_df).show(
        args.rows, truncate=False
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    jobs = get_all_jobs()
    key_value_spec = {"action": "append", "default": [], "type": _parse_setting}
    argument_specs = {
        "export": {"help": "folder of CSV files"},
        "topics": {
            "help": "kafka://host:port, archive:FOLDER, or a folder that stands in for a broker"
        },
        "lake": {"help": "folder of the lake tables"},
        "gold": {"help": "folder for the KPI tables"},
        "snapshots": {"help": "folder of the archived KPI tables"},
        "number": {"type": int, "help": "number of a snapshot"},
        "folder": {"help": "folder for everything the command stores"},
        "data": {"help": "folder with the tables that the job reads"},
        "tables": {"choices": TABLE_GROUPS},
        "table": {"choices": sorted(_get_live_tables())},
        "job": {"choices": jobs, "metavar": "job", "help": "see the command list"},
        "--option": {
            **key_value_spec,
            "metavar": "NAME=VALUE",
            "help": "option of the topic source, such as a rate limit",
        },
        "--partitions": {
            **key_value_spec,
            "metavar": "TOPIC=COUNT",
            "help": "a topic's partition count, if not the usual one",
        },
        "--checkpoints": {
            "help": "folder for the checkpoints (default: checkpoints in the lake folder)"
        },
        "--history": {"help": "an existing lake whose rows the new tables start with"},
        "--every": {
            "default": "0 seconds",
            "metavar": "INTERVAL",
            "help": "least time between batches",
        },
        "--once": {
            "action": "store_true",
            "help": "process what has arrived, then stop",
        },
        "--mart": {
            "metavar": "URL",
            "help": "JDBC URL; other options come from spark.cartlake.mart.* settings",
        },
        "--output": {
            "help": "folder for the tables, checkpoints and models that the job stores"
        },
        "--set": {
            **key_value_spec,
            "metavar": "NAME=VALUE",
            "help": "a setting of the job, such as seed or cutoff",
        },
        "--save": {"help": "Parquet folder to overwrite with the result"},
        "--rows": {"type": int, "default": 20, "help": "rows to show"},
        "--master": {"help": "Spark master, unless spark-submit names one"},
        "--conf": {**key_value_spec, "metavar": "NAME=VALUE", "help": "Spark setting"},
    }
    parser = argparse.ArgumentParser(prog="cartlake")
    parser.set_defaults(partitions=[])
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that the command run takes.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        *arg_names: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in (*arg_names, "--master", "--conf"):
            subparser.add_argument(arg_name, **argument_specs[arg_name])

    add_command("validate", _validate, "export")
    add_command("publish", _publish, "export", "topics", "--option", "--partitions")
    add_command(
        "republish", _republish, "tables", "lake", "topics", "--option", "--partitions"
    )
    streaming_args = ("--option", "--every", "--once")
    add_command(
        "ingest",
        _ingest,
        "tables",
        "topics",
        "lake",
        "--checkpoints",
        "--history",
        *streaming_args,
    )
    add_command("gold", _gold, "lake", "gold", "--mart")
    add_command("restore", _restore, "snapshots", "number", "gold", "--mart")
    add_command("end-to-end", _run_end_to_end, "export", "folder", "--mart")
    add_command(
        "live",
        _run_live_table,
        "table",
        "topics",
        "lake",
        "folder",
        "--mart",
        *streaming_args,
    )
    add_command("run", _run_job, "job", "data", "--output", "--set", "--save", "--rows")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A session created here is always stopped, even on error."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    session = spark or build_session(
        f"cartlake-{args.command}", args.master, dict(args.conf)
    )
    try:
        args.action(session, args)
    except (ExportError, FileExistsError, FileNotFoundError, UsageError) as error:
        log.error("%s", error)
        return 1
    finally:
        if session is not spark:
            session.stop()
    return 0
