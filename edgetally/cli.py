"""Command-line interface with one subcommand per archive operation."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from edgetally import schemas
from edgetally.functions.categories import DEFAULT_RULES, Rule
from edgetally.functions.times import as_utc
from edgetally.jobs import (
    backfill,
    collect,
    compaction,
    exports,
    fallback,
    imports,
    migrations,
    snapshot,
    views,
)
from edgetally.operators import dashboard, probes, windows
from edgetally.operators.periods import GRANULARITIES, PERIODS
from edgetally.operators.reports import classify
from edgetally.plans.catalog import discover_plans
from edgetally.plans.inputs import AS_OF_SETTING
from edgetally.session import build_session
from edgetally.sources import archive, landing, service
from edgetally.sources.inputs import read_responses, stream_files
from edgetally.sources.json_lines import append_json
from edgetally.sources.parquet import write_parquet
from edgetally.sources.table import Table
from edgetally.sources.versions import ConcurrentWrite, Versions
from edgetally.streaming import bursts, collector_status, ingest, live_totals, rollup

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _rules_file(name: str) -> list[Rule]:
    return [Rule(**rule) for rule in json.loads(Path(name).read_text(encoding="utf-8"))]


_STREAMS = (
    "ingest",
    "collector-status",
    "rollup",
    "daily-split",
    "top-posts",
    "new-paths",
    "bursts",
)
_OPTIONS = {
    "--archive": {"required": True, "help": "location of the archive"},
    "--gigabytes-per-year": {
        "required": True,
        "type": int,
        "help": "how fast the archive is expected to grow",
    },
    "--landing": {"required": True, "help": "folder of landed JSON responses"},
    "--zones": {
        "required": True,
        "help": "Parquet table with zone_id and, optionally, zone_tag",
    },
    "--zone-id": {
        "required": True,
        "type": int,
        "help": "the zone to which the rows belong",
    },
    "--endpoint": {
        "required": True,
        "help": f"the service's URL; the token is ${service.TOKEN_VARIABLE}",
    },
    "--connections": {
        "type": int,
        "default": service.CONNECTIONS,
        "help": "requests in flight at a time",
    },
    "--dataset": {
        "choices": schemas.DATASET_GROUPS,
        "default": schemas.SAMPLED_DATASET,
    },
    "--hours": {"type": int, "help": "length of the window, unless --since is given"},
    "--since": {"help": "start of the window, in ISO 8601"},
    "--until": {"help": "end of the window; by default the start of the current hour"},
    "--window": {
        "required": True,
        "type": _time,
        "nargs": 2,
        "metavar": ("SINCE", "UNTIL"),
    },
    "--within": {
        "type": _time,
        "nargs": 2,
        "metavar": ("SINCE", "UNTIL"),
        "help": "read only this window",
    },
    "--metrics-of": {
        "help": "also ask for the metrics that this archive's migrations name"
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "the first UTC day to leave alone; by default today",
    },
    "--file-megabytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES // 2**20,
        "help": "size of merged files",
    },
    "--as-of": {"type": _time, "help": "the time to use in place of the clock"},
    "--rules": {
        "type": _rules_file,
        "default": DEFAULT_RULES,
        "help": "JSON file with an ordered rule list",
    },
    "--period": {"choices": PERIODS, "default": dashboard.DEFAULT_PERIOD},
    "--granularity": {
        "choices": GRANULARITIES,
        "default": dashboard.DEFAULT_GRANULARITY,
    },
    "--input": {"required": True, "help": "location to read"},
    "--to": {"required": True, "help": "location to write"},
    "--output": {
        "help": "write the whole result here as Parquet instead of showing its first rows"
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of catching up once"
    },
    "job": {"choices": _STREAMS},
    "--known": {"help": "for new-paths: the archive whose paths are not new"},
    "text": {"help": "a Spark SQL statement"},
    "name": {
        "choices": discover_plans(),
        "metavar": "name",
        "help": "one of those that 'plans' lists",
    },
}
_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _now(args: Arguments) -> datetime:
    return args.as_of or datetime.now(UTC)


def _build_live_source(
    spark: SparkSession, args: Arguments, stored: Table | None
) -> tuple[DataFrame, landing.Source]:
    zones = spark.read.parquet(args.zones)
    metrics = archive.get_collected_metrics(stored) if stored else ()
    return zones, service.live_source(
        service.http_transport(args.endpoint), zones, args.connections, metrics
    )


_SERVICE_OPTIONS = ("--zones", "--endpoint", "--connections", "--landing", "--as-of")


@_command("--archive", "--gigabytes-per-year")
def run_create(spark: SparkSession, args: Arguments) -> None:
    """Create an empty archive partitioned for its expected size. If skipped, the first load partitions by day."""
    archive.open_archive(
        spark, args.archive, archive.choose_layout(args.gigabytes_per_year * 10**9)
    )


@_command(*_SERVICE_OPTIONS, "--hours", "--dataset", "--output")
def run_probe(spark: SparkSession, args: Arguments) -> DataFrame:
    """Probe a dataset for every zone, write the responses to the landing folder and report the results."""
    transport = service.http_transport(args.endpoint)
    zones = spark.read.parquet(args.zones)
    now = _now(args)
    planned_probes = probes.plan_probes(
        zones, now, args.dataset, args.hours or probes.PROBE_HOURS
    )
    folder = landing.get_attempt_folder(args.landing, now)
    append_json(
        service.send_probes(transport, planned_probes, zones, args.connections), folder
    )
    return probes.build_probe_report(
        read_responses(spark, folder, schemas.PROBE_RESPONSES_SCHEMA)
    )


@_command(*_SERVICE_OPTIONS, "--hours", "--since", "--until", "--metrics-of")
def run_fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch a time window for every zone into the landing folder."""
    zones, source = _build_live_source(
        spark, args, args.metrics_of and Table.open(spark, args.metrics_of)
    )
    now = _now(args)
    runs = windows.start_runs(zones, now, args.hours, args.since, args.until)
    landing.fetch_chunks(
        windows.plan_chunks(runs), source, landing.get_attempt_folder(args.landing, now)
    )


@_command("--landing", "--archive")
def run_collect(spark: SparkSession, args: Arguments) -> collect.LoadReport:
    """Load runs from the landing folder into the archive."""
    return collect.collect(spark, args.landing, args.archive)


@_command(*_SERVICE_OPTIONS, "--hours", "--since", "--until", "--archive")
def run_backfill(spark: SparkSession, args: Arguments) -> collect.LoadReport:
    """Backfill a long time window for every zone, loading each zone atomically."""
    table = archive.open_archive(spark, args.archive)
    zones, source = _build_live_source(spark, args, table)
    return backfill.backfill(
        table,
        zones,
        source,
        args.landing,
        _now(args),
        args.hours,
        args.since,
        args.until,
    )


@_command(*_SERVICE_OPTIONS, "--archive")
def run_repair(spark: SparkSession, args: Arguments) -> collect.LoadReport:
    """Fetch and load missing or truncated hours that are still within the service's retention period."""
    table = Table.open(spark, args.archive)
    zones, source = _build_live_source(spark, args, table)
    return backfill.repair(table, zones, source, args.landing, _now(args))


@_command(*_SERVICE_OPTIONS, "--hours", "--since", "--until", "--archive", "--output")
def run_fallback(spark: SparkSession, args: Arguments) -> DataFrame:
    """Collect a window of unsampled totals (no path breakdown) alongside the archive and list failed requests."""
    zones = spark.read.parquet(args.zones)
    transport = service.http_transport(args.endpoint)
    source = partial(
        service.send_probes, transport, zones=zones, connections=args.connections
    )
    fallback.collect_fallback(
        args.archive,
        zones,
        source,
        args.landing,
        _now(args),
        args.hours,
        args.since,
        args.until,
    )
    return fallback.read_failed_requests(spark, args.archive)


@_command("--archive", "--output")
def run_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show hourly totals by country and status, using 'fallback' data where the archive has none."""
    return fallback.read_totals_with_fallback(spark, args.archive)


@_command("--input", "--archive", "--output")
def run_fill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fill missing hours from an unvalidated secondary Parquet archive and count the quarantined rows."""
    imports.import_missing_hours(spark, args.input, args.archive)
    return (
        imports.read_quarantined_rows(spark, args.archive)
        .groupBy("origin", "reason")
        .count()
    )


@_command("--input", "--zone-id", "--archive")
def run_import(spark: SparkSession, args: Arguments) -> None:
    """Import one site's existing hourly statistics from Parquet."""
    archive.import_zone(spark, args.input, args.zone_id, args.archive)


@_command("--archive", "--output")
def run_rejected(spark: SparkSession, args: Arguments) -> DataFrame:
    """List rejected runs with their rejection reasons."""
    return collect.rejected_runs(spark, args.archive)


@_command("--input", "--archive", "--window")
def run_replace_window(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a time window with a Parquet batch of fact rows."""
    archive.replace_window(
        spark.read.schema(schemas.FACTS_SCHEMA).parquet(args.input),
        args.archive,
        *args.window,
    )


@_command("text", "--archive", "--within", "--rules", "--as-of", "--output")
def run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL over the archive and its views."""
    facts = archive.read_archive(spark, args.archive, args.within)
    return views.run_sql(facts, args.text, _now(args), rules=args.rules)


@_command(
    "--archive", "--zones", "--to", "--period", "--granularity", "--rules", "--as-of"
)
def run_export(spark: SparkSession, args: Arguments) -> None:
    """Export the five dashboard datasets as JSON."""
    classified = classify(archive.read_archive(spark, args.archive), args.rules)
    zones = spark.read.parquet(args.zones)
    exports.export_reports(
        classified, zones, args.to, _now(args), args.period, args.granularity
    )


@_command("--archive", "--zones", "--to", "--rules", "--as-of")
def run_export_static(spark: SparkSession, args: Arguments) -> str:
    """Export a JSON document for every combination of zone and dashboard options, and print the folder to host."""
    classified = classify(archive.read_archive(spark, args.archive), args.rules)
    return exports.export_static_dashboard(
        classified, spark.read.parquet(args.zones), args.to, _now(args)
    )


@_command("--archive", "--to", "--rules", "--as-of")
def run_snapshot(spark: SparkSession, args: Arguments) -> str:
    """Back up the archive to a timestamped folder."""
    return snapshot.back_up(
        Table.open(spark, args.archive), args.to, _now(args), args.rules
    )


@_command("--input", "--archive")
def run_restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a snapshot as a new archive."""
    snapshot.restore_archive(snapshot.open_snapshot(spark, args.input), args.archive)


@_command("--archive")
def run_migrate(spark: SparkSession, args: Arguments) -> list[migrations.Migration]:
    """Apply pending schema migrations to the archive."""
    return migrations.migrate(Table.open(spark, args.archive))


@_command("--archive", "--before", "--file-megabytes")
def run_compact(spark: SparkSession, args: Arguments) -> compaction.CompactionReport:
    """Compact small files for completed days and list the superseded folders for manual deletion."""
    return compaction.compact(
        spark,
        args.archive,
        args.before or datetime.now(UTC).date(),
        args.file_megabytes * 2**20,
    )


@_command("--input")
def run_superseded(spark: SparkSession, args: Arguments) -> str:
    """List the folders and version files that a table no longer references."""
    folders = Table.open(spark, args.input).superseded_folders()
    return "\n".join(folders + Versions(spark, args.input).superseded_files())


@_command("job", "--input", "--to", "--every", "--rules", "--known")
def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over landed JSON responses (ingest, collector-status) or a Parquet request log."""
    if args.job == "new-paths" and not args.known:
        raise ValueError("new-paths needs --known")
    if args.job in ("ingest", "collector-status"):
        stream_df = stream_files(
            spark, args.input, schemas.LANDED_RESPONSES_SCHEMA, "json"
        )
    else:
        stream_df = stream_files(spark, args.input, schemas.REQUEST_LOG_SCHEMA)
    job_launchers = {
        "ingest": lambda: ingest.start_ingest(
            stream_df, args.to, args.every, rules=args.rules
        ),
        "collector-status": lambda: collector_status.start_collector_status(
            stream_df, args.to, args.every
        ),
        "rollup": lambda: rollup.start_hourly_rollup(stream_df, args.to, args.every),
        "daily-split": lambda: live_totals.start_daily_split(
            stream_df, args.to, args.every, args.rules
        ),
        "top-posts": lambda: live_totals.start_top_posts(
            stream_df, args.to, args.every, args.rules
        ),
        "new-paths": lambda: live_totals.start_new_path_alerts(
            stream_df,
            archive.read_archive(spark, args.known),
            args.to,
            args.every,
            args.rules,
        ),
        "bursts": lambda: bursts.start_burst_detection(
            stream_df, args.to, args.every, args.rules
        ),
    }
    job_launchers[args.job]().awaitTermination()


@_command()
def run_plans(spark: SparkSession, args: Arguments) -> str:
    """List the reports and analyses that 'plan' can run."""
    return "\n".join(
        f"{name:26}{plan.__doc__.splitlines()[0]}"
        for name, plan in discover_plans().items()
    )


@_command("name", "--input", "--as-of", "--output")
def run_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report or analysis over a folder of input tables."""
    spark.conf.set(AS_OF_SETTING, _now(args).isoformat())
    return discover_plans()[args.name](spark, args.input)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "edgetally", description="Archive and analyse sampled CDN traffic."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def execute(spark: SparkSession, args: Arguments) -> None:
    result = args.command(spark, args)
    if isinstance(result, DataFrame) and args.output:
        write_parquet(result, args.output)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=80)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("edgetally.plans").setLevel(logging.INFO)
    try:
        execute(build_session(), args)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        ConcurrentWrite,
        AnalysisException,
    ) as error:
        raise SystemExit(f"error: {str(error).strip().splitlines()[0]}") from error
