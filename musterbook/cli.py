"""The command line: publish reports, refresh the catalog, follow a stream, or run any one job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from musterbook import plans, schemas
from musterbook.operators.venues import VenueRules
from musterbook.publishing import handouts, run
from musterbook.scratch import stage_table
from musterbook.session import build_session
from musterbook.sources import csv_exports
from musterbook.sources.datasets import FORMATS, write_dataset
from musterbook.sources.tables import Tables
from musterbook.streaming import intake, people, staffing
from musterbook.streaming.job import read_parquet_stream

EXIT_STOPPED = 1
EXIT_REFUSED = 2

# Job name -> (factory, input streams). Factories take a session, state directory and static tables.
LIVE_JOBS = {
    "ingest": (
        lambda spark, state_dir, tables: intake.SignupIngest(
            spark, state_dir, tables.rules
        ),
        ["signups"],
    ),
    "rate": (
        lambda spark, state_dir, tables: intake.SignupRate(
            spark, state_dir, tables.rules
        ),
        ["signups"],
    ),
    "sessions": (
        lambda spark, state_dir, _: intake.SignupSessions(spark, state_dir),
        ["signups"],
    ),
    "cancellations": (
        lambda spark, state_dir, _: intake.QuickCancellations(spark, state_dir),
        ["signups", "changes"],
    ),
    "coverage": (
        lambda _, state_dir, tables: staffing.CoverageBoard(
            state_dir, tables.catalog, tables.rules
        ),
        ["signups"],
    ),
    "roster": (
        lambda _, state_dir, tables: staffing.LiveRoster(
            state_dir, tables.catalog, tables.rules
        ),
        ["signups"],
    ),
    "alerts": (
        lambda _, state_dir, tables: staffing.FullShiftAlerts(
            state_dir, tables.catalog, tables.rules
        ),
        ["signups"],
    ),
    "contacts": (
        lambda spark, state_dir, _: people.ContactList(spark, state_dir),
        ["signups"],
    ),
    "shirts": (
        lambda spark, state_dir, _: people.ShirtCounts(spark, state_dir),
        ["signups"],
    ),
    "workload": (
        lambda _, state_dir, tables: people.Workload(state_dir, tables.export),
        ["changes"],
    ),
}
_VISIBLE_OPTION_HELP = (
    "narrow the signup log, and leave contact details off the check-in roster"
)
_STREAM_SCHEMAS = {"signups": schemas.SIGNUPS, "changes": schemas.SIGNUP_CHANGES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Returns 1 if strict validation fails, and 2 if the command is rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except (
        schemas.MissingColumnsError,
        FileExistsError,
        argparse.ArgumentError,
    ) as error:
        print(f"refused: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _publish(arguments: argparse.Namespace) -> int:
    spark = _get_session()
    settings = run.RunSettings(
        event=arguments.event,
        run_time=arguments.run_time or datetime.now(timezone.utc),
        strict=arguments.mode == "strict",
        file_format=arguments.format,
        resume=arguments.resume,
        visible_only=arguments.visible_only,
    )
    rules_df = _read_table(arguments.rules, csv_exports.VENUE_RULES)
    rules = VenueRules(
        schemas.conform_to_schema(rules_df, schemas.VENUE_RULES, "venue rules").dropna()
    )
    inputs = (arguments.signups, arguments.shifts)
    if arguments.input_format == "csv":
        outcome = run.publish_from_csv(
            spark, *inputs, rules, arguments.output, settings
        )
    else:
        outcome = run.publish(
            *map(spark.read.parquet, inputs), rules, arguments.output, settings
        )
    if not outcome.published:
        print(
            f"stopped by {outcome.fatal_findings} fatal findings and {outcome.refused_files} "
            "refused files; the published reports are unchanged",
            file=sys.stderr,
        )
        return EXIT_STOPPED
    run.open_report_store(spark, arguments.output).summary().orderBy("dataset").show()
    return 0


def _refresh_catalog(arguments: argparse.Namespace) -> None:
    source = _read_table(arguments.source, csv_exports.SHIFT_SHEET)
    snapshot = handouts.snapshot_catalog(source, arguments.target, arguments.order)
    print(f"{snapshot.count()} rows in {arguments.target}")


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    job_factory, inputs = LIVE_JOBS[arguments.job]
    input_dirs = {name: getattr(arguments, name) for name in inputs}
    if not all(input_dirs.values()):
        raise argparse.ArgumentError(
            None, f"{arguments.job} needs --{' and --'.join(inputs)}"
        )
    spark = _get_session()
    streams = (
        read_parquet_stream(
            spark, input_dir, _STREAM_SCHEMAS[name], arguments.files_per_batch
        )
        for name, input_dir in input_dirs.items()
    )
    job = job_factory(spark, arguments.state, Tables(spark, arguments.data))
    job.start(*streams, every=arguments.every).awaitTermination()
    job.result().show()


def _run_query(arguments: argparse.Namespace) -> None:
    query = plans.all_queries()[arguments.name]
    query_kwargs = {"visible_only": True} if arguments.visible_only else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise argparse.ArgumentError(None, f"{arguments.name} has no narrower view")
    result = query(_get_session(), arguments.data, **query_kwargs)
    if arguments.output:
        write_dataset(result, arguments.output, arguments.format)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(plans.all_queries().items()):
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _read_table(path: str, layout: csv_exports.CsvLayout) -> DataFrame:
    """Read a table as CSV if its path ends in ``.csv``, otherwise as Parquet."""
    if not path.rstrip("/").lower().endswith(".csv"):
        return _get_session().read.parquet(path)
    result = csv_exports.read_folder(_get_session(), path, layout)
    if rejection := result.refused.first():
        raise argparse.ArgumentError(None, f"{rejection.file}: {rejection.reason}")
    return stage_table(result.rows)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    publish = commands.add_parser(
        "publish", help="validate, seat volunteers, replace the reports"
    )
    publish.set_defaults(command=_publish)
    publish.add_argument("--signups", required=True, help="the signup export")
    publish.add_argument("--shifts", required=True, help="the shift catalog")
    publish.add_argument(
        "--input-format", choices=("parquet", "csv"), default="parquet"
    )
    publish.add_argument(
        "--rules", required=True, help="Parquet, or a .csv of Keyword,Location"
    )
    publish.add_argument(
        "--output", required=True, help="folder for reports and findings"
    )
    publish.add_argument("--event", required=True, help="the name shown in the reports")
    publish.add_argument("--mode", choices=("strict", "lenient"), default="strict")
    publish.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in GMT; default: now"
    )
    publish.add_argument("--format", choices=FORMATS, default="parquet")
    publish.add_argument(
        "--visible-only", action="store_true", help=_VISIBLE_OPTION_HELP
    )
    publish.add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped run with the same inputs and --run-time completed",
    )

    refresh = commands.add_parser(
        "refresh-catalog", help="copy the live sheet to the CSV catalog"
    )
    refresh.set_defaults(command=_refresh_catalog)
    refresh.add_argument(
        "--source", required=True, help="the sheet, as Parquet or a .csv"
    )
    refresh.add_argument("--target", required=True, help="folder of the CSV copy")
    refresh.add_argument(
        "--order", default="sheet_row", help="the column that orders the rows"
    )

    follow = commands.add_parser(
        "follow", help="keep a report current as Parquet files land"
    )
    follow.set_defaults(command=_run_streaming_job)
    follow.add_argument("job", choices=LIVE_JOBS)
    follow.add_argument(
        "--data", required=True, help="folder of the fixed input tables"
    )
    follow.add_argument(
        "--state", required=True, help="folder for the checkpoint and the tables"
    )
    follow.add_argument("--signups", help="folder in which new signups land")
    follow.add_argument("--changes", help="folder in which the change feed lands")
    follow.add_argument(
        "--every", help="such as '1 minute'; default: catch up and stop"
    )
    follow.add_argument("--files-per-batch", type=int)

    query = commands.add_parser("query", help="run one job on a folder of input tables")
    query.set_defaults(command=_run_query)
    query.add_argument("name", choices=sorted(plans.all_queries()), metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="where to write the result; default: show its first rows"
    )
    query.add_argument("--format", choices=FORMATS, default="parquet")
    query.add_argument("--visible-only", action="store_true", help=_VISIBLE_OPTION_HELP)

    commands.add_parser("list", help="name the jobs that query runs").set_defaults(
        command=_list_queries
    )
    return parser
