"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.jobs import review
from ledgerscan.jobs.alert_register import update_register
from ledgerscan.jobs.alerting import run_alerts
from ledgerscan.jobs.corrections import StoredLedger
from ledgerscan.jobs.ingest import run_ingest
from ledgerscan.jobs.ledger_profile import run_ledger_profile
from ledgerscan.jobs.monitoring import MonitoringRun
from ledgerscan.jobs.publishing import publish_dashboard
from ledgerscan.jobs.rule_check import run_rule_check
from ledgerscan.jobs.sender_profiles import SenderProfiles
from ledgerscan.models.fraud import score_payments, train_fraud_model
from ledgerscan.operators.explorer import ANY_LABEL, Selection
from ledgerscan.operators.parsing import ALL_HEADERS, OPTIONAL_HEADERS
from ledgerscan.queries.index import discover_queries
from ledgerscan.rules import RuleSet
from ledgerscan.schemas import (
    ACCOUNT_SCHEMA,
    ALERT_SCHEMA,
    PAYMENT_SCHEMA,
    UPDATE_SCHEMA,
)
from ledgerscan.session import get_session
from ledgerscan.sources.extracts import EXTRACT_FORMATS
from ledgerscan.sources.tables import (
    check_outputs,
    read_payments,
    read_table,
    replace_table,
)
from ledgerscan.streaming.figures import AlertKpiStream, HourlyVolumeStream
from ledgerscan.streaming.ledger import IngestStream, LedgerUpdateStream
from ledgerscan.streaming.rules import (
    DormancyStream,
    RapidMovementStream,
    StructuringStream,
    VelocityStream,
)
from ledgerscan.streaming.sources import stream_extracts, stream_table

# Console output is only a preview. Commands with larger results persist them or accept --output.
_MAX_DISPLAY_ROWS = 30

# Streaming jobs with Parquet input: name -> (job class, input schema, rule that configures the job).
_TABLE_STREAMS = {
    "structuring": (StructuringStream, PAYMENT_SCHEMA, "structuring"),
    "velocity": (VelocityStream, PAYMENT_SCHEMA, "velocity"),
    "dormancy": (DormancyStream, PAYMENT_SCHEMA, "dormancy"),
    "rapid-movement": (RapidMovementStream, PAYMENT_SCHEMA, "rapid_movement"),
    "hourly-volume": (HourlyVolumeStream, PAYMENT_SCHEMA, None),
    "ledger-updates": (LedgerUpdateStream, UPDATE_SCHEMA, None),
    "alert-kpis": (AlertKpiStream, ALERT_SCHEMA, None),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Invalid paths, columns and settings print a one-line error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerscan").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"ledgerscan: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV extracts into the stored payment table."""
    run_ingest(
        spark, args.source, args.table, args.quarantine, args.format, args.columns
    )


def _cmd_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the four rules over the stored payments and export the alerts."""
    run_alerts(spark, args.table, args.export, args.rules)


def _cmd_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, alert and summarize in one resumable run."""
    _show(
        MonitoringRun(
            spark, args.source, args.folder, args.format, args.rules, args.columns
        ).run()
    )


def _cmd_overview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the headline figures, alerts per rule, top accounts and velocity threshold of an export."""
    for df in (
        *review.summarize_export(spark, args.export, args.format),
        review.velocity_threshold(spark, args.export),
    ):
        _show(df)


def _cmd_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter an export by rule label, amount and account."""
    check_outputs(spark, [args.output] if args.output else [], inputs=[args.export])
    alerts = review.explore_export(
        spark, args.export, _build_selection(args), args.format
    ).alerts
    if args.output:
        review.write_drill_down(alerts, args.output)
    else:
        _show(alerts)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the alerts, and write their overview and whole drill-down for analysts."""
    _show(
        publish_dashboard(
            spark, args.table, args.folder, _build_selection(args), args.rules
        )
    )


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the days not yet covered to the register of flagged accounts."""
    _show(update_register(spark, args.table, args.register, args.last_day, args.rules))


def _cmd_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the exploration reports for a ledger and store its monitored payments."""
    _show(run_ledger_profile(spark, args.ledger, args.reports, args.table))


def _cmd_check_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Try the rules and the band prototypes on a payment table."""
    _show(run_rule_check(read_payments(spark, args.table), args.rules))


def _cmd_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed of changes into the ledger kept in a folder and refresh its alerts."""
    check_outputs(
        spark,
        [args.output] if args.output else [],
        inputs=[args.updates, args.start_from or args.updates],
    )
    ledger = StoredLedger(spark, args.folder)
    if args.start_from:
        ledger.load(read_payments(spark, args.start_from))
    alert_changes = ledger.refresh_alerts(
        read_table(spark, args.updates, UPDATE_SCHEMA, "update feed"), args.rules
    )
    _show(replace_table(alert_changes, args.output) if args.output else alert_changes)


def _cmd_add_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge payment tables into the stored sender profiles, each at most once."""
    SenderProfiles(spark, args.profiles).add_loads(
        {path: read_payments(spark, path) for path in args.loads}
    )


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the fraud model, and report its quality on the later period."""
    accounts = read_table(spark, args.accounts, ACCOUNT_SCHEMA, "customer register")
    train_fraud_model(
        read_payments(spark, args.table), accounts, args.model, args.last_training_step
    )


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score payments with a saved fraud model."""
    check_outputs(spark, [args.output], inputs=[args.table, args.accounts, args.model])
    accounts = read_table(spark, args.accounts, ACCOUNT_SCHEMA, "customer register")
    replace_table(
        score_payments(read_payments(spark, args.table), accounts, args.model),
        args.output,
    )


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    if args.job == "ingest":
        lines = stream_extracts(
            spark, args.source, files_per_batch=args.files_per_batch
        )
        job = IngestStream(lines, args.folder, args.columns)
    else:
        job_class, schema, rule = _TABLE_STREAMS[args.job]
        df = stream_table(spark, args.source, schema, args.files_per_batch)
        job = (
            job_class(df, args.folder, getattr(args.rules, rule))
            if rule
            else job_class(df, args.folder)
        )
    job.start(args.every).awaitTermination()


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    check_outputs(spark, [args.output] if args.output else [], inputs=[args.data_dir])
    result = discover_queries()[args.name](spark, args.data_dir)
    _show(replace_table(result, args.output) if args.output else result)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=100)


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(args.label, args.min_amount, args.max_amount, args.account)


def _parse_rule_set(text: str) -> RuleSet:
    try:
        return RuleSet.from_settings(json.loads(text, parse_float=Decimal))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerscan", description="Transaction monitoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, rules: bool = False
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if rules:
            example = '{"velocity": {"percentile": 99}}'
            subparser.add_argument(
                "--rules",
                type=_parse_rule_set,
                default=RuleSet(),
                help=f"thresholds, as in {example}",
            )
        return subparser

    ingest = add_command("ingest", _cmd_ingest, "source", "table", "quarantine")
    add_command("alerts", _cmd_alerts, "table", "export", rules=True)
    monitor = add_command("monitor", _cmd_monitor, "source", "folder", rules=True)
    for command_parser in (ingest, monitor):
        command_parser.add_argument("--format", choices=EXTRACT_FORMATS, default="csv")

    overview = add_command("overview", _cmd_overview, "export")
    explore = add_command("explore", _cmd_explore, "export")
    for command_parser in (overview, explore):
        command_parser.add_argument(
            "--format", choices=review.EXPORT_FORMATS, default="csv"
        )
    explore.add_argument(
        "--output", help="write all matching alerts here as CSV, largest first"
    )
    for command_parser in (
        explore,
        add_command("publish", _publish, "table", "folder", rules=True),
    ):
        command_parser.add_argument("--label", default=ANY_LABEL)
        command_parser.add_argument("--min-amount", type=float)
        command_parser.add_argument("--max-amount", type=float)
        command_parser.add_argument(
            "--account", default="", help="a regular expression"
        )

    add_command("daily", _cmd_daily, "table", "register", rules=True).add_argument(
        "--last-day", type=int
    )
    add_command("profile", _cmd_profile, "ledger", "reports", "table")
    add_command("check-rules", _cmd_check_rules, "table", rules=True)
    correct = add_command("correct", _cmd_correct, "updates", "folder", rules=True)
    correct.add_argument(
        "--start-from",
        metavar="TABLE",
        help="load this payment table into the folder first",
    )
    correct.add_argument("--output", help="write all alert changes here as Parquet")
    add_command("add-loads", _cmd_add_loads, "profiles").add_argument(
        "loads", nargs="+"
    )
    train = add_command("train", _cmd_train, "table", "accounts", "model")
    train.add_argument("--last-training-step", type=int, required=True)
    add_command("score", _cmd_score, "table", "accounts", "model", "output")

    stream = add_command("stream", _cmd_stream, rules=True)
    stream.add_argument("job", choices=["ingest", *_TABLE_STREAMS])
    stream.add_argument("source")
    stream.add_argument("folder")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    for command_parser in (ingest, monitor, stream):
        command_parser.add_argument(
            "--columns",
            nargs="*",
            default=OPTIONAL_HEADERS,
            help="further columns to store by name",
        )
    for command_parser in (ingest, monitor):
        command_parser.add_argument(
            "--all-columns",
            dest="columns",
            action="store_const",
            const=ALL_HEADERS,
            help="store all",
        )

    query = add_command("query", _cmd_query)
    query_docs = {
        name: inspect.getdoc(query_fn)
        for name, query_fn in sorted(discover_queries().items())
    }
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {doc}" for name, doc in query_docs.items()
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.add_argument("name", choices=query_docs, metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the whole result here as Parquet")
    return parser
