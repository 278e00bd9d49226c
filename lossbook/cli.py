"""Command-line interface. See ``python -m lossbook --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossbook.analytics import queries as analytics_queries
from lossbook.feeds import FEEDS
from lossbook.functions.literals import create_literal_df
from lossbook.history import queries as history_queries
from lossbook.history.customers import update_customer_versions
from lossbook.history.policies import update_policy_versions
from lossbook.models import queries as model_queries
from lossbook.models.referrals import train_fraud_model, score_new_claims
from lossbook.plans import queries as layer_queries
from lossbook.plans import runs
from lossbook.plans.bronze import run_bronze
from lossbook.plans.erasure import erase_customers
from lossbook.plans.gold import run_gold
from lossbook.plans.layers import DATASETS, control_totals, run_layers
from lossbook.plans.maintenance import expire_silver, repair_fact
from lossbook.plans.privacy import MEMBERSHIPS, as_seen_by, set_memberships
from lossbook.plans.rollback import withdraw_files
from lossbook.plans.silver import run_silver
from lossbook.plans.views import VIEWS
from lossbook.quality import queries as quality_queries
from lossbook.quality.arrivals import update_inventory
from lossbook.quality.column_types import infer_feed_schemas
from lossbook.quality.files import quarantine_malformed_lines
from lossbook.quality.typed_load import run_typed_bronze
from lossbook.reports import REPORTS
from lossbook.session import build_session, run_concurrently
from lossbook.sources.catalog import publish
from lossbook.sources.landing import LandingError, LandingFolder
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming import queries as stream_queries
from lossbook.streaming.claim_quality import update_daily_claim_quality
from lossbook.streaming.current_claims import (
    update_current_claims,
    update_status_totals,
)
from lossbook.streaming.episodes import update_episodes
from lossbook.streaming.notices import update_daily_close, update_rolling_counts
from lossbook.streaming.policy_match import update_policy_matches
from lossbook.streaming.premium_alerts import update_premium_alerts

_QUERY_MODULES = (
    runs,
    layer_queries,
    quality_queries,
    history_queries,
    analytics_queries,
    stream_queries,
    model_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

MONITORS: dict[str, Callable[[Warehouse], None]] = {
    "claim_episodes": update_episodes,
    "claim_policy_matches": update_policy_matches,
    "current_claims": update_current_claims,
    "current_status_totals": update_status_totals,
    "customer_versions": update_customer_versions,
    "daily_claim_quality": update_daily_claim_quality,
    "daily_notice_close": update_daily_close,
    "policy_versions": update_policy_versions,
    "premium_breach_alerts": update_premium_alerts,
    "rolling_notice_counts": update_rolling_counts,
}

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _write_or_show(QUERIES[args.name](spark, args.archive), args)
        return
    try:
        args.handle(Warehouse(spark, args.warehouse, args.prefix), args)
    except (FileNotFoundError, LandingError) as error:
        raise SystemExit(str(error)) from error


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    match args.command:
        case "run":
            run_layers(warehouse, _build_landing_folder(args), args.strict)
            control_totals(warehouse).show(len(DATASETS), truncate=False)
        case "bronze":
            (run_typed_bronze if args.typed else run_bronze)(
                warehouse, _build_landing_folder(args)
            )
        case "silver":
            run_silver(warehouse, strict=args.strict)
        case "gold":
            run_gold(warehouse)


def _examine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    match args.command:
        case "check-files":
            for check in (
                quarantine_malformed_lines,
                infer_feed_schemas,
                update_inventory,
            ):
                check(warehouse, _build_landing_folder(args))
        case "monitor":
            names = set(args.names or MONITORS)
            run_concurrently(
                warehouse.spark, (partial(MONITORS[name], warehouse) for name in names)
            )
        case "learn-fraud":
            train_fraud_model(warehouse, warehouse.spark.read.parquet(args.audits))
        case "score-fraud":
            score_new_claims(warehouse)
    publish(warehouse)


def _maintain(warehouse: Warehouse, args: argparse.Namespace) -> None:
    spark = warehouse.spark
    match args.command:
        case "repair":
            print(f"Repaired {repair_fact(warehouse).count()} claims.")
        case "expire":
            expire_silver(warehouse, _FEEDS_BY_NAME[args.feed], args.before)
        case "withdraw":
            files = [(args.feed, path) for path in args.files]
            files = create_literal_df(spark, files, "feed string, source_file string")
            _write_or_show(withdraw_files(warehouse, files), args)
        case "erase":
            for folder in erase_customers(warehouse, spark.read.parquet(args.requests)):
                print(f"Still to be deleted: {folder}")
        case "members":
            set_memberships(warehouse, spark.read.parquet(args.memberships))
        case "compact":
            warehouse.named(args.name).compact()
            publish(warehouse)
        case "superseded":
            for table in warehouse.tables().values():
                for folder in table.superseded_folders():
                    print(f"{table.path}/{folder}")
        case "publish":
            print(*publish(warehouse), sep="\n")


def _read(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if args.command == "tables":
        for name, table in warehouse.tables().items():
            print(f"{table.dataset.layer}/{name}: {table.dataset.description}")
        return
    if args.command == "report":
        df = REPORTS[args.name](warehouse)
    else:
        table = warehouse.named(args.name)
        view = next((view for view in VIEWS if view.name == args.name), None)
        df = view.present(warehouse) if view else table.read()
    if args.reader or warehouse.table(MEMBERSHIPS).version():
        df = as_seen_by(warehouse, df, args.reader)
    _write_or_show(df, args)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser, landing_parser, strict_parser, output_parser, reader_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_parser.add_argument(
        "--prefix", default="lossbook", help="start of the SQL database names"
    )
    landing_parser.add_argument(
        "--landing", required=True, help="folder of the delivered CSV files"
    )
    landing_parser.add_argument(
        "--arrival-log", help="Parquet table of arrival times, for copied files"
    )
    landing_parser.add_argument(
        "--skip-hidden", action="store_true", help="ignore names led by _ or ."
    )
    strict_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable value"
    )
    output_parser.add_argument(
        "--output", help="new folder to write as Parquet, in place of printing"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="number of rows to print"
    )
    reader_parser.add_argument(
        "--reader", help="whose rights apply, by default the session's user's"
    )

    parser = argparse.ArgumentParser(
        prog="lossbook", description="Motor insurance analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        handler: Callable, name: str, text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=text, description=text, parents=(warehouse_parser, *parents)
        )
        subparser.set_defaults(handle=handler)
        return subparser

    add_load_command = partial(add_command, _load)
    add_load_command(
        "run", "take new files through all three layers", landing_parser, strict_parser
    )
    bronze_parser = add_load_command("bronze", "load new files", landing_parser)
    bronze_parser.add_argument(
        "--typed", action="store_true", help="into tables with inferred types"
    )
    add_load_command("silver", "clean new bronze rows", strict_parser)
    add_load_command("gold", "update the star model and refresh the indicators")

    add_publish_command = partial(add_command, _examine)
    add_publish_command(
        "check-files",
        "quarantine malformed lines, infer types and digest files",
        landing_parser,
    )
    monitor_parser = add_publish_command(
        "monitor", "update history and monitor tables, by default all"
    )
    monitor_parser.add_argument("names", nargs="*", choices=MONITORS)
    train_parser = add_publish_command(
        "learn-fraud", "fit the fraud model to the stored fact"
    )
    train_parser.add_argument("audits", help="Parquet table of claim_id and is_fraud")
    add_publish_command("score-fraud", "score and refer the claims that came since")

    add_maintenance_command = partial(add_command, _maintain)
    add_maintenance_command(
        "repair", "complete fact rows whose policy or customer came late"
    )
    expire_parser = add_maintenance_command("expire", "delete a feed's old silver rows")
    expire_parser.add_argument("feed", choices=_FEEDS_BY_NAME)
    expire_parser.add_argument(
        "before", type=_moment, help="time of arrival, UTC by default"
    )
    withdraw_parser = add_maintenance_command(
        "withdraw", "back faulty files out of all three layers", output_parser
    )
    withdraw_parser.add_argument("feed", choices=_FEEDS_BY_NAME)
    withdraw_parser.add_argument(
        "files", nargs="+", help="paths below the landing folder"
    )
    erase_parser = add_maintenance_command(
        "erase", "erase customers, and list the old folders that must then go"
    )
    erase_parser.add_argument("requests", help="Parquet table with customer_id")
    members_parser = add_maintenance_command(
        "members", "set who may see names and cities"
    )
    members_parser.add_argument(
        "memberships", help="Parquet table of user_name and group_name"
    )
    add_maintenance_command(
        "compact", "rewrite a table as one clustered set of files"
    ).add_argument("name")
    add_maintenance_command(
        "superseded", "list the folders that no table needs any more"
    )
    add_maintenance_command("publish", "enter all stored tables in the catalog")

    add_read_command = partial(add_command, _read)
    add_read_command("tables", "list the stored tables")
    add_read_command(
        "show", "print or export a stored table", output_parser, reader_parser
    ).add_argument("name")
    report_parser = add_read_command(
        "report",
        "run a report or model over the stored tables",
        output_parser,
        reader_parser,
    )
    report_parser.add_argument("name", choices=REPORTS)

    query_parser = subparsers.add_parser(
        "query", help="run a query over the archive", parents=[output_parser]
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument(
        "--archive", required=True, help="folder of the archived Parquet tables"
    )
    return parser


def _build_landing_folder(args: argparse.Namespace) -> LandingFolder:
    return LandingFolder(args.landing, args.arrival_log, skip_hidden=args.skip_hidden)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
