"""The command line: one command for each job, to be called by any scheduler."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmstrata.functions.times import utc_now
from filmstrata.jobs import (
    alerts,
    dashboard,
    end_to_end,
    lineage,
    polling,
    publishing,
    quality,
)
from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.logs import RunLog, load_history
from filmstrata.jobs.refresh import refresh
from filmstrata.jobs.runs import Outcome, logged_run
from filmstrata.jobs.targets import TARGETS
from filmstrata.models import recommendations, tastes
from filmstrata.plans import dead_letters, health, keyed, monitoring
from filmstrata.plans.column_rules import data_dictionary
from filmstrata.plans.dashboard import PANELS
from filmstrata.plans.datasets import DATASETS
from filmstrata.plans.quality import latest_results, quality_summary, recent_failures
from filmstrata.session import build_session
from filmstrata.sources.arrivals import IN_PROGRESS_PATTERNS
from filmstrata.sources.filesystem import LeaseHeld
from filmstrata.sources.schemas import CORE_BRONZE_TABLES, STAGED_FILES_SCHEMA
from filmstrata.sources.scratch import scratch_scope
from filmstrata.sources.warehouse import Warehouse
from filmstrata.streaming import audience_summaries
from filmstrata.streaming.capture import CAPTURES
from filmstrata.streaming.ingestion import FileLoader
from filmstrata.streaming.safe_merge import start_safe_merge

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], DataFrame | None]

STATUS_VIEWS: dict[str, Callable[[Warehouse, datetime], DataFrame]] = {
    "loads": lambda warehouse, now: monitoring.recent_loads(
        load_history(warehouse).read(), now
    ),
    "runs": lambda warehouse, now: monitoring.latest_runs(RunLog(warehouse).read()),
    "sla": lambda warehouse, now: monitoring.sla_status(RunLog(warehouse).read(), now),
    "usage": lambda warehouse, now: monitoring.usage_today(
        RunLog(warehouse).read(), now
    ),
    "tasks": lambda warehouse, now: monitoring.task_dependents(
        RunLog(warehouse).read()
    ),
    "quality": lambda warehouse, now: quality_summary(
        quality.results_history(warehouse).read(), now
    ),
    "failed-checks": lambda warehouse, now: recent_failures(
        quality.results_history(warehouse).read(), now
    ),
    "latest-checks": lambda warehouse, now: latest_results(
        quality.results_history(warehouse).read()
    ),
    "queues": lambda warehouse, now: dead_letters.summarize_queues(
        Queues(warehouse).read()
    ),
    "recent-failures": lambda warehouse, now: dead_letters.recent_failures(
        Queues(warehouse).read(), now
    ),
    "aging-failures": lambda warehouse, now: dead_letters.aging_failures(
        Queues(warehouse).read(), now
    ),
}


def logged(command: Command) -> Command:
    """Put each run of a command in the run log, and its failure in the error log, where the alerts see it."""

    @wraps(command)
    def run(warehouse: Warehouse, arguments: Arguments) -> DataFrame | None:
        with logged_run(warehouse, command.__name__, arguments.clock()):
            return command(warehouse, arguments)

    return run


@logged
def ingest(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load the new files below a folder into bronze, once or continuously."""
    loader = FileLoader(warehouse, arguments.clock)
    loader.watch(
        arguments.folder, arguments.every, arguments.name, arguments.unfinished
    ).awaitTermination()


@logged
def load_staged(warehouse: Warehouse, arguments: Arguments) -> None:
    """Land the new texts of a staging table as files and load them into bronze."""
    FileLoader(warehouse, arguments.clock).load_staged(
        _read_staged_files(warehouse, arguments), arguments.clear
    )


@logged
def capture(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge bronze's new rows into keyed silver tables, once or continuously."""
    _await_all(
        [
            CAPTURES[name](warehouse, arguments.clock).start(arguments.every)
            for name in arguments.tables
        ]
    )


@logged
def poll(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Run the captures that have rows pending, and audit what each had and did."""
    return polling.poll_captures(
        warehouse,
        arguments.clock(),
        set(polling.POLLED_CAPTURES) - set(arguments.suspend),
    )


@logged
def safe_merge(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge new title deliveries all or nothing, with dead letters for those that repeat a key."""
    start_safe_merge(warehouse, arguments.every, arguments.clock).awaitTermination()


def pending(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Tell what each capture has yet to consume or, given a time, which feeds have gained rows since."""
    if arguments.after is None:
        return polling.pending_rows(warehouse)
    return health.pending_changes(
        warehouse.bronze(), dict.fromkeys(CORE_BRONZE_TABLES, arguments.after)
    )


@logged
def changes(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Publish the net inserts and deletes in the movie list since a time."""
    feed = keyed.title_changes(warehouse.bronze()["title_basics"], arguments.since)
    return warehouse.publish("silver", "title_change_feed", feed)


def scheduled_refresh(warehouse: Warehouse, arguments: Arguments) -> None:
    """Refresh the keyed silver and gold tables from all of bronze, then check quality."""
    _print_outcomes(
        refresh(
            warehouse,
            arguments.clock(),
            targets=arguments.only or TARGETS,
            force=arguments.force,
        )
    )


def files_to_gold(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load a staging table's new files and refresh everything."""
    _print_outcomes(
        end_to_end.files_to_gold(
            warehouse, _read_staged_files(warehouse, arguments), arguments.clock()
        )
    )


@logged
def publish(warehouse: Warehouse, arguments: Arguments) -> None:
    """Rebuild chosen silver or gold datasets."""
    publishing.publish(warehouse, arguments.datasets, arguments.clock())


@logged
def marts(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Rebuild silver and the analytic marts."""
    return publishing.build_gold_marts(warehouse, arguments.clock())


@logged
def star(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Rebuild the star schema."""
    return publishing.build_star_schema(warehouse, arguments.clock())


def report(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Show one dashboard panel from the published marts."""
    return PANELS[arguments.panel](
        publishing.read_published_tables(warehouse), **dict(arguments.choices)
    )


@logged
def publish_dashboard(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Rebuild gold and publish the data of every dashboard panel."""
    choices = dashboard.Choices(arguments.years, arguments.genres, arguments.tag)
    return dashboard.publish_dashboard(warehouse, arguments.clock(), choices).drop(
        "folder"
    )


@logged
def audience(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Summarise new rating deliveries and estimate the raters per genre and year."""
    return audience_summaries.genre_audience(
        audience_summaries.summarise_new_deliveries(warehouse)
    )


@logged
def recommend(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Learn tastes from all ratings and publish ten recommendations for each user."""
    ratings, movies = (warehouse.bronze()[name] for name in ("ml_ratings", "ml_movies"))
    chosen = recommendations.recommend(tastes.train(ratings), ratings, movies)
    return warehouse.publish("gold", "recommendations", chosen)


def backtest(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Measure how well tastes learned from the deliveries before a time predict the later ratings."""
    return tastes.prediction_errors(
        tastes.backtest(warehouse.bronze()["ml_ratings"], arguments.cutoff)
    )


@logged
def check(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Run the quality suite and store its results."""
    now = arguments.clock()
    return quality.run_quality_suite(
        warehouse, now, checks=quality.all_checks(now) if arguments.all else None
    )


@logged
def check_tables(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Grade a layer's stored tables by their age, without loading or rebuilding them."""
    checks = {
        "bronze": quality.check_bronze_tables,
        "gold": quality.check_gold_freshness,
    }
    return checks[arguments.layer](warehouse, arguments.clock())


def rules(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Count the violations of the registered column rules."""
    return quality.count_rule_violations(warehouse)


@logged
def sweep(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Quarantine bad bronze rows and retry failed merges."""
    now = arguments.clock()
    hours = arguments.last_hours
    return Queues(warehouse).sweep(
        now, None if hours is None else now - timedelta(hours=hours)
    )


@logged
def reprocess(warehouse: Warehouse, arguments: Arguments) -> None:
    """Close a table's failed loads and advance the retries of failed merges."""
    queues, now = Queues(warehouse), arguments.clock()
    print(
        f"closed {queues.mark_reprocessed(arguments.table, now).touched} failed loads"
    )
    print(f"retried {queues.retry_merges(now).touched} failed merges")


@logged
def resolve(warehouse: Warehouse, arguments: Arguments) -> None:
    """Quarantine new quality rejects, and resolve the ratings whose movie has since arrived."""
    print(
        f"resolved {Queues(warehouse).resolve_quality_rejects(arguments.clock()).touched} ratings"
    )


def check_alerts(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Evaluate all alerts and record those that fire."""
    return alerts.check_alerts(warehouse, arguments.clock())


def close_runs(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Close the refreshes that the run log shows as running for up to half an hour."""
    return RunLog(warehouse).close_recent(arguments.clock()).where("closed")


def status(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Show one view of the logs or queues."""
    return STATUS_VIEWS[arguments.view](warehouse, arguments.clock())


def show_lineage(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Record and show which dataset feeds which, or everything downstream of one table."""
    edges = lineage.record_lineage(warehouse)
    if arguments.downstream_of:
        return lineage.downstream_of(edges, arguments.downstream_of)
    return lineage.lineage_metrics(edges, lineage.collect_table_stats(warehouse))


def overview(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Count the stages, routes and change feeds, and the tables and rows of each layer."""
    stats = lineage.collect_table_stats(warehouse)
    lineage.layer_totals(stats).show()
    return lineage.overview(lineage.record_lineage(warehouse), stats)


def dictionary(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """List every bronze, silver and gold column with its registered rule."""
    tables = {
        name: publishing.read_current_rows(warehouse, layer, name)
        for layer, name in warehouse.data_tables()
    }
    return data_dictionary(tables, quality.column_registry(warehouse).read())


def superseded(warehouse: Warehouse, arguments: Arguments) -> None:
    """List the folders that newer versions of their tables have replaced, for a retention job to act on."""
    for path in arguments.tables or warehouse.table_paths():
        for folder in warehouse.table(*path.split("/", 1)).superseded_folders():
            print(folder)


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="filmstrata", description=__doc__)
    root.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    root.add_argument(
        "--seed", help="export that bronze, the run log and the queues start from"
    )
    root.add_argument(
        "--now",
        dest="clock",
        type=_fixed_clock,
        default=utc_now,
        help="run time in UTC (default: now)",
    )
    root.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def add(
        name: str, command: Command, streams: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        if streams:
            added.add_argument(
                "--every", help="keep running at an interval such as '5 minutes'"
            )
        return added

    watching = add("ingest", ingest, streams=True)
    watching.add_argument("folder", help="folder with one subfolder per stage")
    watching.add_argument(
        "--name", default="inbox", help="tells several watched folders apart"
    )
    watching.add_argument(
        "--unfinished",
        nargs="*",
        default=IN_PROGRESS_PATTERNS,
        help="patterns of names to leave alone",
    )
    landing = add("load-staged", load_staged)
    landing.add_argument("staged", help="Parquet table of staged files")
    landing.add_argument(
        "--clear",
        action="store_true",
        help="remove the landed files once they are loaded",
    )
    add("capture", capture, streams=True).add_argument(
        "tables", nargs="+", choices=CAPTURES
    )
    add("poll", poll).add_argument(
        "--suspend", nargs="+", default=(), choices=polling.POLLED_CAPTURES
    )
    add("safe-merge", safe_merge, streams=True)
    add("pending", pending).add_argument(
        "after", nargs="?", type=_moment, help="time in UTC"
    )
    add("changes", changes).add_argument("since", type=_moment, help="time in UTC")
    refreshing = add("refresh", scheduled_refresh)
    refreshing.add_argument(
        "--only", nargs="+", choices=TARGETS, help="these targets and those they read"
    )
    refreshing.add_argument(
        "--force", action="store_true", help="refresh even if nothing is new"
    )
    add("files-to-gold", files_to_gold).add_argument(
        "staged", help="Parquet table of staged files"
    )
    add("publish", publish).add_argument(
        "datasets", nargs="+", choices=DATASETS, metavar="dataset"
    )
    add("marts", marts)
    add("star", star)
    reporting = add("report", report)
    reporting.add_argument(
        "panel", choices=PANELS, metavar="panel", help=", ".join(PANELS)
    )
    reporting.add_argument(
        "choices",
        nargs="*",
        type=_choice,
        metavar="name=value",
        help="such as genre=Comedy k=5",
    )
    choosing = add("dashboard", publish_dashboard)
    choosing.add_argument("--years", nargs=2, type=int, metavar=("first", "last"))
    choosing.add_argument("--genres", nargs="+", default=())
    choosing.add_argument("--tag")
    add("audience", audience)
    add("recommend", recommend)
    add("backtest", backtest).add_argument("cutoff", type=_moment, help="time in UTC")
    add("check", check).add_argument(
        "--all", action="store_true", help="also the other bronze tables, and gold"
    )
    add("check-tables", check_tables).add_argument("layer", choices=("bronze", "gold"))
    add("rules", rules)
    add("sweep", sweep).add_argument(
        "--last-hours", type=float, help="look only at deliveries this recent"
    )
    add("reprocess", reprocess).add_argument(
        "table", help="bronze table whose failed loads have been dealt with"
    )
    add("resolve", resolve)
    add("alerts", check_alerts)
    add("close-runs", close_runs)
    add("status", status).add_argument("view", choices=STATUS_VIEWS)
    add("lineage", show_lineage).add_argument("--downstream-of", metavar="table")
    add("overview", overview)
    add("dictionary", dictionary)
    add("superseded", superseded).add_argument(
        "tables", nargs="*", help="such as gold/dim_movies (default: all)"
    )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    arguments = parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("filmstrata").setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = arguments.command(
                Warehouse(build_session(), arguments.warehouse, arguments.seed),
                arguments,
            )
            if result is not None:
                result.show(arguments.rows, truncate=60)
    except (LeaseHeld, FileNotFoundError) as error:
        print(f"filmstrata: {error}", file=sys.stderr)
        return 1
    return 0


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _fixed_clock(text: str) -> Callable[[], datetime]:
    moment = _moment(text)
    return lambda: moment


def _choice(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, value if name in ("genre", "tag", "measure") else json.loads(value)


def _read_staged_files(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    return warehouse.spark.read.schema(STAGED_FILES_SCHEMA).parquet(arguments.staged)


def _await_all(streams: list[StreamingQuery]) -> None:
    """Wait until all have ended, raising the failure of any as soon as it happens."""
    while streams:
        streams = [stream for stream in streams if not stream.awaitTermination(1)]


def _print_outcomes(outcomes: dict[str, Outcome]) -> None:
    for name, outcome in outcomes.items():
        counts = outcome.counts
        print(
            f"{name:24}{outcome.status:9}{counts.rows_inserted:>12} inserted{counts.rows_updated:>12} updated"
        )
