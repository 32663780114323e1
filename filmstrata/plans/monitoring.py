"""Alerts and reports on the run log, load history and dead-letter queues.

Each alert returns one row: its name, whether it `fired`, the `observed` value and the evaluation time.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.times import at, boundaries_between, seconds_between, since
from filmstrata.operators.graph import find_reachable_nodes
from filmstrata.operators.mutations import update_where
from filmstrata.operators.rows import union_all

SLA_SECONDS = 300
SLA_BREACH_SECONDS = 600
_RUN_COLUMNS = (
    "execution_id",
    "task_name",
    "status",
    "execution_start",
    "execution_end",
    "duration_seconds",
)


def _evaluate_alert(
    name: str, df: DataFrame, metric: Column, limit: float, now: datetime
) -> DataFrame:
    return df.agg(metric.alias("observed")).select(
        F.lit(name).alias("alert"),
        F.expr(f"coalesce(observed > {limit}, false) AS fired"),
        F.expr("DOUBLE(observed) AS observed"),
        at(now).alias("evaluated_at"),
    )


def _sum_credits() -> Column:
    """Sum credits as decimals so that comparing the total to a threshold doesn't depend on row order.

    Falls back to summing doubles if any value is NaN or overflows the decimal type.
    """
    decimal_credits = F.col("credits_used").try_cast("decimal(38,18)")
    all_castable = F.count(decimal_credits) == F.count("credits_used")
    return F.coalesce(
        F.when(all_castable, F.try_sum(decimal_credits).cast("double")),
        F.sum("credits_used"),
    )


def task_failure(run_log: DataFrame, now: datetime) -> DataFrame:
    """Alert if a task failed in the last 15 minutes."""
    failed = run_log.where("status = 'FAILED'").where(
        since("execution_end", now, minutes=15)
    )
    return _evaluate_alert("task_failure", failed, F.count("*"), 0, now)


def staleness(
    run_log: DataFrame,
    now: datetime,
    table: str = "gold.movie_popularity",
    limit_seconds: int = 1800,
) -> DataFrame:
    """Alert if the last successful refresh of `table` is older than `limit_seconds`. Doesn't fire if there is none."""
    refreshes = run_log.where("status = 'SUCCESS'").where(
        F.col("target_table") == table
    )
    return _evaluate_alert(
        "staleness",
        refreshes,
        seconds_between(F.max("execution_end"), at(now)),
        limit_seconds,
        now,
    )


def usage_spike(
    run_log: DataFrame, now: datetime, pool: str = "pool_main", limit: float = 2
) -> DataFrame:
    """Alert if runs started on a compute pool in the last hour used more than `limit` credits in total."""
    runs = run_log.where(
        (F.col("warehouse_name") == pool) & since("execution_start", now, hours=1)
    )
    return _evaluate_alert(
        "usage_spike", runs, F.zeroifnull(_sum_credits()), limit, now
    )


def dlq_backlog(dlq_entries: DataFrame, now: datetime, limit: int = 10) -> DataFrame:
    """Alert if any dead-letter queue has more than `limit` pending entries. The limit applies per queue, not in total."""
    pending_counts = dlq_entries.where("NOT reprocessed").groupBy("category").count()
    return _evaluate_alert(
        "dlq_backlog", pending_counts, F.zeroifnull(F.max("count")), limit, now
    )


def load_failure(load_history: DataFrame, now: datetime) -> DataFrame:
    """Alert if a file that arrived in the last hour failed to load. Partial loads are ignored."""
    failed = load_history.where("status = 'FAILED'").where(
        since("arrived_at", now, hours=1)
    )
    return _evaluate_alert("load_failure", failed, F.count("*"), 0, now)


def quality_failure(results: DataFrame, now: datetime) -> DataFrame:
    """Alert if a quality check failed in the last hour."""
    failed = results.where("status = 'FAIL'").where(since("executed_at", now, hours=1))
    return _evaluate_alert("quality_failure", failed, F.count("*"), 0, now)


def operational_alerts(
    run_log: DataFrame, dlq_entries: DataFrame, now: datetime
) -> DataFrame:
    """Evaluate the run log and dead-letter queue alerts."""
    run_alerts = [
        alert(run_log, now) for alert in (task_failure, staleness, usage_spike)
    ]
    return union_all([*run_alerts, dlq_backlog(dlq_entries, now)])


def close_recent_runs(run_log: DataFrame, now: datetime) -> DataFrame:
    """Mark running orchestrator tasks started in the last 30 minutes as successful, and flag them as `closed`."""
    is_running = F.expr("task_type = 'ORCHESTRATOR' AND status = 'RUNNING'")
    duration = boundaries_between("second", F.col("execution_start"), at(now))
    updates = {
        "status": F.lit("SUCCESS"),
        "execution_end": at(now),
        "duration_seconds": duration,
    }
    return update_where(
        run_log,
        is_running & since("execution_start", now, minutes=30),
        updates,
        flag="closed",
    )


def sla_status(run_log: DataFrame, now: datetime) -> DataFrame:
    """Return runs from the last 7 days with an SLA status based only on duration, newest first."""
    duration = F.col("duration_seconds")
    status = (
        F.when(duration.isNull(), "RUNNING")
        .when(duration <= SLA_SECONDS, "WITHIN")
        .when(duration <= SLA_BREACH_SECONDS, "WARNING")
        .otherwise("BREACH")
    )
    recent_runs = run_log.where(since("execution_start", now, days=7)).select(
        *_RUN_COLUMNS, status.alias("sla_status")
    )
    return recent_runs.orderBy(F.desc("execution_start"), "execution_id")


def latest_runs(run_log: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most recently started runs."""
    started_runs = run_log.where("execution_start IS NOT NULL").select(*_RUN_COLUMNS)
    return started_runs.orderBy(F.desc("execution_start"), "execution_id").limit(k)


def recent_loads(load_history: DataFrame, now: datetime) -> DataFrame:
    """Return the load history of files that arrived in the last 24 hours, newest first."""
    return load_history.where(since("arrived_at", now, hours=24)).orderBy(
        F.desc("arrived_at"), "file_path"
    )


def usage_today(run_log: DataFrame, now: datetime) -> DataFrame:
    """Sum credits per compute pool for runs started since midnight."""
    runs_today = run_log.where(
        F.col("execution_start") >= at(datetime.combine(now.date(), time.min))
    )
    return runs_today.groupBy("warehouse_name").agg(
        _sum_credits().alias("total_credits")
    )


def task_dependents(run_log: DataFrame) -> DataFrame:
    """Return the direct and transitive downstream tasks of each orchestrator task, with their minimum depth."""
    edges = run_log.selectExpr("explode(predecessors) AS source", "task_name AS target")
    roots = run_log.where("task_type = 'ORCHESTRATOR'").selectExpr("task_name AS root")
    return find_reachable_nodes(edges, roots).selectExpr(
        "root AS root_task", "node AS task_name", "depth"
    )
