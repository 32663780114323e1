"""Alert evaluation. Fired alerts are logged and written to a table for a notifier to consume."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from filmstrata.jobs.dead_letters import Queues
from filmstrata.jobs.logs import RunLog, load_history
from filmstrata.jobs.quality import results_history
from filmstrata.operators.rows import union_all
from filmstrata.plans import monitoring
from filmstrata.session import create_small_df
from filmstrata.sources.tables import Table
from filmstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALERTS_SCHEMA = (
    "alert string, fired boolean, observed double, evaluated_at timestamp_ntz"
)


def fired_alerts(warehouse: Warehouse) -> Table:
    return warehouse.table("ops", "fired_alerts", ALERTS_SCHEMA)


def record_fired_alerts(
    warehouse: Warehouse, alerts: DataFrame, label: str | None = None
) -> DataFrame:
    """Evaluate `alerts` (one row per alert), record those that fired and return all results."""
    evaluated = [row.asDict() for row in alerts.collect()]
    if fired := [alert for alert in evaluated if alert["fired"]]:
        log.warning(
            "alerts fired: %s",
            ", ".join(f"{alert['alert']} ({alert['observed']})" for alert in fired),
        )
        table = fired_alerts(warehouse)
        table.append(
            create_small_df(warehouse.spark, fired, ALERTS_SCHEMA).coalesce(1), label
        )
        table.compact()
    return create_small_df(warehouse.spark, evaluated, ALERTS_SCHEMA)


def check_alerts(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Evaluate all six alerts against the warehouse's logs and dead-letter queues."""
    return record_fired_alerts(
        warehouse,
        union_all(
            [
                monitoring.operational_alerts(
                    RunLog(warehouse).read(), Queues(warehouse).read(), now
                ),
                monitoring.load_failure(load_history(warehouse).read(), now),
                monitoring.quality_failure(results_history(warehouse).read(), now),
            ]
        ),
    )
