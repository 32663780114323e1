"""Track job runs and record their steps and errors in the operational logs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from filmstrata.jobs.logs import Entry, RunLog, log_errors
from filmstrata.operators.mutations import RowCounts
from filmstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StepsFailedError(RuntimeError):
    """Raised when one or more steps of a run fail. Steps that did not depend on them have completed."""


@dataclass(frozen=True)
class Step:
    """A unit of work in a run that writes `target_table` once its dependencies in `after` have completed."""

    name: str
    task_type: str
    source_schema: str
    target_table: str
    after: Sequence[str] = ()


@dataclass(frozen=True)
class Outcome:
    """The result of a step. A step skipped because of an upstream failure holds the upstream error."""

    step: Step
    status: str
    start: datetime
    end: datetime
    counts: RowCounts
    error: Exception | None

    @property
    def seconds(self) -> float:
        return (self.end - self.start).total_seconds()


class Run:
    """A single job run. Its timestamps are the logical run time plus the time elapsed since it started."""

    def __init__(self, task: str, now: datetime):
        self.task = task
        self.now = now
        self.outcomes: dict[str, Outcome] = {}
        self._started = time.monotonic()

    def clock(self) -> datetime:
        return self.now + timedelta(seconds=time.monotonic() - self._started)

    def attempt(
        self, step: Step, step_fn: Callable[[], RowCounts], status: str = "SUCCESS"
    ) -> None:
        """Run a step unless an upstream step failed. Errors are recorded rather than raised, so independent steps still run."""
        start, counts = self.clock(), RowCounts()
        if error := next(
            (
                self.outcomes[name].error
                for name in step.after
                if self.outcomes[name].error
            ),
            None,
        ):
            status = "SKIPPED"
        else:
            try:
                counts = step_fn()
            except Exception as exc:
                log.exception("%s.%s failed", self.task, step.name)
                status, error = "FAILED", exc
        self.outcomes[step.name] = Outcome(
            step, status, start, self.clock(), counts, error
        )

    def failures(self) -> list[Outcome]:
        return [
            outcome for outcome in self.outcomes.values() if outcome.status == "FAILED"
        ]


@contextmanager
def logged_run(warehouse: Warehouse, task: str, now: datetime) -> Iterator[Run]:
    """Log a RUNNING row on entry, then log the final status, the steps and any errors on exit."""
    run, run_log = Run(task, now), RunLog(warehouse)

    def close_run(status: str) -> None:
        run_log.close(
            task,
            now,
            run.clock(),
            status,
            [_step_entry(task, outcome) for outcome in run.outcomes.values()],
        )

    run_log.open(task, now)
    try:
        yield run
        if failures := run.failures():
            raise StepsFailedError(
                ", ".join(failure.step.name for failure in failures)
            ) from failures[0].error
    except Exception as error:
        close_run("FAILED")
        step_errors = [
            _error_entry(f"{task}.{f.step.name}", f.error, f.step.source_schema)
            for f in run.failures()
        ]
        log_errors(warehouse, step_errors or [_error_entry(task, error)], run.clock())
        raise
    close_run("SUCCESS")


def _step_entry(task: str, outcome: Outcome) -> Entry:
    step = outcome.step
    return {
        "task_name": f"{task}.{step.name}",
        "task_type": step.task_type,
        "source_schema": step.source_schema,
        "target_table": step.target_table,
        "status": outcome.status,
        **asdict(outcome.counts),
        "execution_start": outcome.start,
        "execution_end": outcome.end,
        "duration_seconds": int(outcome.seconds),
        "error_message": outcome.error and str(outcome.error),
        "predecessors": [f"{task}.{name}" for name in step.after] or [task],
    }


def _error_entry(
    task: str, error: Exception, source_schema: str | None = None
) -> Entry:
    return {
        "task_name": task,
        "error_code": type(error).__name__,
        "error_message": str(error),
        "error_severity": "CRITICAL",
        "source_schema": source_schema,
    }
