"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

THREADS = 12


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run tasks concurrently and return their results in input order. All tasks finish before any error is raised."""
    with ThreadPoolExecutor(THREADS) as pool:
        futures = [_submit(pool, spark, task) for task in tasks]
    return [future.result() for future in futures]


def run_dag(
    spark: SparkSession,
    dependencies: Mapping[str, Iterable[str]],
    step_fn: Callable[[str, dict[str, T]], T],
) -> dict[str, T]:
    """Call `step_fn(name, upstream_results)` for each step as soon as its dependencies complete.

    Steps must be listed in topological order. Dependencies that are not steps themselves are assumed to be ready.
    """
    futures: dict[str, Future[T]] = {}

    def run_step(name: str) -> T:
        return step_fn(
            name,
            {
                dep: futures[dep].result()
                for dep in dependencies[name]
                if dep in dependencies
            },
        )

    with ThreadPoolExecutor(max(len(dependencies), 1)) as pool:
        for name in dependencies:
            futures[name] = _submit(pool, spark, partial(run_step, name))
    return {name: future.result() for name, future in futures.items()}


def select_with_dependencies(
    targets: Iterable[str], dependencies: Mapping[str, Iterable[str]]
) -> dict[str, Iterable[str]]:
    """Return the subgraph of `targets` and their transitive dependencies, preserving the order of `dependencies`."""
    required = set(targets)
    if unknown := required - set(dependencies):
        raise KeyError(f"unknown names: {', '.join(sorted(unknown))}")
    for name in reversed(list(dependencies)):
        if name in required:
            required.update(dependencies[name])
    return {
        name: upstream for name, upstream in dependencies.items() if name in required
    }


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, task: Callable[[], T]
) -> Future[T]:
    """Submit a task that inherits the caller's job group, scheduler pool and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
