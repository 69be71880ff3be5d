"""Submitting independent Spark jobs side by side.

Refreshes write many independent tables. Submitting their jobs from a few
driver threads lets the scheduler fill idle executor slots while one table's
job is in a narrow stage (a final aggregation, a commit), instead of running
the tables strictly one after another. Each task still publishes on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_PARALLEL_WRITES = 4


def run_all(tasks: Mapping[str, Callable[[], T]], max_workers: int = DEFAULT_PARALLEL_WRITES) -> dict[str, T]:
    """Run every task, at most ``max_workers`` at a time; the first failure is raised."""
    if max_workers <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
