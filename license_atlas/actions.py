"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group, tags and scratch scope. Errors are raised only after all
    actions have finished, so no writes are still in flight when the job is retried.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        inherit = inheritable_thread_target
        futures = [
            pool.submit(copy_context().run, inherit(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_per_state[T](
    spark: SparkSession, states: Iterable[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run an action concurrently for each state and return the results keyed by state."""
    actions = {state: partial(action, state) for state in states}
    return dict(zip(actions, run_concurrently(spark, *actions.values()), strict=True))
