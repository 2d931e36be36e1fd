"""Concurrent execution of independent Spark jobs, to use cores that a single job leaves idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 4


def run_in_parallel(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run the actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def evaluate_pipelined(
    spark: SparkSession, states: Iterable[T], evaluate: Callable[[T], R]
) -> Iterator[tuple[T, R]]:
    """Yield ``(state, evaluate(state))`` pairs, evaluating each state while the next is computed.

    A gradient descent stratum uses one core per block, so error evaluation can use the rest.
    """
    with ThreadPoolExecutor(2) as pool:
        pending = []
        for state in states:
            pending.append(
                (state, pool.submit(inheritable_thread_target(spark)(evaluate), state))
            )
            if len(pending) == 2:
                previous_state, future = pending.pop(0)
                yield previous_state, future.result()
        for state, future in pending:
            yield state, future.result()
