"""Run independent Spark actions concurrently to make use of idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8

Result = TypeVar("Result")


def submit_with_context(
    spark: SparkSession, pool: Executor, task: Callable[[], Result]
) -> Future[Result]:
    """Submit the task in the caller's job group and scratch scope, so it is cancelled and cleaned up with them."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(task))


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the tasks in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [submit_with_context(spark, pool, task) for task in tasks]
        return [future.result() for future in futures]
