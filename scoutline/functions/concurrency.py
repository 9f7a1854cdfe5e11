"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable], max_workers: int | None = None
) -> list:
    """Run independent chains of Spark jobs concurrently, so the cluster isn't idle between short stages.

    Results are returned in input order. If a task fails, its exception is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers or len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
