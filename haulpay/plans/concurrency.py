"""Run independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run Spark jobs concurrently so that each can use task slots the others leave idle.

    Returns results in input order. An exception is raised only after all jobs have finished, so no
    writes are still in progress when the caller retries.
    """
    # Each thread needs its own copy of the caller's Spark job properties and scratch scope.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
