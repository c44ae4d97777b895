"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Apply ``func`` to each item using up to ``parallelism`` threads and return the results in input order.

    The calls inherit the caller's job group, so cancelling that group also cancels their jobs. After a
    failure, calls that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
