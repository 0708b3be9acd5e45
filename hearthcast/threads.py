"""Helpers for running independent Spark actions concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    n_threads: int = MAX_THREADS,
) -> list[Result]:
    """Apply ``action`` to every item concurrently and return the results in input order.

    Fitting a tree model runs many short Spark jobs in sequence, leaving executors idle in between.
    The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_thread_count(spark: SparkSession, n_tasks: int) -> int:
    """Return how many actions to run concurrently, given ``n_tasks`` tasks per action.

    Actions with far more tasks than the cluster has cores gain nothing from running concurrently,
    and would only contend for memory and disk.
    """
    return max(
        1,
        min(
            MAX_THREADS, MAX_THREADS * spark.sparkContext.defaultParallelism // n_tasks
        ),
    )


class ResourceLimiter:
    """A weighted semaphore that limits concurrent use of a shared resource, such as executor memory."""

    def __init__(self) -> None:
        self._taken = 0
        self._freed = threading.Condition()

    @contextmanager
    def take(self, amount: int, capacity: int) -> Iterator[None]:
        """Block until ``amount`` is available and hold it until exit. A request above ``capacity`` runs exclusively."""
        with self._freed:
            self._freed.wait_for(
                lambda: not self._taken or self._taken + amount <= capacity
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._freed:
                self._taken -= amount
                self._freed.notify_all()


def memoize_by_item(action: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize ``action`` so that concurrent calls for the same item wait for one execution and share its result."""
    locks: dict[Item, threading.Lock] = {}
    cache: dict[Item, Result] = {}

    def wrapper(item: Item) -> Result:
        with locks.setdefault(item, threading.Lock()):
            if item not in cache:
                cache[item] = action(item)
            return cache[item]

    return wrapper


def memoize_by_plan(
    action: Callable[[DataFrame], Result],
) -> Callable[[DataFrame], Result]:
    """Like ``memoize_by_item``, but DataFrames with equivalent logical plans share a result."""
    seen_dfs: list[DataFrame] = []
    get_result_by_index = memoize_by_item(lambda index: action(seen_dfs[index]))

    def wrapper(df: DataFrame) -> Result:
        seen_dfs.append(df)
        return get_result_by_index(
            next(
                index
                for index, seen_df in enumerate(seen_dfs)
                if seen_df is df or seen_df.sameSemantics(df)
            )
        )

    return wrapper
