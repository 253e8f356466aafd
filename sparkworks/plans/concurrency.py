"""Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[[Action], Future]]:
    """Yield a function that submits an action to a thread pool, and wait for all actions on exit.

    Actions inherit the caller's job group and tags, and their exceptions propagate to the caller.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Action) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, actions: Iterable[Action]) -> list[Any]:
    """Run the actions concurrently and return their results in input order."""
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
