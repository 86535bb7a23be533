"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run all ``actions`` to completion in the caller's job group and context, then return their results or raise."""
    # Use one decorator per action: threads sharing a decorator would overwrite each other's Spark local properties.
    thread_targets = {
        key: inheritable_thread_target(spark)(action) for key, action in actions.items()
    }
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(copy_context().run, action)
            for key, action in thread_targets.items()
        }
    return {key: future.result() for key, future in futures.items()}


def once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` on the first call and caches its result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
