"""Per-process cache for objects that a Python worker reuses across tasks."""

import sys
from collections.abc import Callable, Hashable
from types import ModuleType

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CACHE_HOLDER_NAME = "session_signals_worker_objects"


def get_or_create_per_process[T](key: Hashable, factory: Callable[[], T]) -> T:
    """Return this process's cached object for ``key``, calling ``factory`` on first use.

    Code pickled by value gets fresh globals in every task, so a module-level cache would always
    start empty. ``sys.modules`` persists for the lifetime of the worker.
    """
    cache_module = sys.modules.setdefault(
        _CACHE_HOLDER_NAME, ModuleType(_CACHE_HOLDER_NAME)
    )
    cache = vars(cache_module).setdefault("objects", {})
    if key not in cache:
        cache[key] = factory()
    return cache[key]
