"""Keeping Python workers small. Spark uses a worker for one stage after the other, so what a task leaves behind adds up."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[Any, Any] = {}


def release() -> None:
    """Forget what ``keep`` holds, and give free memory back to the system. Tasks call this before they start."""
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def keep(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` builds, which the worker keeps for further tasks with the same key, and until another task starts."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]
