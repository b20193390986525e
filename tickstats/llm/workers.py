"""What a Python worker keeps between tasks: an object built once from a broadcast value, and little else."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_built: dict[Callable, tuple[Any, Any]] = {}


def _free_unused(phase: str, info: dict[str, int]) -> None:
    if phase == "stop" and info["generation"] == 2:
        pa.default_memory_pool().release_unused()


def built_once(shared, build: Callable[[Any], Any]) -> Any:
    """``build(shared.value)``, built anew only when this worker meets another value or ``build``.

    Workers outlive the job that fills them, so each keeps only its latest
    object, and frees the one before (which may refer to itself) first.  Arrow holds on to
    the memory of past batches; from now on every full garbage collection, such as the one
    after each task, gives it back, so that idle workers leave room for other jobs.
    """
    if _free_unused not in gc.callbacks:
        gc.callbacks.append(_free_unused)
    value = shared.value
    if build not in _built or _built[build][0] is not value:
        _built.clear()
        gc.collect()
        _built[build] = (value, build(value))
    return _built[build][1]
