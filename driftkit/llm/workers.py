"""Memory of Python worker processes, which Spark keeps alive for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def _trim() -> None:
    """Return what was freed to the machine, where the C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returns_memory(batches: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """A function of a task's batches that at its end leaves no freed memory with the worker.

    Otherwise an idle worker holds as much as its largest task took, and the
    workers of an executor together more than tasks at work need.
    """

    @wraps(batches)
    def run(*args) -> Iterator:
        try:
            yield from batches(*args)
        finally:
            _trim()

    return run
