"""Memory of the worker processes, which Spark keeps and uses again for other tasks."""

from __future__ import annotations

import ctypes
import functools

import pyarrow as pa


def release_memory() -> None:
    """Give memory that is free but still held by this process back to the machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU library has it
        trim(0)


def releasing(function):
    """``function`` from batches to batches; when a task is done with it, the worker keeps no free memory."""
    @functools.wraps(function)
    def run(batches):
        try:
            yield from function(batches)
        finally:
            release_memory()

    return run
