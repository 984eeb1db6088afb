"""Memory of the Python workers, which live on from task to task."""

from __future__ import annotations

import contextlib
import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give the system back what ended work has freed.

    Allocators keep freed memory for later. In a worker that waits for its next task it
    would still count against the executor, whose JVM may need it meanwhile.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError, TypeError):  # only glibc has malloc_trim
        ctypes.CDLL(None).malloc_trim(0)
