"""Reduce Python worker memory usage. Workers are reused across tasks and share executor memory with the JVM."""

import ctypes
import sys

import pyarrow as pa


def release_free_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Otherwise each allocator retains its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
