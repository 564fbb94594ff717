"""Texts of an Arrow batch in bounded portions, and memory given back after each.

Spark reuses Python workers for all later tasks, so whatever one task keeps counts against the next.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Give unused memory of Arrow and of the C heap back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def portions(texts: pa.Array, size: int = 1 << 21) -> Iterator[pa.Array]:
    """Cut an array of texts into slices of about ``size`` bytes, one text at least; NULL becomes the empty text.

    Nothing is copied, and memory is given back after every slice.
    """
    texts = pc.fill_null(texts, "")
    ends = pc.cumulative_sum(pc.binary_length(texts).cast(pa.int64())).to_numpy()
    first = before = 0
    while first < len(texts):
        last = max(int(ends.searchsorted(before + size, "right")), first + 1)
        yield texts[first:last]
        first, before = last, int(ends[last - 1])
        release_memory()


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task's function over batches leave nothing behind in its worker, not even objects that refer to each other."""

    @wraps(run)
    def task(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            gc.collect()
            release_memory()

    return task
