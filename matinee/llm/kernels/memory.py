"""Limit the unused memory retained by long-lived Python workers."""

from collections.abc import Callable

import pyarrow as pa


def run_with_system_allocator(
    func: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """Call ``func`` using Arrow's system memory pool, then release unused pages to the OS.

    Arrow's default allocator retains freed memory, which NumPy and native libraries cannot reuse.
    Their peak usage would otherwise add up and stay resident across the worker's later tasks.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        return func(values)
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()
