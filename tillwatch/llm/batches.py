"""Column functions that run on Arrow batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 2 MB unless already configured; kernels use about 20x that in memory."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def _release_memory() -> None:
    """Return unused memory to the OS so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    column: Column | str, make_kernel: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel to a column. Each task creates the kernel once, so it can keep caches."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            yield kernel(batch)
            _release_memory()
        del kernel
        _release_memory()

    limit_batch_size(SparkSession.active())
    return arrow_udf(evaluate, return_type)(column)
