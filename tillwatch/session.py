"""Spark session configuration and performance tuning."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A fragment table takes about 10 bytes per row on disk but over 100 in a task's hash table.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Above 2,000 partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when lookup partitions are small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Transactions are replicated after the last shuffle, so even a small partition is worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Reuse generated code across job steps and streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TASK_BYTES = 8 * 2**20
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# A row is about twice as large in a shuffle as in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 2
# Spark's estimate for a table of unknown size is far above this.
_MAX_PLAUSIBLE_BYTES = 2**50


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; if ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a plan's input tables, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _MAX_PLAUSIBLE_BYTES)


@contextmanager
def small_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Temporarily reduce partition sizes and scale the partition count with ``inputs``.

    Spark sizes tasks by compressed bytes. A narrow numeric row is 20 times larger in a hash table
    or a sort, so a default-sized task that groups such rows by ID uses gigabytes of memory.
    Settings that already give smaller partitions are unchanged; the rest are restored on exit.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        n: _TASK_BYTES
        for n in _PARTITION_SIZE_SETTINGS
        if parse_bytes(spark.conf.get(n)) > _TASK_BYTES
    }
    num_partitions = (
        sum(map(_estimate_input_bytes, inputs))
        * _SHUFFLE_EXPANSION_FACTOR
        // _TASK_BYTES
    )
    if num_partitions > get_shuffle_partitions(spark):
        overrides["spark.sql.shuffle.partitions"] = num_partitions
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    original_conf = spark.conf.getAll
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name in overrides:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
