"""Intermediate tables on the cluster's shared storage.

Results that are read more than once, or that feed the next iteration of an algorithm, are written
as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, they survive executor loss and
give the optimizer accurate size statistics for choosing join strategies.
"""

import tempfile
import threading
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.filesystem import UniqueFolder, unique_path

# Parquet v2 delta-encodes integers and prefix-encodes strings, which suits keys and timestamps.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_or_create_run_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    with _run_folders_lock:
        if run_key not in _run_folders:
            folder = UniqueFolder(spark, f"{shared_folder}/tillwatch")
            folder.remove_at_exit()
            _run_folders[run_key] = folder.uri
        return _run_folders[run_key]


def _build_path_prefix(spark: SparkSession, label: str) -> str:
    return f"{_scope_folder.get() or _get_or_create_run_folder(spark)}/{label}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, valid until the scope or application ends."""
    return unique_path(_build_path_prefix(spark, label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, to bound disk usage in long-running jobs."""
    folder = UniqueFolder(spark, _build_path_prefix(spark, "scope"))
    token = _scope_folder.set(folder.uri)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove_if_own()


def store(df: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist, and read it back.

    ``compact`` greatly reduces the size of large tables of numbers and short strings.
    """
    df.write.options(**(COMPACT_PARQUET if compact else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return store(df, scratch_path(df.sparkSession, "rows"), compact)


def materialize_with_metrics(
    df: DataFrame, compact: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect aggregate metrics during the write, avoiding a second scan."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_exprs), compact), observation.get


class IterationCheckpoints:
    """State checkpoints for an iterative algorithm; only the latest two are retained on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folders: deque[UniqueFolder] = deque()

    def advance(self, state: DataFrame) -> DataFrame:
        spark = state.sparkSession
        folder = UniqueFolder(spark, _build_path_prefix(spark, self._label))
        checkpoint = store(state, f"{folder.uri}/state")
        self._folders.append(folder)
        if len(self._folders) > 2:
            self._folders.popleft().remove_if_own()
        return checkpoint
