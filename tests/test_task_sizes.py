"""Jobs that group narrow rows scale their task count with input size. All data is synthetic."""

from datetime import datetime, timedelta

import pytest

from tests.support import settings, write_tables
from tillwatch import session
from tillwatch.alerts.pace import purchase_bursts
from tillwatch.plans.staging import etl_row_counts
from tillwatch.quality.checks import check_unique
from tillwatch.session import get_shuffle_partitions, small_tasks
from tillwatch.streaming.ingest import stream_join_fragments

NUM_SALES = 20_000
PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    ids = range(NUM_SALES)
    start = datetime(2024, 1, 1)
    tables = {
        "transaction_records": [(n, 1.0, n // 4) for n in ids],
        "transaction_metadata": [
            (n, start + timedelta(minutes=n), n % 50) for n in ids
        ],
        "amount_data": [(n, 1.0) for n in ids],
    }
    return write_tables(tmp_path_factory.mktemp("sales"), tables)


@pytest.fixture
def most_rows_in_a_task(spark, sales_dir, monkeypatch):
    """Run a job with a test-scale task size and return the most shuffle records any task reads."""
    monkeypatch.setattr(session, "_TASK_BYTES", 64 * 1024)
    jvm_sc = spark.sparkContext._jsc.sc()
    busy_cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def run(job):
        start_id = jvm_sc.dagScheduler().nextJobId()
        with settings(spark, busy_cluster_conf):
            job(spark, sales_dir).collect()
        jvm_sc.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        end_id = jvm_sc.dagScheduler().nextJobId()
        stages = {
            stage
            for n in range(start_id, end_id)
            for stage in tracker.getJobInfo(n).stageIds
        }
        task_lists = (jvm_sc.statusStore().taskList(stage, 0, 1000) for stage in stages)
        metrics = (
            tasks.apply(n).taskMetrics()
            for tasks in task_lists
            for n in range(tasks.size())
        )
        return max(
            m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
        )

    return run


def test_small_tasks_scales_partitions_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), small_tasks(spark, spark.range(2**27)):
        assert get_shuffle_partitions(spark) == 256
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_small_tasks_preserves_smaller_partition_size(spark):
    with settings(spark, {PARTITION_SIZE_CONF: "1m"}), small_tasks(
        spark, spark.range(9)
    ):
        assert (spark.conf.get(PARTITION_SIZE_CONF), get_shuffle_partitions(spark)) == (
            "1m",
            8,
        )


def test_staged_rows_are_counted_in_small_tasks(most_rows_in_a_task):
    assert most_rows_in_a_task(etl_row_counts) < NUM_SALES * 0.75


def test_streamed_fragments_are_joined_in_small_tasks(most_rows_in_a_task):
    assert most_rows_in_a_task(stream_join_fragments) < NUM_SALES * 0.75


def test_bursts_are_found_in_small_tasks(most_rows_in_a_task):
    assert most_rows_in_a_task(purchase_bursts) < NUM_SALES * 0.75


def test_duplicate_keys_are_found_in_small_tasks(most_rows_in_a_task):
    assert most_rows_in_a_task(check_unique) < NUM_SALES * 0.75
