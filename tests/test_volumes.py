"""Tests for shuffle volume and output size. All data is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import write_tables
from tillwatch.plans.staging import stage_star
from tillwatch.warehouse import schema

NUM_SALES = 2000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    rng = random.Random(1)
    ids = range(NUM_SALES)
    start = datetime(2024, 1, 1)
    timestamps = sorted(
        start + timedelta(seconds=rng.randrange(8_000_000)) for _ in ids
    )
    tables = {
        "transaction_records": [(n, 1.0, rng.randrange(200)) for n in ids],
        "transaction_metadata": [(n, timestamps[n], rng.randrange(50)) for n in ids],
        "amount_data": [(n, rng.randrange(100) + 0.99) for n in ids],
        "customer_data": [
            (n, f"Customer {n}", 30, f"{n} Test Road") for n in range(200)
        ],
        "merchant_data": [(n, f"Shop {n}", "North") for n in range(50)],
    }
    return write_tables(tmp_path_factory.mktemp("sales"), tables)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def get_shuffle_stats(df):
    """Execute the DataFrame and return the columns and row count of each shuffle in its plan."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().names()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for n in range(node.children().size()):
            yield from walk_plan(node.children().apply(n))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_staged_facts_use_under_eight_bytes_per_row(spark, sales_dir):
    facts_df = stage_star(spark, sales_dir)
    assert (
        sum(file.stat().st_size for file in get_input_files(facts_df))
        < 8 * facts_df.count()
    )
