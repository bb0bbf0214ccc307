"""Verify that each job with a SQL definition returns exactly the same result as that query."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, load_duckdb_tables
from tillwatch.jobs import all_jobs
from tillwatch.sql_definitions import load_sql_definitions

JOBS = all_jobs()
SQL_DEFINITIONS = load_sql_definitions()
CASES = [
    *product(SQL_DEFINITIONS, ("awkward_dir", "sample_dir", "odd_dir")),
    *((name, "empty_dir") for name in JOBS),
]


def assert_no_cross_join_or_python(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def run_and_compare(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert_no_cross_join_or_python(result_df)
    if name in SQL_DEFINITIONS:
        assert_matches_sql(
            result_df, load_duckdb_tables(data_dir), SQL_DEFINITIONS[name]
        )
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected cases concurrently, since jobs on small tables are mostly idle."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_no_cross_join_or_python(writer._df)
        original_write(writer, *args, **kwargs)

    # Disable auto-broadcast for the edge-case dataset to exercise the code paths used at scale,
    # where every table is too large to broadcast.
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def submit_case(pool, name, dataset):
        session = no_broadcast_session if dataset == "awkward_dir" else spark
        with suppress(pytest.skip.Exception):
            return pool.submit(
                run_and_compare, session, name, request.getfixturevalue(dataset)
            )

    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if "runs" in test.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            (case["name"], case["dataset"]): submit_case(pool, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_every_sql_definition_has_matching_job():
    assert set(SQL_DEFINITIONS) <= set(JOBS)
