import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
    sort_rows,
)
from tillwatch.operators import ordered
from tillwatch.operators.augment import Augmentation
from tillwatch.operators.columns import rename_aliases, union_batches
from tillwatch.operators.fragments import join_fragments, expand_repeats
from tillwatch.operators.joins import (
    HotKeys,
    find_existing_keys,
    lookup_join,
    filter_new_rows,
)
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.operators.ranking import (
    add_row_numbers,
    order_statistics,
    rank_descending,
    top_n_per_group,
)
from tillwatch.operators.sessions import filter_purchases_within_gap


def largest_partition_share(df) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def test_join_fragments_multiplies_duplicate_counts(spark):
    base_df = create_df(
        spark, "transaction_id bigint, a string", [(1, "x")] * 2 + [(2, None)]
    )
    other_df = create_df(spark, "transaction_id bigint, b int", [(1, 5)] * 3 + [(3, 6)])
    assert collect_sorted_rows(join_fragments(base_df, other_df)) == [
        (1, "x", 5, 6),
        (2, None, None, 1),
    ]


def test_join_fragments_caps_duplicate_count_at_max_bigint(spark):
    hot_key_df = spark.range(100_000).select(lit(1).alias("transaction_id"))
    assert collect_sorted_rows(
        join_fragments(hot_key_df, hot_key_df, hot_key_df, hot_key_df)
    ) == [(1, 2**63 - 1)]


def test_expand_repeats_distributes_large_counts_across_partitions(spark):
    df = create_df(spark, "id int, repeats bigint", [(1, 320_001), (2, 10_000), (3, 1)])
    expanded_df = expand_repeats(df, numbered=True)
    stats_df = expanded_df.groupBy("id").agg(
        count("*"), count_distinct("repeat_no"), F.max("repeat_no")
    )
    assert collect_sorted_rows(stats_df) == [
        (key, n, n, n - 1) for key, n in collect_sorted_rows(df)
    ]
    assert largest_partition_share(expanded_df) < 0.3


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [(1, "one")]),
        ("left", [(None, None), (0, None), (1, "one")]),
        ("semi", [(1,)]),
        ("anti", [(None,), (0,)]),
    ],
)
def test_lookup_join_does_not_match_null_keys(spark, how, expected):
    df = create_df(spark, "k int", [(None,), (0,), (1,)])
    lookup_df = create_df(spark, "k int, v string", [(None, "null"), (1, "one")])
    assert collect_sorted_rows(lookup_join(df, lookup_df, "k", how)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_join_uses_aqe_skew_join_between_aggregations(spark, how):
    join_key = when(col("id") < 30_000, 0).otherwise(col("id")).alias("k")
    df = spark.range(90_000, numPartitions=24).select("id", join_key)
    lookup_df = spark.range(1000).groupBy(floor(col("id") / 2).alias("k")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            lookup_join(df, lookup_df, "k", how).groupBy("k").sum("id")
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salting_distributes_hot_and_null_keys_without_changing_results(spark, how):
    id_col = col("id")
    join_key = when(id_col < 20_000, 7).when(id_col >= 40_000, id_col).alias("k")
    df = spark.range(60_000).select("id", join_key)
    lookup_df = spark.range(1, 60_000, 2).select(
        id_col.cast("int").alias("k"), (-id_col).alias("v")
    )
    expected = collect_sorted_rows(lookup_join(df, lookup_df, "k", how))
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        salted_df = lookup_join(
            df, lookup_df, "k", how, hot=HotKeys(df, spread_by="id")
        )
        assert collect_sorted_rows(salted_df) == expected
        assert largest_partition_share(salted_df) < 0.3


def test_broadcast_join_skips_salting(spark):
    df = spark.range(10_000).withColumn("k", lit(1).cast("bigint"))
    joined_df = lookup_join(
        df, spark.range(5).toDF("k"), "k", hot=HotKeys(df, spread_by="id")
    )
    assert "_salt" not in executed_plan(joined_df)


def test_filter_new_rows_pushes_down_key_range_filter(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "stored"))
    existing_df = spark.read.parquet(str(tmp_path / "stored"))
    new_df = filter_new_rows(spark.range(998, 1002), existing_df, ["id"])
    assert collect_sorted_rows(new_df) == [(1000,), (1001,)]
    assert "GreaterThanOrEqual(id,998)" in executed_plan(new_df)


def test_small_batch_filters_existing_keys_before_shuffle(spark):
    existing_df = spark.range(1000).select(floor(col("id") / 2).alias("id"))
    plan = executed_plan(find_existing_keys(existing_df, spark.range(5), ["id"]))
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize("tasks", ["1", "8", "50"])
def test_sliced_windows_match_python_reference(spark, tasks):
    rng = random.Random(1)
    texts = [None, "", "it's", "\\", "é", "𝔸", "z"]
    groups = [rng.choice(["hot", "hot", None, f"g{n % 300}"]) for n in range(4000)]
    rows = [
        (group, rng.choice(texts), n, rng.choice([None, n % 97]))
        for n, group in enumerate(groups)
    ]
    expected = []
    for _, group in itertools.groupby(sort_rows(rows), key=lambda row: row[0]):
        group = list(group)
        values = [None, *(row[3] for row in group), None]
        group_sum, running_sum, running_max = sum(row[2] for row in group), 0, None
        for position, row in enumerate(group, start=1):
            running_sum += row[2]
            running_max = max(
                (v for v in (running_max, row[3]) if v is not None), default=None
            )
            lag_and_lead = (values[position - 1], values[position + 1])
            expected.append(
                (*row, position, running_sum, group_sum, running_max, *lag_and_lead)
            )

    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        df = create_df(spark, "g string, t string, n int, v int", rows)
        windowed_df = OrderedGroups(df, by=["g"], order=["t", "n"]).scan(
            position=ordered.row_number(),
            so_far=ordered.running_sum("n"),
            whole=ordered.group_sum("n"),
            greatest=ordered.running_max("v"),
            before=ordered.lag_value("v"),
            after=ordered.lead_value("v"),
        )
        assert collect_sorted_rows(windowed_df) == expected


def test_group_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(40_000).select(
        "id", lit(1).alias("customer"), lit(0).alias("moment")
    )
    windowed_df = OrderedGroups(df, ["customer"], ["moment", "id"]).scan(
        n=ordered.row_number()
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert largest_partition_share(windowed_df) < 0.33


def test_slice_boundaries_are_not_rebuilt_per_row(spark):
    plan = executed_plan(add_row_numbers(spark.range(3000), "key", ["id"]))
    assert "_slice" in plan and "as array<" not in plan


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    ids_df = spark.range(3000).select(col("id").cast("string"))
    expected = [
        (text, n) for n, text in enumerate(sorted(map(str, range(3000))), start=101)
    ]
    for num_partitions in (1, 7):
        numbered_df = add_row_numbers(
            ids_df.repartition(num_partitions), "key", ["id"], after=100
        )
        assert collect_sorted_rows(numbered_df) == expected


def test_ties_share_rank_and_running_total(spark):
    losses = [n // 3 for n in range(-30, 900)] + [7] * 400
    ranked_df = rank_descending(
        create_df(spark, "loss int", [(loss,) for loss in losses]), "loss"
    )
    assert collect_sorted_rows(ranked_df) == sorted(
        (
            loss,
            1 + sum(other > loss for other in losses),
            sum(o for o in losses if o >= loss),
        )
        for loss in losses
    )


def test_order_statistics_count_duplicates_and_skip_nulls(spark):
    values = [None, 5, 5, 5, *range(100, 900)]
    df = create_df(
        spark, "g int, v int", [(1, v) for v in values] + [(2, None), (3, 1)]
    )
    stats_df = order_statistics(
        df, ["g"], "v", third=lambda n: lit(3), last=lambda n: n
    )
    assert collect_sorted_rows(stats_df) == [(1, 5, 899), (3, None, 1)]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("g", col("id") < 0), ["g"], [desc("id")], 2
    )
    assert collect_sorted_rows(top_df) == [(98, False, 2), (99, False, 1)]
    assert "row_number(), 2, Partial" in executed_plan(top_df)


def test_batches_are_unioned_by_name_after_renaming(spark):
    first_df = create_df(spark, "CUSTOMERID int, other string", [(1, "a")])
    second_df = create_df(spark, "age int, CustomerID int", [(30, 1), (30, 1)])
    aliases = {"CustomerID": "customer_id", "Age": "edad", "Absent": "never"}
    union_df = union_batches(
        *(rename_aliases(df, aliases) for df in (first_df, second_df))
    )
    assert union_df.columns == ["customer_id", "other", "edad"]
    assert collect_sorted_rows(union_df) == [
        (1, None, 30),
        (1, None, 30),
        (1, "a", None),
    ]


@pytest.mark.parametrize(
    "highest, stride", [(1, 50_000), (50_000, 50_000), (50_001, 100_000)]
)
def test_stride_is_next_multiple_above_id_range(spark, highest, stride):
    records_df = create_df(spark, "transaction_id bigint", [(1,), (highest,)])
    assert Augmentation.fitting(records_df).stride == stride


@pytest.mark.parametrize(
    "stride, complaint", [(100, "must exceed"), (101, "odd"), (2**60, "overflow")]
)
def test_rejects_unsafe_stride(spark, stride, complaint):
    records_df = create_df(spark, "transaction_id bigint", [(1,), (101,)])
    with pytest.raises(ValueError, match=complaint):
        Augmentation.fitting(records_df, stride=stride)


@pytest.mark.parametrize("day_step", [1, 3])
def test_distinct_timestamps_cover_all_augmented_copies(spark, day_step):
    start = datetime(1969, 12, 20, 2, 30)
    timestamps = [start + timedelta(days=n) for n in (0, 0, 1, 3, 14, 15, 29, 45, 200)]
    timestamps.append(start + timedelta(microseconds=1))
    df = create_df(spark, "t timestamp_ntz", [(None,), *((ts,) for ts in timestamps)])
    expected = {
        (ts + timedelta(days=i * day_step),) for ts in timestamps for i in range(15)
    }
    distinct_df = Augmentation(copies=15, day_step=day_step).distinct_timestamps(
        df, "t"
    )
    assert collect_sorted_rows(distinct_df) == sorted(expected)


def test_gap_filter_drops_only_isolated_purchases(spark):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    gap = timedelta(minutes=10)
    rows = [
        (n, rng.choice([0, n % 9]), start + rng.randrange(2000) * gap / 2)
        for n in range(600)
    ]
    expected = [
        row
        for row in rows
        if any(
            n != row[0] and customer == row[1] and abs(ts - row[2]) <= gap
            for n, customer, ts in rows
        )
    ]
    schema = "transaction_id bigint, customer_id bigint, transaction_ts timestamp_ntz"
    assert (
        collect_sorted_rows(
            filter_purchases_within_gap(create_df(spark, schema, rows), gap)
        )
        == expected
    )
    assert 0 < len(expected) < len(rows)
