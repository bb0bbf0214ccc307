import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, document, generate_text
from tests.support import create_df, read_table
from tillwatch.llm.sharding import SlotMap, virtual_slot_shards


def get_shard_sizes(slot_map):
    totals = Counter()
    for shard_id, size in zip(slot_map.owners, slot_map.sizes):
        totals[shard_id] += size
    return [totals[shard] for shard in range(slot_map.shards)]


@pytest.fixture(scope="module")
def docs(spark):
    """A skewed corpus in which a third of the documents have the same text."""
    rows = [document(n, generate_text(n if n % 3 else 0, 20)) for n in range(6000)]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def test_sample_sharding_balances_sizes_numbers_rows_and_colocates_duplicates(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table(sample_dir, "documents")
    }
    assignments = virtual_slot_shards(spark, sample_dir).collect()
    assert sorted(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert set(shards) == set(range(40))
    assert all(
        sorted(r.slot for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert max(sizes) < 1.02 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_splits_skewed_group_and_rebalances_with_minimal_data_movement(docs):
    initial = SlotMap.plan(docs, shards=8)
    assert len(initial.spread_groups) == 1
    assert max(get_shard_sizes(initial)) < 1.01 * min(get_shard_sizes(initial))
    assert initial.rebalance(docs).moved_since(initial) == []

    scaled_up = initial.rebalance(docs, shards=9)
    assert max(get_shard_sizes(scaled_up)) < 1.02 * min(get_shard_sizes(scaled_up))
    assert sum(
        scaled_up.sizes[slot] for slot in scaled_up.moved_since(initial)
    ) < 0.12 * sum(scaled_up.sizes)
    scaled_down = scaled_up.rebalance(docs, shards=5)
    assert max(get_shard_sizes(scaled_down)) < 1.02 * min(get_shard_sizes(scaled_down))


def test_versions_are_retained_and_never_overwritten(spark, docs, tmp_path):
    map_path = str(tmp_path / "map")
    map_v1 = SlotMap.plan(docs, shards=2, slots=64)
    map_v2 = map_v1.rebalance(docs, shards=3)
    map_v1.save(spark, map_path)
    map_v2.save(spark, map_path)
    assert (SlotMap.load(spark, map_path, 1), SlotMap.load(spark, map_path)) == (
        map_v1,
        map_v2,
    )
    with pytest.raises(FileExistsError):
        map_v1.save(spark, map_path)


def test_writes_all_edge_case_rows(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumn("shard", odd_docs["lang"])
    SlotMap.plan(docs, shards=3).write_shards(docs, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert {row.shard for row in written.collect()} == {0, 1, 2}
    assert Counter(written.select(odd_docs.columns).collect()) == Counter(
        odd_docs.collect()
    )


def test_empty_input_assigns_slots_round_robin(no_docs):
    slot_map = SlotMap.plan(no_docs, shards=4, slots=8)
    assert slot_map.owners == [0, 1, 2, 3] * 2
    assert slot_map.assign(no_docs).collect() == []
