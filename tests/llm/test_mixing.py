import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    document,
    generate_text,
)
from tests.support import create_df
from tillwatch.llm.mixing import MixTarget, mix_sources, compute_source_weights

SOURCE_TOKEN_COUNTS = [("web", 90_000), ("books", 9_000), ("code", 900), (None, 100)]


def weights(spark, **target_kwargs):
    token_counts = create_df(spark, "source string, tokens long", SOURCE_TOKEN_COUNTS)
    return compute_source_weights(token_counts, MixTarget(**target_kwargs)).collect()


def test_exponent_achieves_target_entropy(spark):
    rows = weights(spark, entropy=1.2, max_epochs=1000)
    assert -sum(row.weight * math.log2(row.weight) for row in rows) == pytest.approx(
        1.2, abs=1e-5
    )
    assert sum(row.weight for row in rows) == pytest.approx(1)
    assert len({round(row.weight / row.share**row.exponent, 9) for row in rows}) == 1


def test_max_epochs_overrides_target_entropy(spark):
    rows = weights(spark, entropy=2, max_epochs=3)
    assert max(row.weight / row.share for row in rows) == pytest.approx(3, abs=1e-4)
    assert all(row.quota <= 3 * row.supply for row in rows)


def test_rejects_infeasible_token_budget(spark):
    with pytest.raises(ValueError, match="epochs"):
        weights(spark, budget=500_000)


def test_stream_fills_source_quotas_by_epoch_and_interleaves_blocks(spark):
    source_names = ["web"] * 2700 + ["books"] * 250 + [None] * 50
    rows = [
        document(n, generate_text(n, 5 + n % 20), name)
        for n, name in enumerate(source_names)
    ]
    target = MixTarget(budget=50_000, block_tokens=100)
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    stream = mix_sources(docs, target).orderBy("position").collect()

    def count_tokens_by_source(stream_rows):
        token_counts = Counter()
        for row in stream_rows:
            token_counts[row.source] += len(row.text.split()) + 1
        return token_counts

    source_weights = {row.source: row.weight for row in stream}
    assert source_weights["web"] < 0.8
    for source, n_tokens in count_tokens_by_source(stream).items():
        assert abs(n_tokens - source_weights[source] * target.budget) <= 13
        samples_per_doc = Counter(row.doc_id for row in stream if row.source == source)
        counts = [samples_per_doc[row[0]] for row in rows if row[3] == source]
        assert max(counts) - min(counts) <= 1
        assert max(counts) <= target.max_epochs
    prefix_counts = count_tokens_by_source(stream[: len(stream) // 4])
    assert {
        s: n / prefix_counts.total() for s, n in prefix_counts.items()
    } == pytest.approx(source_weights, abs=0.04)

    repartitioned_rows = (
        mix_sources(docs.repartition(5), target).select("doc_id", "epoch").collect()
    )
    assert sorted(repartitioned_rows) == sorted(
        (row.doc_id, row.epoch) for row in stream
    )


def test_proportional_mix_samples_each_edge_case_row_once(odd_docs):
    docs = odd_docs.withColumn("epoch", odd_docs["lang"])
    stream = mix_sources(docs, MixTarget(entropy=0))
    assert stream.columns == [
        *odd_docs.columns,
        "epoch",
        "weight",
        "exponent",
        "position",
    ]
    assert Counter(stream.select(odd_docs.columns).collect()) == Counter(
        odd_docs.collect()
    )
    assert set(CONFLICTING_COLUMN_NAMES) <= set(stream.columns)


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs).collect() == []
