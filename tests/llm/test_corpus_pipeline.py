"""The insults and the password in these tests are synthetic."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    document,
    replace_random_words,
    generate_text,
)
from tests.support import create_df
from tillwatch.llm.bpe import Vocabulary
from tillwatch.scratch import materialize

CLEAN_DOCS = [
    document(n, generate_text(n, 80), "web" if n % 5 else "books")
    for n in range(100, 300)
]
TOXIC_DOCS = [
    document(n, f"nitwit {generate_text(n, 80)} oaf nitwit") for n in range(300, 340)
]
DUPLICATE_DOCS = [
    document(400, CLEAN_DOCS[0][1]),
    document(401, replace_random_words(CLEAN_DOCS[1][1], 0, 1)),
]
DOCS_WITH_SECRETS = [
    document(402, f"{generate_text(402, 50)} password=hunter2222", "books")
]


def write_corpus(spark, corpus_dir, clean_rows, toxic_rows):
    labels = [(row[0], int(row in toxic_rows)) for row in clean_rows + toxic_rows]
    create_df(spark, DOCUMENTS_SCHEMA, clean_rows + toxic_rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, odd_docs, tmp_path_factory):
    """Output rows by stage for clean, toxic, duplicate, secret-bearing and edge-case documents."""
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS, TOXIC_DOCS
    )
    synthetic_docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + DOCS_WITH_SECRETS,
    )
    docs = odd_docs.unionByName(synthetic_docs, allowMissingColumns=True)
    results = {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row[0] for row in rows)


def test_filters_drop_only_toxic_and_duplicate_documents(results, odd_docs):
    assert ids(results["toxicity"]) == ids(
        CLEAN_DOCS + DUPLICATE_DOCS + DOCS_WITH_SECRETS + odd_docs.collect()
    )
    retained_edge_case_ids = Counter([None, -(2**63), 1, 4, 5, 6, 7, 7])
    assert (
        ids(results["near_duplicates"])
        == ids(CLEAN_DOCS + DOCS_WITH_SECRETS) + retained_edge_case_ids
    )


def test_redaction_changes_only_documents_with_secrets(results):
    (changed,) = set(results["secrets"]) - set(results["near_duplicates"])
    assert changed.text.endswith(" password=<redacted>")
    assert changed.n_chars == len(changed.text)


def test_upsamples_small_source_and_encodes_every_row(results, odd_docs):
    assert ids(results["mixing"])[402] > 1
    assert all(
        results[name][0].__fields__ == odd_docs.columns for name, _ in STAGES[:-1]
    )
    tokenizer = Vocabulary.load().tokenizer()
    assert Counter(
        (row.doc_id, tuple(row.ids)) for row in results["bpe_encoding"]
    ) == Counter(
        (
            row.doc_id,
            tuple(tokenizer.encode(row.text or "", add_special_tokens=False).ids),
        )
        for row in results["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).collect() == []


def test_all_null_texts_deduplicate_to_one_empty_document(spark, tmp_path):
    null_text_rows = [document(n, None, None) for n in range(20)]
    corpus_dir = write_corpus(spark, tmp_path, null_text_rows[:16], null_text_rows[16:])
    assert run(spark, corpus_dir).collect() == [(0, "en", None, [], 0)]
