import os
import struct
from collections import Counter
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import create_df, read_table
from tillwatch.llm.bpe import TreeEncoder, Vocabulary, bpe_round_trip, decode, encode

# Fragments that tokenize differently when a chunk boundary falls inside or between them.
FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "'",
        "'re",
        "'s",
        "!",
        "7",
        " ",
        "\n",
        " ",
        "\x1c",
        "İ",
        "Σ",
        "😀",
    ),
    *("e", "́", "̖", "=", "̸", "ᄀ", "ᅡ", "ᆨ", "<|endoftext|>", "<|"),
]
runs = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 67, 130])
)


@cache
def tools(name, leaf_chars=17):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return vocabulary, vocabulary.tokenizer(), TreeEncoder(vocabulary, leaf_chars)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(st.lists(runs, max_size=25).map("".join))
@example("a" * 4001)
@example("e" + "̖" * 300 + "́")
def test_tree_encoder_matches_unchunked_encoding(name, text):
    _, tokenizer, encoder = tools(name)
    assert encoder.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(tokenizer, text)
    ]


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir):
    _, tokenizer, _ = tools("word_bpe_49k.json")
    expected = []
    for row in read_table(sample_dir, "documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (sha256(data).hexdigest() for data in (packed, decoded))
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("task_bytes", [150, 65_536])
def test_edge_case_encoding_is_independent_of_task_size(odd_docs, task_bytes):
    vocabulary, tokenizer, _ = tools("word_bpe_49k.json")
    encoded = encode(
        odd_docs, vocabulary, ["doc_id", "key", "copies"], task_bytes=task_bytes
    )
    assert Counter((*row[:3], tuple(row.ids)) for row in encoded.collect()) == Counter(
        (row.doc_id, "key", "copies", tuple(reference_token_ids(tokenizer, row.text)))
        for row in odd_docs.collect()
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary, _, _ = tools("byte_bpe_50k.json")
    texts = ["", "  Two  spaces\n\nand 😀 <|endoftext|>", "unbroken" * 5000]
    docs = create_df(spark, "text string", [(text,) for text in texts]).coalesce(1)
    encoded = encode(docs, vocabulary, keep=["text"], leaf_chars=100, task_bytes=5000)
    decoded = encoded.select("text", decode("ids", vocabulary)).collect()
    assert sorted(decoded) == [(text, text) for text in sorted(texts)]


def test_empty_input_returns_no_rows(no_docs):
    assert encode(no_docs, Vocabulary.load()).collect() == []
