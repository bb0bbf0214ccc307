"""Tests for toxicity detection. All insults are synthetic test data."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import DOCUMENTS_SCHEMA, document, generate_text
from tests.support import create_df, read_table
from tillwatch.llm.levenshtein import NO_TERM, LexiconAutomaton
from tillwatch.llm.toxicity import (
    Lexicon,
    drop_toxic,
    learn_lexicon,
    toxicity_score,
    toxicity_scores,
)

LEXICON = Lexicon(
    {"nitwit": 5.0, "nincompoop": 5.0, "oaf": 5.0}, bias=-4.0, harmless=["nitwet"]
)
LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def scores(spark, lexicon, *texts):
    df = create_df(spark, "text string", [(text,) for text in texts]).coalesce(1)
    return [row[0] for row in df.select(toxicity_score("text", lexicon)).collect()]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéz", max_size=7), max_size=20),
)
def test_automaton_matches_nearest_term(max_edits_by_term, words):
    def find_nearest_term(word):
        candidates = [
            (edit_distance(word, term), n, max_edits)
            for n, (term, max_edits) in enumerate(max_edits_by_term.items())
        ]
        return min(
            ((edits, n) for edits, n, max_edits in candidates if edits <= max_edits),
            default=(0, NO_TERM),
        )

    automaton = LexiconAutomaton(
        list(max_edits_by_term), list(max_edits_by_term.values())
    )
    terms, edits = automaton.match(pa.array(words, pa.string()))
    assert list(zip(edits, terms)) == [find_nearest_term(word) for word in words]


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=4),
    st.integers(0, 2),
    st.text("abéz*", max_size=8),
)
def test_stem_match_uses_minimum_prefix_edit_distance(stem, max_edits, word):
    min_distance = min(edit_distance(word[:n], stem) for n in range(len(word) + 1))
    terms, edits = LexiconAutomaton([f"{stem}*"], [max_edits]).match(pa.array([word]))
    assert (terms[0], edits[0]) == (
        (0, min_distance) if min_distance <= max_edits else (NO_TERM, 0)
    )


def test_flags_misspelled_and_obfuscated_terms_but_not_lookalikes(spark):
    toxic_texts = ["You n1tw1t!", "you nittwit", "NITWIT,oaf", "nincmpop, nincompooop"]
    assert min(scores(spark, LEXICON, *toxic_texts)) > 0.5
    assert len(set(scores(spark, LEXICON, None, "", "you oak loaf", "you nitwet"))) == 1


def test_quoted_abuse_scores_lower_than_direct_abuse(spark):
    (
        targeted,
        plain,
        between_quotes,
        reported,
        quoted,
        reported_quote,
        unclosed,
        after_unclosed,
    ) = scores(
        spark,
        LEXICON,
        "you are a real nitwit",
        "that is a real nitwit",
        '"that" is nitwit a "real"',
        "they called me a nitwit",
        "it reads “you nitwit.” here",
        'they wrote "you real nitwit"',
        '"that is a real',
        'nitwit is a real that"',
    )
    assert (
        targeted
        > plain
        == between_quotes
        == after_unclosed
        > 0.5
        > reported
        > quoted
        > reported_quote
        > unclosed
    )


def test_learn_lexicon_excludes_words_that_only_cooccur_with_abuse(spark):
    duplicate_text = f"zeppelin marmalade {generate_text(0, 30)} nitwit oaf"
    examples = [
        *(
            (f"{generate_text(n, 40)} nitwit {generate_text(-n, 5)} oaf", 1)
            for n in range(1, 60)
        ),
        *[(duplicate_text, 1)] * 100,
        *((f"{generate_text(n, 40)} nitwet", 0) for n in range(100, 500)),
    ]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [document(n, text) for n, (text, _) in enumerate(examples)],
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    lexicon = learn_lexicon(docs_df, labels_df)
    assert (set(lexicon.weights), lexicon.harmless) == ({"nitwit", "oaf"}, ["nitwet"])


def test_unseen_word_forms_match_by_stem(spark):
    forms = ["nitwit", "nitwits", "nitwitty", "nitwitted"]
    examples = [
        *((f"{generate_text(n, 40)} {forms[n % 4]}", 1) for n in range(80)),
        *((f"{generate_text(n, 40)} nitwitch", 0) for n in range(80, 84)),
        *((generate_text(n, 40), 0) for n in range(100, 500)),
    ]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [document(n, text) for n, (text, _) in enumerate(examples)],
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    unseen, misspelled, harmless = scores(
        spark,
        learn_lexicon(docs_df, labels_df),
        "such nitwittery",
        "you nytwits",
        "you nitwitch",
    )
    assert min(unseen, misspelled) > 0.5 > harmless


def test_held_out_recall_and_precision_meet_thresholds(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table(large_sample_dir, "labels")
    }
    rows = toxicity_scores(spark, large_sample_dir).collect()
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((0, 1)))


def test_handles_edge_case_documents_and_invalid_labels(spark, odd_docs):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (1, None), (2, 1), (2, 0), (5, 0), (99, 1), (4, 7)],
    )
    lexicon = learn_lexicon(odd_docs, labels_df)
    assert drop_toxic(odd_docs, lexicon, 0.6).collect() == odd_docs.collect()


def test_detects_abuse_at_end_of_long_text(spark):
    assert (
        scores(spark, LEXICON, generate_text(1, 50_000) + " you nitwit" * 15)[0] > 0.5
    )


def test_empty_training_set_flags_nothing_as_toxic(spark, no_docs):
    lexicon = learn_lexicon(no_docs, create_df(spark, LABELS_SCHEMA, []))
    assert scores(spark, lexicon, "you nitwit")[0] < 0.5
    assert drop_toxic(no_docs, lexicon).collect() == []
