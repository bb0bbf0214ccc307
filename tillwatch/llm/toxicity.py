"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Each term match is down-weighted per edit and when quoted or in reported speech, and up-weighted
when it addresses the reader. A document's score is a logistic function of the weighted matches.
The terms, their weights and an allowlist of similar but harmless words are learned from labels.
When several forms of a word are toxic, their stem is added so that unseen forms also match.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    crc32,
    desc,
    explode,
    greatest,
    isnotnull,
    left,
    lit,
    log,
    sequence,
    xxhash64,
)

from tillwatch.llm.arrays import EncodedWords, parent_indexes, run_starts, split_words
from tillwatch.llm.batches import limit_batch_size, map_batches
from tillwatch.llm.levenshtein import SUFFIX_WILDCARD, NO_TERM, LexiconAutomaton
from tillwatch.llm.tables import read_table, whole_text
from tillwatch.scratch import materialize

# Leetspeak characters substituted for letters to evade filters.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Words that introduce reported speech, in English, French, German and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calls shouted quote quoted quotes word term slur insult "
    "dit écrit traité mot sagte schrieb nannte wort dijo escribió llamó palabra"
).split()
# Words that address the reader, in the same languages.
_SECOND_PERSON_WORDS = (
    "you your you're yourself u ur tu toi vous bist dich dein eres tú usted".split()
)
_QUOTES = "\"'`‘’‚“”„«»‹›"
_TRIM_CHARS = _QUOTES + "*¡¿…–—"
_SEPARATORS = "".join(
    sorted(set(string.punctuation) - {*_TRIM_CHARS, *_LEET_SUBSTITUTIONS})
).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Minimum term lengths to allow one edit and two edits, respectively.
_MIN_LENGTHS_FOR_EDITS = (5, 9)
# Window size, in words, for each context type.
_QUOTE_WINDOW = 12
_REPORT_WINDOW = 6
_ADDRESS_WINDOW = 5
# Match strength multipliers for each edit and each context type.
_PER_EDIT = 0.7
_IF_QUOTED = 0.2
_IF_REPORTED = 0.5
_IF_ADDRESSED = 1.5
_TYPICAL_WORD_COUNT = 100

_MAX_TERM_LENGTH = 40
_LEAST_PRECISION, _LEAST_STEM_PRECISION = 0.6, 0.8
_SHORTEST_STEM = 4
_LONGEST_ENDING = 5
_LEAST_FORMS = 3
_MIN_TERM_WEIGHT = 0.2
_RIDGE_PENALTY = 0.02
_POOLING_FACTOR = 0.99
_ITERATIONS = 400


def _words(texts: pa.Array) -> tuple[EncodedWords, pa.Array]:
    """Tokenize on whitespace and punctuation; return the words and their normalized vocabulary."""
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    buffers = [validity, offsets, translated]
    words = split_words(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    trimmed = pc.utf8_rtrim(
        pc.utf8_ltrim(words.vocabulary, _TRIM_CHARS), _TRIM_CHARS + "$@"
    )
    return words, pc.utf8_lower(trimmed)


def _compute_context_weights(
    words: EncodedWords, normalized: pa.Array, positions: np.ndarray
) -> np.ndarray:
    """Return a weight for each match position, based on nearby words in the same text."""
    end_indexes = np.searchsorted(words.offsets, positions, "right")
    text_start = words.offsets[end_indexes - 1]
    text_end = words.offsets[end_indexes]

    def get_distances(
        is_cue: pa.Array, min_distance: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distances to the previous and next cue at least ``min_distance`` words away."""
        cue_positions = np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[words.codes]
        )
        padded = np.r_[
            -1 - min_distance, cue_positions, len(words.codes) + min_distance
        ]
        prev_cue = padded[
            np.searchsorted(padded, positions - min_distance, "right") - 1
        ]
        next_cue = padded[np.searchsorted(padded, positions + min_distance)]
        return (
            np.where(prev_cue >= text_start, positions - prev_cue, np.inf),
            np.where(next_cue < text_end, next_cue - positions, np.inf),
        )

    # A standalone quotation mark, such as one after a full stop, only counts as a closing quote.
    is_standalone = pc.equal(normalized, "")
    opens = pc.and_not(
        pc.match_substring_regex(words.vocabulary, f"^[{_QUOTES}]"), is_standalone
    )
    closes = pc.match_substring_regex(words.vocabulary, f"[{_QUOTES}]$")
    since_open = get_distances(opens)[0]
    since_close = get_distances(closes, 1)[0]
    until_close = get_distances(closes)[1]
    is_quoted = (since_open < since_close) & (
        np.maximum(since_open, until_close) <= _QUOTE_WINDOW
    )
    is_reported = (
        get_distances(pc.is_in(normalized, pa.array(_REPORTED_SPEECH_WORDS)), 1)[0]
        <= _REPORT_WINDOW
    )
    is_addressed = (
        np.minimum(*get_distances(pc.is_in(normalized, pa.array(_SECOND_PERSON_WORDS))))
        <= _ADDRESS_WINDOW
    )
    is_addressed &= ~(is_quoted | is_reported)
    return (
        _IF_QUOTED**is_quoted * _IF_REPORTED**is_reported * _IF_ADDRESSED**is_addressed
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Lexicon:
    """A toxicity model. It can be learned with ``learn_lexicon`` or written by hand."""

    weights: Mapping[str, float]
    """Log odds added per lower-case term for one exact, context-neutral match in a short text.

    A term like ``nitwit*`` is a stem, which matches any suffix but allows no edits.
    """
    bias: float = -4.0
    harmless: Sequence[str] = ()
    """Allowlist of words that must not match as misspelled or inflected terms."""
    max_edits: int = 2

    def automaton(self) -> LexiconAutomaton:
        lengths = [
            0 if term.endswith(SUFFIX_WILDCARD) else len(term) for term in self.weights
        ]
        allowed_edits = np.searchsorted(_MIN_LENGTHS_FOR_EDITS, lengths, "right")
        edits = np.minimum(allowed_edits, self.max_edits).tolist()
        return LexiconAutomaton(list(self.weights), edits, _LEET_SUBSTITUTIONS)


class _TermMatcher:
    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = lexicon.automaton()
        self._harmless = pa.array(lexicon.harmless, pa.string())

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and strength of each match."""
        words, normalized = _words(texts)
        terms, edits = self._automaton.match(normalized)
        terms[pc.is_in(normalized, self._harmless).to_numpy(zero_copy_only=False)] = (
            NO_TERM
        )
        positions = np.flatnonzero((terms != NO_TERM)[words.codes])
        text_indexes = np.searchsorted(words.offsets, positions, "right") - 1
        codes = words.codes[positions]
        # Long texts accumulate incidental matches, so apply sublinear length normalization.
        length_norm = np.sqrt(
            1 + np.diff(words.offsets)[text_indexes] / _TYPICAL_WORD_COUNT
        )
        strengths = (
            _PER_EDIT ** edits[codes]
            * _compute_context_weights(words, normalized, positions)
            / length_norm
        )
        return text_indexes, terms[codes], strengths

    def score(self, texts: pa.Array) -> pa.Array:
        text_indexes, terms, strengths = self.evidence(texts)
        weights = np.array(list(self._lexicon.weights.values()), float)
        log_odds = (
            np.bincount(text_indexes, weights[terms] * strengths, len(texts))
            + self._lexicon.bias
        )
        return pa.array(_sigmoid(log_odds))

    def is_variant(self, words: pa.Array) -> pa.Array:
        """Return whether each word is a fuzzy or stem match rather than an exact match."""
        terms, edits = self._automaton.match(words)
        stems = [
            i
            for i, term in enumerate(self._lexicon.weights)
            if term.endswith(SUFFIX_WILDCARD)
        ]
        return pa.array((terms != NO_TERM) & (edits > 0) | np.isin(terms, stems))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples that contain each word, per batch."""
    for batch in batches:
        words, normalized = _words(batch["text"])
        encoded = normalized.dictionary_encode()
        vocab_size = len(encoded.dictionary)
        occurrences = np.sort(
            parent_indexes(words.offsets) * vocab_size
            + encoded.indices.to_numpy()[words.codes]
        )
        examples, codes = np.divmod(occurrences[run_starts(occurrences)], vocab_size)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[examples]
        counts = (
            np.bincount(codes[mask], minlength=vocab_size)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch([encoded.dictionary, *counts], ["word", "toxic", "clean"])


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem, keeping high-precision stems with several toxic forms."""
    length = F.length("word")
    stem_lengths = sequence(
        greatest(length - _LONGEST_ENDING, lit(_SHORTEST_STEM)), length
    )
    return (
        word_counts.filter(length.between(_SHORTEST_STEM, _MAX_TERM_LENGTH))
        .withColumn("length", explode(stem_lengths))
        .groupBy(concat(left("word", "length"), lit(SUFFIX_WILDCARD)).alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            count_if(col("toxic") > col("clean")).alias("forms"),
        )
        .filter(col("forms") >= _LEAST_FORMS)
        .filter(
            col("toxic") >= _LEAST_STEM_PRECISION * (col("toxic") + col("clean") + 1)
        )
        .drop("forms")
    )


def _select_significant_terms(
    word_counts: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems most associated with toxic examples, by log-likelihood ratio."""
    toxic, clean = col("toxic"), col("clean")
    precision = (toxic + base_rate) / (toxic + clean + 1)
    log_likelihood_ratio = toxic * log(precision / base_rate) + clean * log(
        (1 - precision) / (1 - base_rate)
    )
    candidates = word_counts.union(_count_stems(word_counts)).filter(
        (toxic > 1)
        & (precision >= max(_LEAST_PRECISION, base_rate))
        & F.length("word").between(1, _MAX_TERM_LENGTH)
    )
    # Among stems that cover the same forms, prefer the longest because it is the most specific.
    ranked = candidates.orderBy(
        log_likelihood_ratio.desc(), F.length("word").desc(), "word"
    )
    return [row.word for row in ranked.take(max_terms)]


def _refit_weights(
    lexicon: Lexicon,
    examples: DataFrame,
    class_counts: Mapping[bool, int],
    pooling: float = 0.0,
) -> Lexicon:
    """Fit non-negative weights by ridge logistic regression, using only the term matches.

    The ridge penalty shrinks each weight towards ``pooling`` times the mean of all weights.
    """

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _TermMatcher(lexicon)
        for batch in batches:
            text_indexes, terms, strengths = matcher.evidence(batch["text"])
            labels = batch.select(["example", "toxic"]).take(text_indexes)
            yield labels.append_column("term", pa.array(terms)).append_column(
                "strength", pa.array(strengths)
            )

    matches = (
        examples.mapInArrow(
            find_matches, "example long, toxic boolean, term long, strength double"
        )
        .groupBy("example", "toxic", "term")
        .agg(F.sum("strength"))
        .toArrow()
        .sort_by([("example", "ascending"), ("term", "ascending")])
    )
    example_ids, is_toxic, terms, strengths = (
        column.to_numpy() for column in matches.columns
    )
    rows = np.cumsum(run_starts(example_ids)) - 1
    labels = is_toxic[run_starts(example_ids)]
    # Unmatched examples all score the same. A pseudocount of 0.5 per class stabilizes the bias.
    num_unmatched = sum(class_counts.values()) - len(labels) + 1
    num_unmatched_toxic = class_counts[True] - labels.sum() + 0.5

    num_terms = len(lexicon.weights)
    params, momentum, mean_square = np.zeros((3, num_terms + 1))
    for step in range(1, _ITERATIONS + 1):
        weights, bias = params[:-1], params[-1]
        errors = _sigmoid(np.bincount(rows, weights[terms] * strengths) + bias) - labels
        prior = pooling * weights.sum() / max(num_terms, 1)
        grad = np.r_[
            np.bincount(terms, errors[rows] * strengths, num_terms)
            + _RIDGE_PENALTY * (weights - prior),
            errors.sum() + num_unmatched * _sigmoid(bias) - num_unmatched_toxic,
        ]
        momentum = 0.8 * momentum + 0.2 * grad
        mean_square = 0.9 * mean_square + 0.1 * grad**2
        params -= (
            0.3 * (1 - step / _ITERATIONS) * momentum / (np.sqrt(mean_square) + 1e-9)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    fitted_weights = dict(zip(lexicon.weights, params[:-1].tolist()))
    return replace(lexicon, weights=fitted_weights, bias=float(params[-1]))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    id_column: str = "doc_id",
    text: str = "text",
) -> Lexicon:
    """Learn a lexicon from the documents whose ``toxic`` label is 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash, which bounds the data that is
    broadcast or collected. The ``max_terms`` most significant words and stems are fitted jointly,
    so words that merely co-occur with toxic terms get near-zero weight and are dropped.

    Null ids and labels are ignored, and the maximum label is used for duplicate ids. Without toxic
    examples, the lexicon is empty and flags nothing as toxic.
    """
    limit_batch_size(docs.sparkSession)
    example_id = xxhash64(col(id_column).cast("string")).alias("example")
    sample = (
        labels.filter(isnotnull(id_column) & col("toxic").isin(0, 1))
        .groupBy(example_id)
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy("example")
        .limit(max_examples)
    )
    texts = docs.select(example_id, whole_text(text).alias("text"))
    examples = materialize(texts.join(broadcast(sample), "example"))
    class_counts = {True: 0, False: 0} | dict(
        examples.groupBy("toxic").count().collect()
    )
    if not class_counts[True]:
        return Lexicon({})

    word_counts = materialize(
        examples.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    candidates = _select_significant_terms(
        word_counts, class_counts[True] / (sum(class_counts.values()) + 1), max_terms
    )
    weights = _refit_weights(
        Lexicon(dict.fromkeys(candidates, 0.0), max_edits=0), examples, class_counts
    ).weights
    min_weight = _MIN_TERM_WEIGHT * max(weights.values(), default=0)
    ranked = sorted(weights, key=weights.get, reverse=True)
    stems = tuple(
        t[:-1]
        for t in ranked
        if t.endswith(SUFFIX_WILDCARD) and weights[t] > min_weight
    )
    # A stem absorbs all the weight of its forms. Keep them anyway, as stems are not fuzzy matched.
    lexicon = Lexicon(
        {
            t: weights[t]
            for t in ranked
            if weights[t] > min_weight or t.startswith(stems)
        }
    )

    is_variant = map_batches(
        "word", lambda: _TermMatcher(lexicon).is_variant, "boolean"
    )
    false_positives = word_counts.filter(
        col("clean") > greatest("toxic", lit(1))
    ).filter(is_variant)
    allowlist = false_positives.orderBy(desc("clean"), "word").take(16 * max_terms)
    lexicon = replace(lexicon, harmless=[row.word for row in allowlist])
    # Shrink towards the mean weight: a selected term is assumed as toxic as the rest, even if rare.
    return _refit_weights(lexicon, examples, class_counts, _POOLING_FACTOR)


def toxicity_score(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a score between 0 and 1, based only on the full text, regardless of its length.

    Null and empty texts get the same score as a text with no matches.
    """
    return map_batches(whole_text(text), lambda: _TermMatcher(lexicon).score, "double")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows scoring below the threshold unchanged, preserving duplicates and nulls."""
    return docs.filter(toxicity_score(text, lexicon) < threshold)


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return true for the 20% of ids held out for evaluation, and false for a null id."""
    return (crc32(col(id_column).cast("string")) % 5).eqNullSafe(0)


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a lexicon from a corpus's labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those in the holdout set."""
    score = toxicity_score("text", learn_corpus_lexicon(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )
