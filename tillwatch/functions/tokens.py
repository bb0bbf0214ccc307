"""Surrogate card tokens.

The exports contain no card numbers, so cards are identified by a token derived from the customer ID.
A high-scoring transaction with an even ID is treated as an attempt with a second card. The hash is
unsalted: it is only an identifier and provides no privacy protection.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, right, substring, upper, when

from tillwatch.functions.fraud import HIGH_SCORE_THRESHOLD, is_high_score
from tillwatch.functions.numbers import as_column

# Token format. Changing any of these values invalidates stored tokens.
SEED_PREFIX = "CARD_"
ATTEMPT_SUFFIX = "_FRAUD_ATTEMPT"
TOKEN_LENGTH = 16


def id_is_even(numeric_id: Column | str) -> Column:
    return as_column(numeric_id).bitwiseAND(1) == 0


def text_id_is_even(text_id: Column | str) -> Column:
    """Check whether the last character is an even hex digit; null if it is not a hex digit."""
    last_char = right(text_id, lit(1))
    return when(last_char.isin(*"02468aceACE"), True).when(
        last_char.isin(*"13579bdfBDF"), False
    )


def card_seed(
    customer_id: Column | str,
    is_even: Column,
    score: Column | str,
    threshold: float = HIGH_SCORE_THRESHOLD,
) -> Column:
    """Build the hash input for a card token; null if ``customer_id`` is null."""
    suffix = when(is_even & is_high_score(score, threshold), ATTEMPT_SUFFIX).otherwise(
        ""
    )
    return concat(lit(SEED_PREFIX), as_column(customer_id).cast("string"), suffix)


def short_md5(text: Column | str) -> Column:
    return upper(substring(md5(text), 1, TOKEN_LENGTH))


def card_token(threshold: float = HIGH_SCORE_THRESHOLD) -> Column:
    """Derive the token from ``transaction_id``, ``customer_id`` and unrounded ``anomaly_score``."""
    is_even = id_is_even("transaction_id")
    return short_md5(card_seed("customer_id", is_even, "anomaly_score", threshold))


def text_id_card_token(threshold: float = HIGH_SCORE_THRESHOLD) -> Column:
    """Derive ``card_token`` for a string ``transaction_id``; null if its parity is undefined."""
    is_even = text_id_is_even("transaction_id")
    seed = card_seed("customer_id", is_even, "anomaly_score", threshold)
    return when(is_even.isNotNull(), short_md5(seed))
