"""Synthetic documents for the tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ke di mo lu sha ten vor é ñu gri pol".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key node row name tie kept group tokens draw turn score place copies tasks".split()
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    return [
        document(1, None),
        document(2, ""),
        document(3, " \n\t"),
        document(4, "one"),
        document(5, generate_text(5, 60_000), None),
        *[document(6, generate_text(6, 40))] * 3,
        document(7, generate_text(70, 40)),
        document(7, generate_text(71, 40)),
        document(None, generate_text(8, 40)),
        document(None, generate_text(6, 40)),
        document(-(2**63), "𝒳 ǅ İ ß \x00   é"),
        (None, None, None, None, None),
    ]
