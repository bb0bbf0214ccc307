"""Fuzzy term matching using the Levenshtein automata of all terms, intersected with their trie.

Each state holds the trie nodes reachable from the input read so far, with the minimum edit distance
to each. States and transitions are built lazily and cached in a transition table, so a whole batch
of words then advances with one array lookup per character.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import lengths_to_offsets

NO_TERM = -1
SUFFIX_WILDCARD = "*"

_State = frozenset[tuple[int, int]]
_DEAD, _START = 0, 1
_UNKNOWN = -1
_OUT_OF_ALPHABET = 0
_WILDCARD_CODE = -1


class LexiconAutomaton:
    """Matches each word to the closest term, subject to each term's maximum edit distance.

    ``substitutions`` maps characters to their canonical letters at no edit cost. A term ending in
    ``SUFFIX_WILDCARD`` matches as a prefix: the rest of the word adds no edit cost.
    """

    def __init__(
        self,
        terms: Sequence[str],
        max_edits: Sequence[int],
        substitutions: Mapping[str, str] | None = None,
    ):
        translation = str.maketrans(dict(substitutions or {}))
        terms = [term.translate(translation) for term in terms]
        char_codes = {char: n for n, char in enumerate(sorted(set("".join(terms))), 1)}
        self._letters = np.full(0x110000, _OUT_OF_ALPHABET, np.int32)
        for char in [*char_codes, *(substitutions or {})]:
            self._letters[ord(char)] = char_codes.get(
                char.translate(translation), _OUT_OF_ALPHABET
            )

        self._edits = list(max_edits)
        self._children: list[dict[int, int]] = [{}]
        self._slack = [max(max_edits, default=0)]
        self._ends: dict[int, int] = {}
        self._endings: set[int] = set()
        for term_index, term in enumerate(terms):
            path = [char_codes[char] for char in term]
            if term.endswith(SUFFIX_WILDCARD):
                self._endings.add(
                    self._add_to_trie(term_index, [*path[:-1], _WILDCARD_CODE])
                )
            else:
                self._add_to_trie(term_index, path)

        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._accepts: list[tuple[int, int]] = []
        self._number(frozenset())
        self._number(self._with_deletions({0: 0}))
        self._table = np.full(
            (len(self._states), len(char_codes) + 1), _UNKNOWN, np.int32
        )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term index (or ``NO_TERM``) and edit count. Earlier terms win ties."""
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        codes = self._letters[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        states = np.full(len(words), _START)
        active, pos = np.flatnonzero(np.diff(offsets)), 0
        while len(active):
            states[active] = self._advance(states[active], codes[offsets[active] + pos])
            pos += 1
            active = active[
                (states[active] != _DEAD)
                & (offsets[active] + pos < offsets[active + 1])
            ]
        edits, term_indexes = np.array(self._accepts)[states].T
        return term_indexes, edits

    def _add_to_trie(self, term_index: int, codes: list[int]) -> int:
        node = 0
        for code in codes:
            node = self._children[node].setdefault(code, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._slack.append(0)
            self._slack[node] = max(self._slack[node], self._edits[term_index])
        self._ends.setdefault(node, term_index)
        return node

    def _advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, codes] == _UNKNOWN
        for state, code in set(
            zip(states[is_uncached].tolist(), codes[is_uncached].tolist())
        ):
            self._table[state, code] = self._number(
                self._step(self._states[state], code)
            )
        if (missing_rows := len(self._states) - len(self._table)) > 0:
            self._table = np.pad(
                self._table, ((0, missing_rows), (0, 0)), constant_values=_UNKNOWN
            )
        return self._table[states, codes]

    def _step(self, state: _State, code: int) -> _State:
        distances: dict[int, int] = {}
        for node, edits in state:
            transitions = [(node, edits + (node not in self._endings))]
            transitions += [
                (child, edits + (label != code))
                for label, child in self._children[node].items()
            ]
            for target, cost in transitions:
                if cost < distances.get(target, self._slack[target] + 1):
                    distances[target] = cost
        return self._with_deletions(distances)

    def _with_deletions(self, distances: dict[int, int]) -> _State:
        pending = list(distances.items())
        while pending:
            node, edits = pending.pop()
            for child in self._children[node].values():
                cost = edits + (child not in self._endings)
                if cost < distances.get(child, self._slack[child] + 1):
                    distances[child] = cost
                    pending.append((child, cost))
        return frozenset(distances.items())

    def _number(self, state: _State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = (
                (edits, self._ends[node]) for node, edits in state if node in self._ends
            )
            matches = (pair for pair in candidates if pair[0] <= self._edits[pair[1]])
            self._accepts.append(min(matches, default=(0, NO_TERM)))
        return self._numbers[state]
