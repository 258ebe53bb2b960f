"""Exact and fuzzy matching of words to lexicon terms, using one Levenshtein automaton for the whole lexicon."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickweave.llm.batches import byte_view, lengths_to_offsets

NO_TERM = -1

# The automaton's state cache is reset once it exceeds this size.
MAX_STATES = 100_000

_UNKNOWN, _DEAD, _START = -1, 0, 1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance (insertions, deletions and substitutions) at which a term still matches."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with a trie of the terms.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance.
    States are built lazily and cached, after which each character costs one table lookup regardless of lexicon
    size. A character in ``homoglyphs`` is treated as the letter it maps to and does not count as an edit.
    """

    def __init__(
        self, terms: Sequence[str], homoglyphs: Mapping[str, str] | None = None
    ):
        homoglyphs = homoglyphs or {}
        self._terms = [term.translate(str.maketrans(homoglyphs)) for term in terms]
        # Symbol 0 represents any character that does not appear in a term.
        alphabet = {
            char: symbol
            for symbol, char in enumerate(sorted(set("".join(self._terms))), 1)
        }
        self._alphabet_size = len(alphabet) + 1
        alphabet.update(
            {glyph: alphabet.get(char, 0) for glyph, char in homoglyphs.items()}
        )
        self._symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        self._symbols[list(map(ord, alphabet))] = list(alphabet.values())

        self._children: list[dict[int, int]] = [{}]
        self._budgets, self._ending = [0], {}
        for term_id, term in enumerate(self._terms):
            self._add(term_id, [alphabet[char] for char in term], allowed_edits(term))
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest matching term index (or ``NO_TERM``) and edit distance. Earlier terms win ties."""
        if len(self._states) > MAX_STATES:
            self._forget_states()
        chars = np.frombuffer(
            byte_view(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        depth = 0
        while len(active):
            positions = offsets[active] + depth
            states[active] = next_states = self._advance(
                states[active], self._symbols.take(chars[positions], mode="clip")
            )
            active = active[
                (next_states != _DEAD) & (positions + 1 < offsets[active + 1])
            ]
            depth = depth + 1
        edits, terms = self._verdicts[states].T
        return terms, edits

    def _add(self, term_id: int, symbols: list[int], max_edits: int) -> None:
        node = 0
        self._budgets[0] = max(self._budgets[0], max_edits)
        for symbol in symbols:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], max_edits)
        self._ending.setdefault(node, term_id)

    def _forget_states(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._table = np.full((2, self._alphabet_size), _UNKNOWN, np.int32)
        self._verdicts = np.zeros((2, 2), np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transitions = states * self._alphabet_size + symbols
        for transition in set(
            transitions[self._table.take(transitions) == _UNKNOWN].tolist()
        ):
            state, symbol = divmod(transition, self._alphabet_size)
            candidates = []
            for node, edits in (
                np.frombuffer(self._states[state], np.int32).reshape(-1, 2).tolist()
            ):
                children = self._children[node]
                if edits < self._budgets[node]:
                    candidates += [
                        (next_node, edits + 1)
                        for next_node in (node, *children.values())
                    ]
                if symbol in children:
                    candidates.append((children[symbol], edits))
            next_state = self._state_of(candidates)
            self._table[state, symbol] = next_state
        return self._table.take(transitions)

    def _state_of(self, candidates: list[tuple[int, int]]) -> int:
        """Get or create the state for the (node, edits) candidates within budget, plus nodes reachable by deletions."""
        min_edits: dict[int, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if edits < self._budgets[node]:
                    candidates += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        key = np.array(sorted(min_edits.items()), np.int32).tobytes()
        if key not in self._numbers:
            state_id = self._numbers[key] = len(self._states)
            self._states.append(key)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._verdicts = np.vstack([self._verdicts, self._verdicts])
            terminals = [
                (edits, self._ending[node])
                for node, edits in min_edits.items()
                if node in self._ending
            ]
            matches = (
                pair
                for pair in terminals
                if pair[0] <= allowed_edits(self._terms[pair[1]])
            )
            self._verdicts[state_id] = min(matches, default=(0, NO_TERM))
        return self._numbers[key]
