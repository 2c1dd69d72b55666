"""Suffix automata over byte strings, with vectorized greedy parsing of many blocks against one automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PADDING = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a text of `length` bytes. State 0 is the initial state.

    Edges are stored in the parallel arrays `sources`, `symbols` and `targets`; there are fewer than
    three per byte of the text.
    """

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton one byte at a time, in linear time (Blumer et al., 1985)."""
        edges = [{}]
        suffix_link = [-1]
        max_length = [0]
        last_state = 0

        def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
            edges.append(outgoing)
            suffix_link.append(link)
            max_length.append(length)
            return len(edges) - 1

        for symbol in text:
            state = last_state
            last_state = add_state({}, 0, max_length[last_state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last_state
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last_state] = next_state = edges[state][symbol]
            if max_length[next_state] > max_length[state] + 1:
                clone = add_state(
                    dict(edges[next_state]),
                    suffix_link[next_state],
                    max_length[state] + 1,
                )
                suffix_link[last_state] = suffix_link[next_state] = clone
                while state >= 0 and edges[state].get(symbol) == next_state:
                    edges[state][symbol] = clone
                    state = suffix_link[state]
        return cls(
            len(text),
            np.repeat(
                np.arange(len(edges), dtype=np.int32),
                [len(outgoing) for outgoing in edges],
            ),
            np.array([symbol for outgoing in edges for symbol in outgoing], np.uint8),
            np.array(
                [target for outgoing in edges for target in outgoing.values()], np.int32
            ),
        )

    def phrase_counts(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each column of bytes, excluding trailing `PADDING`.

        A byte that does not occur in the text counts as its own phrase.
        """
        byte_to_column, transitions = self._moves()
        row_offsets, counts = np.zeros((2, blocks.shape[1]), np.int32)
        for symbols in blocks:
            transition = transitions.take(row_offsets + byte_to_column.take(symbols))
            counts += transition & 1
            row_offsets = transition >> 1
        return counts

    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a byte-to-column lookup and a flat transition table of `2 * next_row_offset + starts_phrase`.

        Row 0 is the state between phrases. The table is far larger than the edge arrays, so only one is held at a time.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 2
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[alphabet] = np.arange(2, width)
        byte_to_column[PADDING] = 0
        columns = byte_to_column[self.symbols]
        encoded_targets = 2 * width * self.targets
        is_initial_edge = self.sources == 0

        restart_row = np.ones(width, np.int32)
        restart_row[0] = 0
        restart_row[columns[is_initial_edge]] += encoded_targets[is_initial_edge]
        transitions = np.tile(restart_row, (self.targets.max(initial=0) + 1, 1))
        transitions[self.sources, columns] = encoded_targets
        transitions[0] = restart_row
        return byte_to_column, transitions.ravel()
