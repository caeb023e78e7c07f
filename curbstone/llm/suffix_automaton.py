"""Generalized suffix automaton over multiple token sequences (Blumer et al., 1985 and 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """An automaton that accepts every substring of the input sequences, using at most two states per token.

    Each state represents the substrings with the same set of end positions (endpos). Its suffix link points to
    the state of their longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [-1], [0]
        self.own_ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        sequences_by_final_state = defaultdict(list)
        for sequence_idx, tokens in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                self.own_ends[state].append((sequence_idx, end))
            sequences_by_final_state[state].append((sequence_idx, len(tokens)))

        self.linked_from: dict[int, list[int]] = defaultdict(list)
        self.completes: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            self.linked_from[self.links[state]].append(state)
            self.completes[state] = (
                sequences_by_final_state[state] + self.completes[self.links[state]]
            )

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest indexed substring ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        max_lengths = self.longest
        states, lengths, state, length = [], [], ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, ROOT)
            length = 0 if state == ROOT else length + 1
            states.append(state)
            lengths.append(length)
        return states, lengths

    def whole_sequences(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the index and length of each sequence that is a suffix of the match with this state and length."""
        return (sequence for sequence in self.completes[state] if sequence[1] <= length)

    def ends(self, state: int) -> Iterator[tuple[int, int]]:
        """Yield the sequence index and end position of every occurrence of the state's substrings."""
        stack = [state]
        while stack:
            state = stack.pop()
            yield from self.own_ends.get(state, ())
            stack.extend(self.linked_from.get(state, ()))

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, ROOT, self.longest[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
