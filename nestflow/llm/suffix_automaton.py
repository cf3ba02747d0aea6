"""A generalized suffix automaton that indexes every substring of multiple sequences.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis" (1987).
"""

from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Automaton with at most two states per symbol, each grouping substrings by end positions.

    ``longest[state]`` is the length of the state's longest substring. ``link[state]`` is its suffix
    link, which points to the state representing the next shorter suffixes.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT_STATE
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _successor(self, state: int, symbol: int) -> int:
        """Follow an existing transition, cloning the target unless it is exactly one symbol longer."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= ROOT_STATE and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._successor(state, symbol)
        new_state = self._new_state({}, ROOT_STATE, self.longest[state] + 1)
        while state >= ROOT_STATE and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= ROOT_STATE:
            self.link[new_state] = self._successor(state, symbol)
        return new_state

    def walk(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state, match_length = ROOT_STATE, 0
        for symbol in symbols:
            while state != ROOT_STATE and symbol not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = match_length + 1
            yield state, match_length

    def shortened(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` symbols of a substring that reaches ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def states_after_their_links(self) -> list[int]:
        """Return the non-root states in topological order, each after its suffix link target."""
        return sorted(range(1, len(self.moves)), key=self.longest.__getitem__)
