"""A generalised suffix automaton that recognises every token substring of a set of items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Finds the longest item substring ending at each token of a stream, in amortised O(1) time.

    Item ``n`` matches wherever ``window_sizes[n]`` consecutive tokens of it occur.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for tokens in items:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        self._windows: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for item_index, (tokens, size) in enumerate(zip(items, window_sizes)):
            for state in self._window_states(tokens, size):
                self._windows[state].setdefault(size, set()).add(item_index)
        # For each state, the nearest state on its suffix link path that ends a window, or the root.
        self._marked = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            marked_ancestor = self._marked[self._link[state]]
            self._marked[state] = state if state in self._windows else marked_ancestor

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the state and size of every item window that is a suffix of the given match."""
        while state := self._marked[state]:
            yield from (
                (state, size) for size in self._windows[state] if size <= length
            )
            state = self._link[state]

    def items_with(self, state: int, size: int) -> set[int]:
        """Return the indices of the items that contain this window."""
        return self._windows[state][size]

    def _window_states(self, tokens: Sequence[int], size: int) -> Iterator[int]:
        state = 0
        for prefix_length, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self._longest[self._link[state]] >= size:
                state = self._link[state]
            if prefix_length >= size:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._solid_target(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._solid_target(last, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``token``."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
