"""A generalised suffix automaton over word sequences, used to find their n-gram windows in a word stream."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Accepts every contiguous word subsequence of any item. Its size is linear in the items' total length.

    Each item is a (name, words, window size) tuple; a match requires that many consecutive words from the item.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int], int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for _, words, _ in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        # Maps state -> window size -> names of the items that contain that window.
        self.windows: dict[int, dict[int, set[Hashable]]] = {}
        for name, words, window_size in items:
            self._mark_windows(name, words, window_size)
        self.nearest_window = [ROOT] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            self.nearest_window[state] = (
                state
                if state in self.windows
                else self.nearest_window[self.links[state]]
            )

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, set[Hashable]]]:
        """Yield (start, exclusive end, item names) for every window match, in ascending order of end."""
        transitions = self.moves
        suffix_links = self.links
        nearest_window = self.nearest_window
        state = longest_match = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                longest_match = self.lengths[state]
            state = transitions[state].get(word, ROOT)
            longest_match = longest_match + 1 if state else 0
            suffix = nearest_window[state]
            while suffix:
                for window_size, names in self.windows[suffix].items():
                    if window_size <= longest_match:
                        yield end - window_size, end, names
                suffix = nearest_window[suffix_links[suffix]]

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._direct_target(last_state, word)
        new_state = self._add_state(self.lengths[last_state] + 1, ROOT, {})
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._direct_target(state, word)
        return new_state

    def _direct_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is that of `state` plus `word`, cloning the target if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _mark_windows(
        self, name: Hashable, words: Sequence[int], window_size: int
    ) -> None:
        state = ROOT
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if end >= window_size:
                self.windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    name
                )
