"""Suffix automata over words: every passage of some texts in one small graph."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Holds all passages of the texts added so far; each state stands for passages that end at the same places."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.shorter = [-1]  # the state of the longest ending of a state's passages that also occurs elsewhere
        self.length = [0]

    def _state(self, length: int, steps: dict[bytes, int], shorter: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.shorter.append(shorter)
        return len(self.length) - 1

    def _exactly(self, at: int, word: bytes) -> int:
        """The state reached from ``at`` by the word, split off if it also holds longer passages."""
        found = self.steps[at][word]
        if self.length[found] == self.length[at] + 1:
            return found
        split = self._state(self.length[at] + 1, dict(self.steps[found]), self.shorter[found])
        self.shorter[found] = split
        while at >= 0 and self.steps[at].get(word) == found:
            self.steps[at][word] = split
            at = self.shorter[at]
        return split

    def add(self, words: Iterable[bytes]) -> list[int]:
        """Add a text; for each word return how many words up to it also occur earlier, in this text or in others."""
        last, matched = 0, []
        for word in words:
            if word in self.steps[last]:
                last = self._exactly(last, word)
                matched.append(self.length[last])
                continue
            at, last = last, self._state(self.length[last] + 1, {}, 0)
            while at >= 0 and word not in self.steps[at]:
                self.steps[at][word] = last
                at = self.shorter[at]
            if at >= 0:
                self.shorter[last] = self._exactly(at, word)
            matched.append(self.length[self.shorter[last]])
        return matched
