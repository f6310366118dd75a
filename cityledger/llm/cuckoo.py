"""Cuckoo filters: compact sets of 128-bit keys that can also forget keys."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
MOST_MOVES = 200
SPREAD = 0x5BD1E995


class CuckooFilter:
    """A set that answers "absent" or "maybe present" for keys given as two signed 64-bit halves.

    Once a key finds no place the filter counts as full and answers "maybe" for
    every key, so a wrong "absent" never occurs.  Forget only keys that were added.
    """

    def __init__(self, buckets: int, state: bytes = b""):
        """``buckets`` is a power of two; ``state`` comes from ``dump``."""
        self.full = state[:1] == b"\x01"
        self.table = np.frombuffer(state[1:], np.uint16).reshape(-1, SLOTS).copy() if state else np.zeros(
            (buckets, SLOTS), np.uint16)
        self.mask = len(self.table) - 1

    def dump(self) -> bytes:
        return bytes([self.full]) + self.table.tobytes()

    def _places(self, high: int, low: int) -> tuple[int, int, int]:
        mark = low % 65535 + 1
        first = high & self.mask
        return mark, first, first ^ (mark * SPREAD & self.mask)

    def add(self, high: int, low: int) -> None:
        if self.full:
            return
        mark, *places = self._places(high, low)
        for place in places:
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return
        place, pick = places[1], random.Random(low)
        for _ in range(MOST_MOVES):  # move marks to their other bucket until one finds room
            slot = pick.randrange(SLOTS)
            mark, self.table[place, slot] = int(self.table[place, slot]), mark
            place ^= mark * SPREAD & self.mask
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return
        self.full = True

    def forget(self, high: int, low: int) -> None:
        mark, *places = self._places(high, low)
        for place in places:
            at = np.flatnonzero(self.table[place] == mark)
            if len(at):
                self.table[place, at[0]] = 0
                return

    def may_hold(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """For each key whether it may be present."""
        if self.full:
            return np.ones(len(high), bool)
        mark = low % 65535 + 1
        first = high & self.mask
        second = first ^ (mark * SPREAD & self.mask)
        marks = mark.astype(np.uint16)[:, None]
        return (self.table[first] == marks).any(axis=1) | (self.table[second] == marks).any(axis=1)
