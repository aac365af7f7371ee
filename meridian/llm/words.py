"""Helpers for words in texts: a memory of what was worked out for them, and their places."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordMemory(dict):
    """``memory[word]`` is ``compute(word)``, remembered for frequent words.

    Two generations are held: when the newer one is full, it takes the place of
    the older one, and words still in use move on. So the memory is bounded, and
    frequent words are never forgotten all at once. Words of over
    ``longest`` characters hardly recur and are not kept."""

    def __init__(self, compute: Callable, most_words: int = 200_000, longest: int = 48):
        super().__init__()
        self.compute, self.most_words, self.longest = compute, most_words, longest
        self.older: dict = {}

    def __missing__(self, word):
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
            if len(word) > self.longest:
                return found
        if len(self) >= self.most_words:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found


def char_places(text: bytes, at: np.ndarray) -> np.ndarray:
    """Code points of UTF-8 ``text`` before each byte offset, counted in one pass."""
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate(([0], np.cumsum(begins)))[np.asarray(at, np.int64)]
