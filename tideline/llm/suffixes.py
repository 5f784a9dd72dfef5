"""Suffix arrays over the words of a batch of texts, for use inside tasks."""

from __future__ import annotations

import numpy as np

from tideline.llm.arrays import lengths_to_offsets, runs
from tideline.llm.words import Words

# The symbol after each text's last word. It equals no word.
END_OF_TEXT = 0


class SuffixArray:
    """Each text's suffixes in sorted order, by prefix doubling. Words are compared exactly.

    A suffix drops out of the sorting once it differs from all others of its text, so text without
    long repeats takes few rounds.

    Attributes:
        symbols: a number for each word, text after text, each followed by ``END_OF_TEXT``.
        origins: the position of each text's first symbol, and then the number of symbols.
        order: the positions, sorted by text and then by suffix.
    """

    def __init__(self, words: Words):
        numbers = np.arange(len(words))
        self.origins = lengths_to_offsets(words.counts + 1)
        size = self.origins[-1]
        self.symbols = np.full(size, END_OF_TEXT)
        codes = words.strings(numbers).dictionary_encode().indices.to_numpy()
        self.symbols[numbers + words.rows] = codes + 1

        # At level k, two positions have one rank exactly if their next 2**k symbols are the same.
        self._levels: list[np.ndarray] = []
        ranks = np.repeat(self.origins[:-1], words.counts + 1)
        tied, following = np.arange(size), self.symbols
        while len(tied):
            keys = ranks[tied] * size + following
            by_key = np.argsort(keys)
            tied, (starts, lengths) = tied[by_key], runs(keys[by_key])
            ranks[tied] += np.repeat(starts, lengths) - np.repeat(*runs(ranks[tied]))
            tied = tied[np.repeat(lengths > 1, lengths)]
            following = ranks[tied + 2 ** len(self._levels)]
            self._levels.append(ranks.astype(np.int32))
        self.order = np.empty(size, np.int64)
        self.order[ranks] = np.arange(size)

    def groups(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Cut ``order`` into starts and lengths, never within ``depth`` shared words."""
        level = min(depth.bit_length(), len(self._levels)) - 1
        return runs(self._levels[level][self.order])

    def common_prefixes(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the suffixes at two different positions share; 0 across texts."""
        shared = np.zeros(len(one), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            shared += (ranks[one + shared] == ranks[other + shared]) * 2**level
        return shared
