"""Fixed-width set bitmaps that give a lower bound on the size of a symmetric difference.

Each element flips one bit. Shared elements flip the same bits in both bitmaps, so every differing
bit comes from an element found in only one set (Sandes, Teodoro and Melo, 2020). The bound always
holds, and is tight when the sets differ in far fewer elements than there are bits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.llm.arrays import to_list_array, owners, hash_to_slots

N_WORDS = 8


def build_bitmaps(hash_sets: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a bitmap of ``N_WORDS`` words per set of 64-bit hashes. Requires at least one set."""
    bit_indices = hash_to_slots(np.concatenate(hash_sets), 64 * N_WORDS)
    word_indices = owners(np.array(list(map(len, hash_sets)))) * N_WORDS + (
        bit_indices >> 6
    )
    words = np.zeros(N_WORDS * len(hash_sets), np.int64)
    np.bitwise_xor.at(words, word_indices, 1 << (bit_indices & 63))
    return to_list_array(words, np.full(len(hash_sets), N_WORDS))


def difference_lower_bound(left_col: str, right_col: str) -> Column:
    """Return the lower bound for two bitmap columns, unrolled to stay within a join's codegen."""
    xor_words = (
        F.get(left_col, i).bitwiseXOR(F.get(right_col, i)) for i in range(N_WORDS)
    )
    return sum(map(F.bit_count, xor_words))
