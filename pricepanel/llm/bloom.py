"""Blocked Bloom filters over words, one per word length, for use inside tasks.

A block is one cache line: eight lanes of 64 bits. A word sets one bit in each lane of one block
(Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filters of all lengths
lie in one row of blocks, of which a task may hold just a stretch.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from pricepanel.llm.text import mix64

NUM_LANES = 8
BLOCK_BYTES = 8 * NUM_LANES
# Longer words are rare, and share the last filter.
MAX_SHARD_ID = 64

# The false positives of a word grow with its length, and each is as long as the word. This many
# times the usual bits make them so rare in the last filter that even a huge word has next to none.
_LONG_WORD_CAPACITY_FACTOR = 32
_LANE_SALTS = mix64(np.arange(1, NUM_LANES + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True, eq=False)
class LengthShards:
    """The filter of the words of length ``n`` has the blocks ``bounds[n] : bounds[n + 1]``."""

    bounds: np.ndarray

    @classmethod
    def sized_for(
        cls, words_per_shard: Mapping[int, int], bits_per_word: float
    ) -> "LengthShards":
        """Give each length room for its words; a length without words gets no block."""
        words = np.array(
            [words_per_shard.get(shard, 0) for shard in range(MAX_SHARD_ID + 1)]
        )
        words[MAX_SHARD_ID] *= _LONG_WORD_CAPACITY_FACTOR
        blocks = [math.ceil(bits) for bits in words * bits_per_word / (8 * BLOCK_BYTES)]
        return cls(np.cumsum([0, *blocks]))

    def stretches(self, max_bytes: int) -> Iterator[range]:
        """All blocks, in runs of at most ``max_bytes``."""
        total = int(self.bounds[-1])
        step = max(1, max_bytes // BLOCK_BYTES)
        return (
            range(start, min(start + step, total)) for start in range(0, total, step)
        )

    def shards_in(self, stretch: range) -> tuple[int, int]:
        """The first and the last length that have blocks in a stretch."""
        first, last = (
            np.searchsorted(self.bounds, [stretch[0], stretch[-1]], side="right") - 1
        )
        return int(first), int(last)

    def blocks_of(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The block of each 64-bit hash of a word of this length, or -1 if it has no filter."""
        start, stop = self.bounds[min(length, MAX_SHARD_ID) :][:2].tolist()
        if start == stop:
            return np.full(len(hashes), -1)
        return ((hashes >> 32) * np.uint64(stop - start) >> 32).view(np.int64) + start


@dataclass(frozen=True, eq=False)
class BloomFilters:
    """The ``blocks`` of one ``stretch``, as a matrix with a column per lane."""

    shards: LengthShards
    stretch: range
    blocks: np.ndarray

    def positives(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The places of the hashes that belong to this stretch and may be those of a word."""
        block = self.shards.blocks_of(hashes, length) - self.stretch.start
        places = np.flatnonzero((block >= 0) & (block < len(self.stretch)))
        for lane in range(NUM_LANES):
            held = self.blocks.take(block[places] * NUM_LANES + lane) & lane_bitmasks(
                hashes[places], lane
            )
            places = places[held != 0]
        return places


def lane_bitmasks(hashes: np.ndarray, lane: int) -> np.ndarray:
    """The one bit that each hash sets in a lane."""
    return np.uint64(1) << (hashes * _LANE_SALTS[lane] >> 58)
