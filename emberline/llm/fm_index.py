"""An FM-index over the words of one shard, with batched phrase search.

The index stores the Burrows-Wheeler transform in a wavelet tree, plus every `SAMPLE_RATE`-th suffix
position (Ferragina and Manzini, "Opportunistic data structures with applications", 2000).
"""

import numpy as np

from emberline.llm.arrays import lengths_to_offsets, run_start_mask

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in the pointerless matrix layout, with one `RankBitVector` per symbol bit.

    Each level stably partitions the symbols by one bit, zeros first, starting from the least
    significant bit, so they are sorted after the last level. Tracing a position through the levels
    gives the number of smaller symbols plus the rank of its own symbol, as backward search needs.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self.levels):
            is_one = bits[positions] if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                is_one, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An FM-index over a sequence of positive integers."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self.greatest_symbol = symbols.max()
        self.rows = len(symbols)
        self.transform = WaveletTree(symbols[suffixes - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of rows matching each phrase `symbols[start:][:length]`.

        The bounds are equal if the phrase does not occur.
        """
        bounds = np.tile([[0], [self.rows]], len(starts))
        for n_matched in range(lengths.max(initial=0)):
            (active,) = ((bounds[0] < bounds[1]) & (lengths > n_matched)).nonzero()
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched]
            in_alphabet = (symbol > 0) & (symbol <= self.greatest_symbol)
            bounds[:, active] = (
                self.transform.sorted_rank(bounds[:, active], symbol) * in_alphabet
            )
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by walking back to a sampled suffix."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self.sampled[rows]
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self.transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `symbols` must end with a unique 0 sentinel.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, dtype=np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: size - offset] |= symbols[offset:]
    order = np.empty(size, dtype=np.int64)
    rank = np.empty(size, dtype=np.int64)
    active_rows = suffixes = np.arange(size)
    while len(active_rows):
        sort_indices = np.argsort(keys)
        order[active_rows] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(active_rows * is_run_start)
        (tied,) = (~(is_run_start & np.append(is_run_start[1:], True))).nonzero()
        active_rows = active_rows[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
