"""Find repeated substrings in a small set of strings by merging per-shard Burrows-Wheeler transforms (BWTs).

Each shard sorts only its own suffixes. The merge then computes the *interleave*: how the sorted rows of the shards
combine into one global order. It groups rows by their first symbol and refines the blocks that are still tied, as in
Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Resolved rows are skipped, and the rounds
in which rows diverge give their longest common prefixes (LCP), as in Egidi and Manzini, "Lightweight BWT and LCP
merging via the Gap algorithm" (2017). Here, however, each round squares the BWT's successor map, doubling the depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from martline.llm.ragged import Ragged, lengths_to_offsets, is_run_start

# Target symbols per shard, chosen so that a shard's arrays fit in one core's cache.
SHARD_SYMBOLS = 1 << 16

# Alphabet order: shard terminator, string terminator, then the byte values.
_SHARD_END, _STRING_END, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


class Shard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start offset of each suffix, in sorted order."""

    transform: np.ndarray
    starts: np.ndarray


def _split_blocks(blocks: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Split whole blocks in place by their rows' sorted ``keys``. Return a mask of the ``rows`` that are still tied.

    A block's id is the position of its first row in the overall sort order.
    """
    index = np.arange(len(rows), dtype=np.int32)
    old_blocks = blocks[rows]
    is_start = is_run_start(keys)
    shifts = np.maximum.accumulate(index * is_start) - np.maximum.accumulate(
        index * is_run_start(old_blocks)
    )
    blocks[rows] = old_blocks + shifts
    return ~(is_start & np.append(is_start[1:], True))


def build_bwt_shard(symbols: np.ndarray) -> Shard:
    """Build one shard's BWT by appending a unique terminator and sorting its suffixes by prefix doubling."""
    padded = np.pad(
        symbols.astype(np.int64), (0, _SYMBOLS_PER_KEY), constant_values=_SHARD_END
    )
    size = len(symbols) + 1
    keys = padded[:size].copy()
    for offset in range(1, _SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    blocks = np.zeros(size, np.int32)
    tied = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        tied = tied[_split_blocks(blocks, tied, keys[order])]
        keys = blocks[tied].astype(np.int64) << 32 | blocks[tied + depth]
        depth = 2 * depth
    suffix_array = np.empty(size, np.int64)
    suffix_array[blocks] = np.arange(size)
    return Shard(padded[suffix_array - 1].astype(np.uint16), suffix_array)


class BwtInterleave:
    """The merged row order of several BWTs, sorted by at least the first ``depth`` symbols.

    Rows are numbered consecutively across shards, and ``order`` lists them in sorted order. Only the BWTs are needed.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int) -> None:
        first_rows = lengths_to_offsets([len(bwt) for bwt in transforms])[:-1]
        # Inverse LF mapping: the k-th row starting with a symbol is followed by the row of its k-th occurrence in the BWT.
        successors = np.concatenate(
            [
                np.argsort(bwt, kind="stable") + row
                for bwt, row in zip(transforms, first_rows)
            ]
        )
        keys = np.concatenate(transforms)[successors].astype(np.int64) + len(transforms)
        keys[first_rows] = np.arange(len(transforms))

        blocks = np.zeros(len(keys), np.int32)
        is_tied = np.ones(len(keys), bool)
        tied = np.arange(len(keys))
        # Round r stores the blocks of rows that share their first 2**r symbols, and the row 2**r symbols ahead of each.
        self._rounds = []
        while True:
            # Keys are already sorted within each shard, so this only merges one run per shard.
            merge_order = np.argsort(keys, kind="stable")
            rows = tied[merge_order]
            is_tied[rows] = _split_blocks(blocks, rows, keys[merge_order])
            self._rounds.append((blocks.copy(), successors))
            tied = np.flatnonzero(is_tied)
            if 2 ** (len(self._rounds) - 1) >= depth or not len(tied):
                break
            keys = blocks[tied].astype(np.int64) << 32 | blocks[successors[tied]]
            successors = successors[successors]
        _split_blocks(blocks, rows, np.arange(len(rows)))
        self.order = np.empty(len(blocks), np.int64)
        self.order[blocks] = np.arange(len(blocks))

    def common_prefixes(self, at_least: int = 1) -> np.ndarray:
        """Return the LCP array: the length of the prefix that each row in ``order`` shares with the previous row.

        Lengths are exact from ``at_least`` up to the sort depth. Shorter ones may be reported as 0.
        """
        blocks, _ = self._rounds[min(at_least.bit_length(), len(self._rounds)) - 1]
        positions = np.flatnonzero(~is_run_start(blocks[self.order]))
        left = self.order[positions - 1]
        right = self.order[positions]
        lcp = np.zeros(len(self.order), np.int64)
        for power, (blocks, successors) in reversed(list(enumerate(self._rounds))):
            matches = np.flatnonzero(blocks[left] == blocks[right])
            lcp[positions[matches]] += 2**power
            left[matches], right[matches] = (
                successors[left[matches]],
                successors[right[matches]],
            )
        return lcp


def find_repeated_spans(
    strings: Ragged, counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spans ``(string, start, end)`` in which every window of ``length`` bytes occurs more than once.

    ``counts`` gives the number of occurrences of each string. Adjacent strings go to different shards, so similar
    strings are compared during the merge and the per-shard sorts stay cheap.
    """
    symbols = Ragged(
        strings.values.astype(np.uint16) + _FIRST_BYTE, strings.offsets
    ).ended_with(_STRING_END)
    string_ids = symbols.owners
    size = len(symbols.values)
    shard_count = max(2, -(-size // SHARD_SYMBOLS))
    shard_ids = (np.arange(len(counts)) % shard_count)[string_ids]
    shard_positions = [
        np.flatnonzero(shard_ids == shard) for shard in range(shard_count)
    ]
    shards = [build_bwt_shard(symbols.values[pos]) for pos in shard_positions]
    interleave = BwtInterleave([shard.transform for shard in shards], length)

    # An interval is a run of rows that start with the same window. Shard terminators map to a zero-weight sentinel.
    row_starts = np.concatenate(
        [
            np.append(pos, size)[shard.starts]
            for pos, shard in zip(shard_positions, shards)
        ]
    )
    starts = row_starts[interleave.order]
    intervals = np.cumsum(interleave.common_prefixes(at_least=length) < length)
    has_window = np.arange(length, size + length) < symbols.offsets[1:][string_ids]
    weights = np.append(counts[string_ids] * has_window, 0)[starts]
    repeat_starts = np.sort(starts[(np.bincount(intervals, weights) > 1)[intervals]])

    is_first = is_run_start(repeat_starts - np.arange(len(repeat_starts)))
    first = repeat_starts[is_first]
    last = repeat_starts[np.roll(is_first, -1)]
    string_starts = symbols.offsets[string_ids[first]]
    return string_ids[first], first - string_starts, last + length - string_starts
