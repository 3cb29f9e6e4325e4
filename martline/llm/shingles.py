"""Word shingle sets for a batch of texts: set sizes, circulant MinHash signatures and exact intersections."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from martline.llm.ragged import Ragged, ragged_indices, lengths_to_offsets, is_run_start

# Shingles are hashed into a universe of 2**20 items, the domain of both permutations.
UNIVERSE_BITS = 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEMS_PER_GATHER = 512
_CELLS_PER_PRODUCT = 1 << 22


def mixed(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix ``value`` into the 64-bit hash ``state``, element-wise."""
    state = (state ^ value) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


@lru_cache(2)
def permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation applied to every item and the circulant one that is shifted for each hash."""
    rng = np.random.RandomState(seed)
    initial, circulant = (
        rng.permutation(1 << UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
    )
    return initial, circulant


def circulant_minhash(items: Ragged, num_hashes: int, seed: int) -> np.ndarray:
    """Compute one signature per set. Hash ``k`` is the minimum of ``circulant[initial[item] + k]``, with wraparound.

    See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An item's hash values are
    contiguous in memory, so they take a single copy instead of one hash computation each.
    """
    initial, circulant = permutations(seed)
    windows = sliding_window_view(
        np.concatenate([circulant, circulant[: num_hashes - 1]]), num_hashes
    )
    positions = initial[items.values].astype(np.intp)
    offsets = items.offsets.tolist()
    signatures = np.full((len(offsets) - 1, num_hashes), len(circulant), np.uint32)
    for signature, start, end in zip(signatures, offsets, offsets[1:]):
        for i in range(start, end, _ITEMS_PER_GATHER):
            np.minimum(
                signature,
                windows[positions[i : min(end, i + _ITEMS_PER_GATHER)]].min(axis=0),
                out=signature,
            )
    return signatures


class Shingles:
    """The ``width``-word shingles of each text. Shorter texts have one shingle, and texts without words have none.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        word_counts = words.value_lengths().fill_null(0).to_numpy()
        encoded = words.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary.cast(pa.large_binary())

        # Word ids start at 1; 0 pads texts that are shorter than one shingle.
        padding = np.where(word_counts > 0, np.maximum(0, width - word_counts), 0)
        word_ids = np.insert(
            encoded.indices.to_numpy() + 1,
            np.repeat(lengths_to_offsets(word_counts)[1:], padding),
            0,
        )
        self._counts = np.maximum(0, word_counts + padding - width + 1)
        self._owners, positions = ragged_indices(self._counts)
        starts = lengths_to_offsets(word_counts + padding)[self._owners] + positions
        self._words = [word_ids[starts + offset] for offset in range(width)]

    def hashes(self) -> Ragged:
        """Return each text's shingles as 64-bit hashes that are stable across batches."""
        words = self._vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.array([0, *map(xxh3_64_intdigest, words)], np.uint64)
        hashes = np.zeros(len(self._owners), np.uint64)
        for word_ids in self._words:
            hashes = mixed(hashes, word_hashes[word_ids])
        return Ragged(hashes.view(np.int64), lengths_to_offsets(self._counts))

    def items(self) -> Ragged:
        """Map each text's shingles into the MinHash universe using the high bits of their hashes."""
        hashes, offsets = self.hashes()
        return Ragged(
            (hashes.view(np.uint64) >> np.uint64(64 - UNIVERSE_BITS)).view(np.int64),
            offsets,
        )

    def sets(self) -> Ragged:
        """Return each text's distinct shingles as collision-free ids that are valid only within this batch."""
        text_count = len(self._counts)
        base = len(self._vocabulary) + 1
        shingle_ids = np.zeros(len(self._owners), np.int64)
        id_bound = 1
        for word_ids in self._words:
            if id_bound * base * text_count >= 2**63:
                shingle_ids, unique_ids = pd.factorize(shingle_ids)
                id_bound = len(unique_ids)
            shingle_ids = shingle_ids * base + word_ids
            id_bound = id_bound * base
        pairs = np.sort(self._owners * id_bound + shingle_ids)
        pairs = pairs[is_run_start(pairs)]
        return Ragged(
            pairs % id_bound,
            np.searchsorted(pairs, np.arange(text_count + 1) * id_bound),
        )


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    member_ids, _ = pd.factorize(sets.values)
    is_shared = np.bincount(member_ids) > 1
    set_count = len(sets.lengths)
    shared_mask = is_shared[member_ids]
    rows = sets.owners[shared_mask]
    columns = lengths_to_offsets(is_shared)[member_ids[shared_mask]]
    sizes = np.zeros((set_count, set_count), np.int32)
    chunk_width = max(1, min(is_shared.sum(), _CELLS_PER_PRODUCT // set_count))
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((set_count, chunk_width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes


def cluster_by_jaccard(sets: Ragged, threshold_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold_percent``.
    """
    intersections = intersection_sizes(sets)
    sizes = sets.lengths
    labels = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        if labels[root] >= 0:
            continue
        labels[root], queue = root, [root]
        for node in queue:
            overlap = intersections[node].astype(np.int64)
            neighbours = np.flatnonzero(
                (labels < 0)
                & (100 * overlap >= threshold_percent * (sizes[node] + sizes - overlap))
            )
            labels[neighbours] = root
            queue += neighbours.tolist()
    return labels
