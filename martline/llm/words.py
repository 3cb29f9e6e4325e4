"""Dictionary-encode batches of text so that expensive work runs once per distinct word, not once per occurrence."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martline.llm.ragged import Ragged, lengths_to_offsets

PUNCTUATION = b".,"

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Excludes ASCII whitespace and the UTF-8 lead bytes of all other Unicode whitespace.
_IS_DEFINITE_WORD_START = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


@cache
def settled_characters() -> str:
    """Return characters with a stable category across Unicode versions and context-independent case and form."""

    def is_stable(char: str) -> bool:
        category = unicodedata.category(char)
        is_jamo = "\u1100" <= char <= "\u11ff"
        return (
            category == unicodedata.ucd_3_2_0.category(char)
            and category not in ("Cn", "Cs", "Mn", "Mc", "Me")
            and unicodedata.is_normalized("NFC", char)
            and not (is_jamo or char in "İΣ")
        )

    return "".join(filter(is_stable, map(chr, range(0x10000))))


@cache
def _plain_word_pattern() -> str:
    """Build a regex matching only letters from ``settled_characters``, with an optional leading space."""
    code_points = np.array(
        [ord(char) for char in settled_characters() if char.isalpha()]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "^ ?[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]+$"


def dictionary_encode_segments(
    texts: Ragged, split_offsets: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Split texts before the given byte offsets and return the distinct segments and each text's segment indices."""
    is_start = np.zeros(len(texts.values) + 1, bool)
    is_start[split_offsets] = is_start[texts.offsets] = True
    starts = np.flatnonzero(is_start)
    encoded = (
        Ragged(texts.values, starts)
        .to_binary()
        .view(pa.large_string())
        .dictionary_encode()
    )
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct words and each text's word indices. Concatenating a text's words restores the text.

    Texts are split before a word's leading space, and between an ASCII letter and any ``PUNCTUATION`` character.
    """
    data, offsets = Ragged.of_bytes(texts)
    is_space = data == ord(" ")
    is_space[offsets[offsets > 0] - 1] = False
    spaces = np.flatnonzero(is_space)
    marks = np.concatenate([np.flatnonzero(data == mark) for mark in PUNCTUATION])
    split_offsets = (
        spaces[_IS_DEFINITE_WORD_START[data[spaces + 1]]],
        marks[_IS_LETTER[data[marks - 1]]],
    )
    return dictionary_encode_segments(
        Ragged(data, offsets), np.concatenate(split_offsets)
    )


def dictionary_encode_parts(
    words: pa.Array,
    split: Callable[[str], list[str]],
    transform_plain: Callable[[pa.Array], pa.Array],
) -> tuple[pa.Array, Ragged]:
    """Apply ``split`` to the words and return the distinct parts and each word's part indices.

    Most words are plain runs of letters with a single part. ``transform_plain`` is the vectorized fast path for them.
    """
    is_plain = pc.match_substring_regex(words, _plain_word_pattern()).to_numpy(
        zero_copy_only=False
    )
    flat_parts, counts = [], []
    for parts in map(split, words.filter(~is_plain).to_numpy(zero_copy_only=False)):
        flat_parts += parts
        counts.append(len(parts))
    encoded = pa.concat_arrays(
        [pa.array(flat_parts, words.type), transform_plain(words.filter(is_plain))]
    ).dictionary_encode()
    part_indices = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(counts + [1] * int(is_plain.sum())),
    )
    original_order = (
        np.where(is_plain, len(counts) + np.cumsum(is_plain), np.cumsum(~is_plain)) - 1
    )
    return encoded.dictionary, part_indices.take(original_order)
