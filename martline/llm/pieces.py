"""Backtracking encoder and matching decoder for SentencePiece BPE models.

A sequence of pieces equals the BPE output if and only if every adjacent pair is *compatible*: re-merging its
characters yields the same two pieces. Only one sequence has this property. The encoder therefore tries the longest
piece at the current position, falls back to shorter ones until one is compatible with the previous piece, and
backtracks if none is. Failed positions are never revisited, which keeps the running time linear. Tasks split texts
into words at boundaries that no piece can span, and encode each distinct word once. No shuffle is required.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martline.llm.batches import Columns, sanitize_text, with_computed_columns
from martline.llm.ragged import Ragged, is_run_start
from martline.llm.words import dictionary_encode_segments

# The symbol that SentencePiece uses to represent a space.
_SPACE = "▁"

# The caches use about 150 MB per worker and remove the need for large slices.
_CACHED_WORDS = _CACHED_PAIRS = 1 << 18
_SLICE_BYTES = 3 << 20


def encode_texts(
    documents: DataFrame,
    model_path: str,
    text_column: str = "text",
    add_end: bool = False,
) -> DataFrame:
    """Add ``ids``, matching the sentencepiece library's encoding of each text. ``add_end`` appends the end id.

    A null or empty text yields no ids other than the optional end id. Each row is encoded independently, without
    truncation or deduplication, and empty input returns no rows. Other columns are preserved, including nulls; an
    existing ``ids`` column is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )

    def encode(texts: pa.Array) -> Columns:
        return [model.value.encode(texts, add_end).to_lists()]

    return with_computed_columns(
        documents, sanitize_text(text_column), encode, "ids array<int>", _SLICE_BYTES
    )


def decode_ids(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, matching the sentencepiece library's decoding of each list of ids.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are treated as the unknown piece.
    """
    model = df.sparkSession.sparkContext.broadcast(SentencePieceModel(model_path))

    def decode(id_lists: pa.Array) -> Columns:
        return [model.value.decode(Ragged.of_lists(id_lists))]

    return with_computed_columns(
        df, F.col(ids_column).cast("array<bigint>"), decode, "decoded string"
    )


def encode_and_decode(
    documents: DataFrame,
    model_path: str,
    text_column: str = "text",
    add_end: bool = False,
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in a single pass through the Python workers."""
    model = documents.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )

    def round_trip(texts: pa.Array) -> Columns:
        ids = model.value.encode(texts, add_end)
        return [ids.to_lists(), model.value.decode(ids)]

    return with_computed_columns(
        documents,
        sanitize_text(text_column),
        round_trip,
        "ids array<int>, decoded string",
        _SLICE_BYTES,
    )


class Segmenter:
    """Splits words into BPE pieces. Merge priority follows ``scores``: highest first, with ties going to the left."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = {
            piece: score for piece, score in scores.items() if len(piece) > 1
        }
        self._shorter = {piece: self._longest_prefix(piece) for piece in self._scores}
        self._fits = lru_cache(_CACHED_PAIRS)(self._survives_merging)
        # Pieces are stored reversed, so scanning a reversed word reports matches by their start position.
        self._automaton = ahocorasick.Automaton()
        for piece in self._scores:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()

    def __reduce__(self) -> tuple:
        """Pickle only the scores, so that each worker builds its own automaton and cache."""
        return Segmenter, (self._scores,)

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next(filter(self._scores.__contains__, prefixes), piece[0])

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether re-merging two adjacent pieces reproduces them. ``left`` is empty at the start of a word."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return symbols == ([left, right] if left else [right])

    def segment(self, word: str) -> list[str]:
        """Split a non-empty word into pieces. Any single character is a valid piece."""
        is_compatible = self._fits
        last_idx = len(word) - 1
        longest_matches = {}
        # Matches at the same position are returned longest first.
        for reverse_idx, piece in self._automaton.iter(word[::-1]):
            if reverse_idx not in longest_matches:
                longest_matches[reverse_idx] = piece
        failed_bitset = bytearray(len(word) // 8 + 1)
        stack = [""]
        position = 0
        piece = longest_matches.get(last_idx, word[0])
        while True:
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end > last_idx:
                    return stack[1:]
                position = end
                piece = longest_matches.get(last_idx - end, word[end])
                continue
            while len(piece) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = stack.pop()
                position -= len(piece)
            piece = self._shorter[piece]


class SentencePieceModel:
    """A BPE model with byte fallback, a dummy prefix space and no normalization. Other models are rejected."""

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=str(path))
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        self._end_id = processor.eos_id()
        self._unknown_id = processor.unk_id()
        self._bad_byte_id = len(pieces)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        reserved_ids = {
            *self._byte_ids,
            self._unknown_id,
            *filter(processor.is_control, range(len(pieces))),
        }
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in reserved_ids
        }
        self._segmenter = Segmenter(
            {
                piece: processor.get_score(piece_id)
                for piece, piece_id in self._ids.items()
            }
        )
        # Two bytes that are not adjacent in any piece are never merged, so it is safe to split a text between them.
        self._may_cut = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        for piece in self._ids:
            self._may_cut[
                [
                    left << 8 | right
                    for left, right in pairwise(piece.replace(_SPACE, " ").encode())
                ]
            ] = False

        surfaces = {
            piece_id: piece.replace(_SPACE, " ").encode()
            for piece, piece_id in self._ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        surfaces[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        surfaces[self._bad_byte_id] = "�".encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(pieces) + 1)],
            pa.large_binary(),
        )
        self._byte_of = np.zeros(len(self._surfaces), np.uint8)
        self._byte_of[self._byte_ids] = range(256)

        sample_text = "  Ａ\t\U0010fffd  " + "".join(pieces[::16])
        if (
            self._encode_word(" " + sample_text)
            != array("i", processor.encode(sample_text)).tobytes()
        ):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and without normalization"
            )

    @cached_property
    def _encode_recent_word(self) -> Callable[[str], bytes]:
        return lru_cache(_CACHED_WORDS)(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        ids, vocab = array("i"), self._ids
        for piece in self._segmenter.segment(word.replace(" ", _SPACE)):
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def encode(self, texts: pa.Array, add_end: bool = False) -> Ragged:
        """Encode each text as a sequence of token ids."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        text_bytes = Ragged.of_bytes(pc.replace_substring(prefixed, _SPACE, " "))
        byte_pairs = (
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        words, word_indices = dictionary_encode_segments(
            text_bytes, np.flatnonzero(self._may_cut[byte_pairs]) + 1
        )
        encoded = list(
            map(self._encode_recent_word, words.to_numpy(zero_copy_only=False))
        )
        data, offsets = Ragged.of_bytes(pa.array(encoded, pa.large_binary()))
        ids = word_indices.expanded(Ragged(data.view(np.int32), offsets // 4))
        return ids.ended_with(self._end_id) if add_end else ids

    def decode(self, sequences: Ragged) -> pa.Array:
        """Decode each sequence of ids to text, stripping the prefix space added during encoding."""
        in_vocab = (sequences.values >= 0) & (sequences.values < self._bad_byte_id)
        ids = np.where(in_vocab, sequences.values, self._unknown_id).astype(np.int32)
        ids[self._bad_bytes(Ragged(ids, sequences.offsets))] = self._bad_byte_id
        data, piece_offsets = Ragged.of_bytes(self._surfaces.take(ids))
        texts = Ragged(data, piece_offsets[sequences.offsets])

        has_prefix_space = texts.lengths > 0
        starts = texts.offsets[:-1][has_prefix_space]
        first_nonempty_ids = ids[np.searchsorted(piece_offsets, starts, "right") - 1]
        has_prefix_space[texts.lengths > 0] = (data[starts] == ord(" ")) & np.isin(
            first_nonempty_ids,
            [self._unknown_id, self._byte_ids[ord(" ")]],
            invert=True,
        )
        decoded = texts.to_binary()
        return pc.if_else(
            has_prefix_space, pc.binary_replace_slice(decoded, 0, 1, ""), decoded
        ).cast(pa.large_string())

    def _bad_bytes(self, sequences: Ragged) -> np.ndarray:
        """Return the positions of byte pieces that do not form valid UTF-8 with the adjacent byte pieces."""
        byte_values = self._byte_of[sequences.values]
        non_ascii_idx = np.flatnonzero(byte_values >= 0x80)
        is_start = is_run_start(
            non_ascii_idx - np.arange(len(non_ascii_idx))
        ) | np.isin(non_ascii_idx, sequences.offsets)
        runs = np.insert(
            byte_values[non_ascii_idx], np.flatnonzero(is_start), 0
        ).tobytes()
        sanitized = (
            runs.decode(errors="surrogateescape")
            .encode(errors="replace")
            .replace(b"\0", b"")
        )
        return non_ascii_idx[np.frombuffer(sanitized, np.uint8) == ord("?")]
