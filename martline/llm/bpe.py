"""Token counts and token ids for byte-level BPE tokenizers, using vectorized merges over ragged arrays.

Each task deduplicates the pre-tokens in a batch of texts and flattens their bytes into one array. Each pass merges the
lowest-ranked pair of every pre-token at once. The remaining symbols are the tokens. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martline.llm.batches import sanitize_text, with_computed_columns
from martline.llm.ragged import Ragged, lengths_to_offsets, index_in_run, is_run_start
from martline.llm.words import (
    PUNCTUATION,
    dictionary_encode_parts,
    dictionary_encode_words,
    settled_characters,
)

# The two supported split patterns: the one built into byte-level pre-tokenizers, and one that drops whitespace.
# Both start a new pre-token wherever ``dictionary_encode_words`` splits, regardless of context.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LOWERCASE = {"type": "Lowercase"}
_REMOVED_TOKEN = -1
_NO_RANK = np.iinfo(np.int32).max


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text for a ``tokenizer.json``, matching the tokenizers library.

    No BOS or EOS tokens are added, and a special token inside a text counts as one. Null and empty texts count as 0.
    Rows are counted independently, including duplicates, and empty input gives empty output. Other columns pass through
    unchanged, including nulls; an existing ``n_tokens`` column is replaced. Texts are never truncated.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(BpeEncoder(tokenizer_path))
    return with_computed_columns(
        documents,
        sanitize_text(text),
        lambda texts: [encoder.value.count(texts)],
        "n_tokens bigint",
    )


class MergeTable:
    """BPE merge rules in rank order, each mapping a ``(left, right)`` pair of token ids to a ``merged`` id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._merged = merged.astype(np.int32)

    def apply(self, sequences: Ragged) -> Ragged:
        """Apply merges until no mergeable pair remains. Finished sequences are dropped from the working arrays."""
        token_ids = sequences.values.astype(np.int32)
        symbols = token_ids.copy()
        positions = np.arange(len(token_ids))
        is_last = np.zeros(len(symbols), bool)
        is_last[sequences.offsets[1:] - 1] = True
        ranks = self._ranks(symbols, is_last, positions)
        while len(symbols):
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
            )
            is_active = min_ranks != _NO_RANK
            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )

            token_ids[positions[left]] = symbols[left] = self._merged[ranks[left]]
            token_ids[positions[left + 1]] = ranks[left] = _REMOVED_TOKEN
            is_last[left], is_active[left + 1] = is_last[left + 1], False

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]
            is_last = is_last[active]
            merged_indices = np.flatnonzero(ranks == _REMOVED_TOKEN)
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale_indices] = self._ranks(symbols, is_last, stale_indices)
        is_retained = token_ids != _REMOVED_TOKEN
        return Ragged(
            token_ids[is_retained], lengths_to_offsets(is_retained)[sequences.offsets]
        )

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            symbols[indices].astype(np.int64) << 32
            | symbols.take(indices + 1, mode="clip")
        )
        return np.where(is_last[indices] | (ranks < 0), _NO_RANK, ranks).astype(
            np.int32
        )


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, where pairs overlap in a run of identical symbols."""
    is_start = is_run_start(pair_starts - np.arange(len(pair_starts)))
    return (
        pair_starts if is_start.all() else pair_starts[index_in_run(is_start) % 2 == 0]
    )


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next unused code point above 255."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


def _components(config: dict | None, list_key: str) -> list[dict]:
    return config.get(list_key, [config]) if config else []


class PreTokenizer:
    """Normalizes and splits words according to a tokenizer config.

    The tokenizers library is ten times slower at this, but uses its own Unicode tables. It is therefore the fallback
    for words where those tables could affect the result, and for words containing special tokens.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer) -> None:
        normalizers = _components(config["normalizer"], "normalizers")
        supported = [{"type": "NFC"}, _LOWERCASE]
        match _components(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
                self._pattern = regex.compile(_BYTE_LEVEL_PATTERN)
                self._drops_spaces = False
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ] if (
                pattern == _WORD_LEVEL_PATTERN
            ):
                self._pattern = regex.compile(pattern)
                self._drops_spaces = True
                supported.append(
                    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
                )
            case other:
                raise ValueError(f"Unsupported pre-tokenizer: {other}")
        if any(normalizer not in supported for normalizer in normalizers):
            raise ValueError(f"Unsupported normalizer: {normalizers}")
        for token in config["added_tokens"]:
            has_options = any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            delimiters = set(token["content"].encode()) & set(b" " + PUNCTUATION)
            if has_options or delimiters or self._pattern.fullmatch(token["content"]):
                raise ValueError(f"Unsupported added token: {token}")

        self._lowers = _LOWERCASE in normalizers
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._byte_of = {char: byte for byte, char in enumerate(_byte_alphabet())}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        special_pattern = "|".join(map(re.escape, special_tokens)) or "(?!)"
        stable_chars = re.escape(settled_characters())
        self._special = re.compile(f"({special_pattern})")
        self._delicate = re.compile(f"[^{stable_chars}]|{special_pattern}")

    def split(self, words: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pre-tokens and each word's indices into them.

        A special token is a single pre-token, and no ordinary pre-token can equal it.
        """
        return dictionary_encode_parts(words, self._split_word, self._normalize_plain)

    def _normalize_plain(self, words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(words) if self._lowers else words
        return pc.ascii_ltrim_whitespace(words) if self._drops_spaces else words

    def _split_word(self, word: str) -> list[str]:
        if self._delicate.search(word):
            return self._split_by_library(word)
        return self._pattern.findall(word.lower() if self._lowers else word)

    def _split_by_library(self, word: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                pre_tokens.append(part)
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for byte_chars, _ in self._splitter.pre_tokenize_str(normalized):
                pre_tokens.append(bytes(map(self._byte_of.get, byte_chars)).decode())
        return pre_tokens


class BpeEncoder:
    """Byte-level BPE tokenizer loaded from a ``tokenizer.json``. Rejects configs that it cannot reproduce exactly."""

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} is no plain BPE model")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.id_count = 1 + max(
            [*vocab.values(), *(token["id"] for token in added_tokens)]
        )
        self._pre_tokenizer = PreTokenizer(config, Tokenizer.from_str(config_json))
        self._byte_ids = np.array([vocab[char] for char in _byte_alphabet()], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in _byte_alphabet()], np.int32
        )
        self._specials = pa.array(
            [token["content"] for token in added_tokens], pa.large_string()
        )
        self._special_ids = np.array([token["id"] for token in added_tokens], np.int32)

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], int)
            .reshape(-1, 3)
            .T
        )
        ranks = np.arange(len(pairs))
        creation_ranks = np.full(self.id_count, -1)
        np.maximum.at(creation_ranks, merged, ranks)
        # A merge must rank after the merges that produce its inputs. Otherwise, merging one occurrence of a pair could
        # create a pair that takes priority over the next occurrence.
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(
                f"{path} has a merge that ranks before a merge that makes one of its parts"
            )
        self._merges = MergeTable(left, right, merged)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words, word_ids = dictionary_encode_words(texts)
        return word_ids.mapped(self._encode_words(words).lengths).sums()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        words, word_ids = dictionary_encode_words(texts)
        return word_ids.expanded(self._encode_words(words))

    def _encode_words(self, words: pa.Array) -> Ragged:
        pre_tokens, pre_token_ids = self._pre_tokenizer.split(words)
        return pre_token_ids.expanded(self._merges.apply(self._symbols(pre_tokens)))

    def _symbols(self, pre_tokens: pa.Array) -> Ragged:
        """Return the initial symbols of each pre-token: one per byte, or a single one for a special token."""
        special_indices = pc.index_in(pre_tokens, self._specials)
        data, offsets = Ragged.of_bytes(
            pc.if_else(special_indices.is_valid(), " ", pre_tokens)
        )
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        symbols[last_indices[is_special]] = self._special_ids[
            special_indices.drop_null().to_numpy()
        ]
        return Ragged(symbols, offsets)
