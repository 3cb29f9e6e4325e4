"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known n-grams, at the largest size with a match. Each text is assigned the language with the highest
mean word score. See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.batches import (
    Columns,
    map_slices,
    sanitize_text,
    with_computed_columns,
)
from martline.llm.ragged import Ragged, ragged_indices
from martline.llm.words import dictionary_encode_parts, dictionary_encode_words

UNDETERMINED = "und"

# Feature kinds in backoff order: whole words, then n-grams of decreasing size.
_WORD = 0
_GRAM_SIZES = (5, 4, 3, 2, 1)

# Score for a feature that is missing from a language's vocabulary.
_UNSEEN_LOG_FREQUENCY = log(1e-7)

# Longer words contribute only their n-grams, which bounds the model's size in bytes.
_MAX_WORD_CHARS = 48

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 5_000,
    max_features: int = 1_000_000,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Fit a model on a hash-based sample of about ``texts_per_language`` distinct texts per language.

    The model keeps the most frequent features per language and kind, up to ``max_features`` in total, so it can be
    broadcast. Rows with a null label or no letters contribute no features, and duplicate texts count once. Input with
    no usable rows gives a model with no languages. Only the ``text`` and ``label`` columns are read.
    """
    rows = labelled.select(
        F.col(label).cast("string").alias("language"), sanitize_text(text).alias("text")
    ).dropna()
    text_counts = (
        rows.groupBy("language")
        .agg(F.approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} values")
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n in text_counts
            for x in (lang, texts_per_language / max(1, n))
        )
    )
    sample_hash = F.pmod(F.xxhash64(F.lit("sample"), "text"), 1 << 52) / (1 << 52)
    sample = rows.filter(
        sample_hash < fractions.cast("map<string, double>")[F.col("language")]
    ).distinct()

    parallelism = labelled.sparkSession.sparkContext.defaultParallelism
    schema = "language string, kind int, feature string, n bigint"
    word_counts = _sum_counts(
        map_slices(
            sample.repartition(min(parallelism, 64)),
            _count_words,
            schema,
            sized_by="text",
        )
    )
    feature_counts = _sum_counts(
        map_slices(word_counts, _add_ngram_counts, schema, sized_by="feature")
    )

    window = Window.partitionBy("language", "kind")
    top_k = max_features // (max(1, len(text_counts)) * (1 + len(_GRAM_SIZES)))
    ranked = feature_counts.withColumns(
        {
            "log_frequency": F.log(F.col("n") / F.sum("n").over(window)),
            "place": F.row_number().over(window.orderBy(F.desc("n"), "feature")),
        }
    )
    return LanguageModel(
        ranked.filter(F.col("place") <= top_k).drop("n", "place").toArrow()
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its normalized likelihood ``score`` (0 to 1), without a shuffle.

    Words in a text are not independent, so the score uses the square root of the word count as the sample size.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the first language by name; a text with no known features gets that language with score 0. Texts are
    never truncated, duplicate rows get identical results, and empty input gives empty output. Only the ``text`` column
    is read. All columns are preserved, except that existing ``lang_pred`` and ``score`` columns are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents,
        sanitize_text(text),
        lambda texts: broadcast_model.value.predict(texts),
        schema,
    )


class LanguageModel:
    """The ``log_frequency`` of each ``feature`` by ``language`` and ``kind``, indexed for lookups."""

    def __init__(self, table: pa.Table) -> None:
        self.languages = sorted(pc.unique(table["language"]).to_pylist())
        # Feature ids are unique across kinds. Each language stores its feature ids and their gains over the unseen score.
        self._features, self._feature_count = {}, 0
        feature_ids = np.zeros(len(table), np.int32)
        kinds = table["kind"].to_numpy()
        features = table["feature"].cast(pa.large_string()).combine_chunks()
        for kind in (_WORD, *_GRAM_SIZES):
            encoded = pc.dictionary_encode(features.filter(kinds == kind))
            feature_ids[kinds == kind] = (
                self._feature_count + encoded.indices.to_numpy()
            )
            self._features[kind] = (self._feature_count, encoded.dictionary)
            self._feature_count += len(encoded.dictionary)
        gains = np.maximum(
            0, table["log_frequency"].to_numpy() - _UNSEEN_LOG_FREQUENCY
        ).astype(np.float32)
        language_masks = (
            pc.equal(table["language"], language).to_numpy()
            for language in self.languages
        )
        self._gains = [(feature_ids[mask], gains[mask]) for mask in language_masks]

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        words, word_ids = _tokenize_words(texts)
        word_indices, feature_ids = self._evidence(words)
        weights = 1 / np.bincount(word_indices)[word_indices]
        means = np.empty((len(self.languages), len(texts)))
        for language_id, (known_ids, gains) in enumerate(self._gains):
            feature_scores = np.zeros(self._feature_count, np.float32)
            feature_scores[known_ids] = gains
            word_scores = np.bincount(
                word_indices, feature_scores[feature_ids] * weights, len(words)
            )
            means[language_id] = word_ids.mapped(word_scores).sums() / np.maximum(
                1, word_ids.lengths
            )
        max_means = means.max(axis=0)
        predictions = np.where(
            word_ids.lengths > 0, means.argmax(axis=0), len(self.languages)
        )
        scores = np.where(
            max_means > 0,
            1 / np.exp((means - max_means) * np.sqrt(word_ids.lengths)).sum(axis=0),
            0.0,
        )
        return [pa.array([*self.languages, UNDETERMINED]).take(predictions), scores]

    def _evidence(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and known feature ids, using each word's first kind with a match."""
        unmatched = np.arange(len(words))
        all_word_indices = []
        all_feature_ids = []
        for kind, (id_offset, vocab) in self._features.items():
            remaining = words.take(unmatched)
            word_indices, features = (
                (np.arange(len(unmatched)), remaining)
                if kind == _WORD
                else _char_ngrams(remaining, kind)
            )
            vocab_indices = pc.index_in(features, vocab).fill_null(-1).to_numpy()
            all_word_indices.append(unmatched[word_indices[vocab_indices >= 0]])
            all_feature_ids.append(id_offset + vocab_indices[vocab_indices >= 0])
            unmatched = np.delete(unmatched, word_indices[vocab_indices >= 0])
        return np.concatenate(all_word_indices), np.concatenate(all_feature_ids)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct lowercased words (runs of letters) and each text as a sequence of indices into them."""
    chunks, chunk_ids = dictionary_encode_words(texts)
    words, chunk_word_ids = dictionary_encode_parts(
        pc.utf8_lower(chunks), _LETTERS.findall, pc.ascii_ltrim_whitespace
    )
    return words, chunk_ids.expanded(chunk_word_ids)


def _char_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, pa.Array]:
    """Return the word index and text of each character n-gram. For ``size > 1``, words are space-padded on both sides."""
    padding, separator = (
        pa.scalar(text, words.type) for text in (" " if size > 1 else "", "")
    )
    data, offsets = Ragged.of_bytes(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first_chars = np.searchsorted(char_starts, offsets)
    word_indices, positions = ragged_indices(
        np.maximum(0, np.diff(first_chars) - size + 1)
    )
    starts, ends = (
        char_starts[first_chars[word_indices] + positions + shift]
        for shift in (0, size)
    )
    return word_indices, Ragged.of_slices(data, starts, ends - starts).to_binary().view(
        pa.large_string()
    )


def _aggregate_feature_counts(
    languages: pa.Array, kind: int, features: pa.Array, counts: pa.Array
) -> Columns:
    table = pa.table({"language": languages, "feature": features, "n": counts})
    sums = table.group_by(["language", "feature"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    language, feature, total = (
        sums[name].combine_chunks() for name in ("language", "feature", "n_sum")
    )
    return [language, np.full(len(sums), kind), feature, total]


def _count_words(texts: pa.RecordBatch) -> Iterator[Columns]:
    words, word_ids = _tokenize_words(texts["text"])
    languages = texts["language"].dictionary_encode()
    pairs = (
        languages.indices.to_numpy().astype(np.int64)[word_ids.owners] << 32
        | word_ids.values
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    yield [
        languages.dictionary.take(pairs >> 32),
        np.full(len(pairs), _WORD),
        words.take(pairs & 0xFFFFFFFF),
        counts,
    ]


def _add_ngram_counts(words: pa.RecordBatch) -> Iterator[Columns]:
    yield words.filter(
        pc.less_equal(pc.utf8_length(words["feature"]), _MAX_WORD_CHARS)
    ).columns
    for size in _GRAM_SIZES:
        word_indices, ngrams = _char_ngrams(words["feature"], size)
        yield _aggregate_feature_counts(
            words["language"].take(word_indices),
            size,
            ngrams,
            words["n"].take(word_indices),
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language", "kind", "feature").agg(F.sum("n").alias("n"))
