"""Exact substring deduplication: find and remove every long substring that occurs more than once in a corpus.

A global merge over all suffixes would shuffle the corpus once per round. Instead, the suffixes are first partitioned
so that identical windows are co-located:

1. A window's *anchor* is the minimum hash of its shorter substrings, so identical windows have the same anchor
   (Schleimer et al., "Winnowing", 2003). Consecutive windows with the same anchor form a *passage*.
2. A passage whose anchor occurs only once contains no repeats. Only the remaining passages are extracted, and
   identical ones are deduplicated into a single row with a count.
3. Passages are grouped by anchor. Within a task, ``martline.llm.bwt`` merges the Burrows-Wheeler transforms of their
   shards and derives the repeated spans from common prefixes. Hashes are only used to partition; matching uses bytes.
4. An anchor with too many distinct passages, such as one from a boilerplate line, is *skewed*. Its passages are
   processed recursively with longer anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.batches import (
    Columns,
    fingerprint,
    map_groups,
    map_slices,
    temp_column_name,
    row_ranges,
)
from martline.llm.bwt import SHARD_SYMBOLS, find_repeated_spans
from martline.llm.ragged import Ragged, ragged_indices, is_run_start
from martline.llm.steps import Step, write_persistent_step, temporary_steps
from martline.operators.keyed import broadcast_if_small, lookup_join

# Caps the passage length for periodic text, whose anchor never changes.
_MAX_PASSAGE_WINDOWS = 256

# Windows are hashed in chunks that fit in the CPU cache. The position in a chunk is packed into the hash's low bits.
_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)

_BYTE_HASHES = np.random.RandomState(0).randint(0, 2**64, 256, np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    text_column: str = "text",
    max_anchor_passages: int = 2_048,
) -> DataFrame:
    """Mark every byte covered by a substring of ``min_bytes`` that also occurs elsewhere, in the same or another text.

    Adds ``repeats``, the maximal marked spans as byte offsets ``start`` and ``end`` (exclusive); ``kept_bytes``, the
    unmarked bytes; and ``kept_text``, the same bytes without partial UTF-8 characters. Occurrences may overlap, never
    cross text boundaries, and are all marked, including the first. ``max_anchor_passages`` limits the memory used by
    each merge and does not affect the result.

    Only the text column is read, so ids may be null or duplicated. Duplicate rows count as repeats of each other. Null,
    empty and short texts have no repeats; a null text yields empty ``kept_bytes`` and null ``kept_text``. Texts are
    never truncated, and empty input returns no rows. Other columns are preserved, except that existing columns with
    the three output names are replaced.
    """
    if not 0 < min_bytes <= _CHUNK_WINDOWS:
        raise ValueError(f"min_bytes must be from 1 to {_CHUNK_WINDOWS}")
    binary_docs = documents.withColumn(
        text_column, F.col(text_column).cast("string").cast("binary")
    )
    texts = binary_docs.filter(F.length(text_column) >= min_bytes).select(
        fingerprint(text_column).alias("key"),
        F.col(text_column).alias("bytes"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    anchor_sizes = sorted(
        {max(1, min_bytes // 3), min_bytes - min_bytes // 12, min_bytes}
    )
    with temporary_steps(documents.sparkSession) as materialize:
        spans = _find_spans(
            texts, min_bytes, anchor_sizes, max_anchor_passages, materialize
        )
        merged_spans = write_persistent_step(_merge_spans(spans)).rows

    join_key = temp_column_name("key")
    spans_column = temp_column_name("runs")
    joined = lookup_join(
        binary_docs.withColumn(join_key, fingerprint(text_column)),
        merged_spans.toDF(join_key, spans_column).hint("shuffle_hash"),
        [join_key],
    )
    content = F.col(text_column)
    repeats = F.col(spans_column)
    output_columns = {
        "repeats": F.coalesce(repeats, F.array()),
        "kept_bytes": F.coalesce(
            _remove_spans(content, repeats).cast("binary"), content, F.lit(b"")
        ),
        "kept_text": F.coalesce(
            _remove_spans(content, _align_to_char_boundaries(content, repeats)),
            content.cast("string"),
        ),
    }
    return (
        joined.withColumns(output_columns)
        .withColumn(text_column, content.cast("string"))
        .drop(join_key, spans_column)
    )


def _find_spans(
    strings: DataFrame,
    length: int,
    anchor_sizes: Sequence[int],
    max_passages: int,
    materialize: Step,
) -> DataFrame:
    """Return spans ``(key, start, end)`` that cover the repeated windows in strings ``(key, bytes, copies)``."""
    anchor_size, *longer_sizes = anchor_sizes
    occurrences = materialize(
        _find_shared_passages(strings, length, anchor_size, materialize)
    ).rows
    passages = occurrences.groupBy("anchor", "key", "bytes").agg(
        F.sum("copies").alias("copies")
    )

    passage_counts = occurrences.groupBy("anchor").agg(
        F.count_distinct("key").alias("size")
    )
    if (
        longer_sizes
        and (
            skewed := materialize(
                passage_counts.filter(F.col("size") > max_passages).select("anchor")
            )
        ).count
    ):
        skewed_anchors = broadcast_if_small(skewed.rows, skewed.count)
        skewed_passages = materialize(
            lookup_join(passages, skewed_anchors, ["anchor"], "left_semi").drop(
                "anchor"
            )
        ).rows
        spans = _find_spans(
            skewed_passages, length, longer_sizes, max_passages, materialize
        )
        spans = spans.union(
            _merge_by_anchor(
                lookup_join(passages, skewed_anchors, ["anchor"], "left_anti"), length
            )
        )
    else:
        spans = _merge_by_anchor(passages, length)
    occurrence_spans = lookup_join(
        occurrences.select("owner", "offset", "key"),
        materialize(spans).rows,
        ["key"],
        "inner",
    )
    return occurrence_spans.selectExpr(
        "owner AS key", "offset + start AS start", "offset + end AS end"
    )


def _find_shared_passages(
    strings: DataFrame, length: int, anchor_size: int, materialize: Step
) -> DataFrame:
    """Return passages whose anchor occurs more than once, each with its ``offset`` in the source string ``owner``."""
    anchor_schema = "key binary, offset int, size int, anchor bigint, recurs boolean"
    anchors = materialize(
        map_slices(
            strings,
            partial(_locate_passages, length, anchor_size),
            anchor_schema,
            sized_by="bytes",
        )
    ).rows
    is_shared = (F.count("*") > 1) | F.bool_or("recurs")
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("anchor")
    )
    ranges = lookup_join(
        anchors, shared_anchors.hint("shuffle_hash"), ["anchor"], "left_semi"
    )
    ranges = materialize(
        ranges.groupBy("key").agg(
            F.collect_set(F.struct("offset", "size", "anchor")).alias("cuts")
        )
    ).rows
    passage_schema = (
        "owner binary, offset int, anchor bigint, copies bigint, bytes binary"
    )
    passages = map_slices(
        lookup_join(strings, ranges.hint("shuffle_hash"), ["key"], "inner"),
        _extract_passages,
        passage_schema,
        sized_by="bytes",
    )
    return passages.withColumn("key", fingerprint("bytes"))


def _merge_by_anchor(passages: DataFrame, length: int) -> DataFrame:
    def find_batch_spans(batch: pa.RecordBatch, _: np.ndarray) -> Iterator[Columns]:
        row_idx, starts, ends = find_repeated_spans(
            Ragged.of_bytes(batch["bytes"]), batch["copies"].to_numpy(), length
        )
        yield [batch["key"].take(row_idx), starts, ends]

    schema = "key binary, start int, end int"
    return map_groups(
        passages,
        ["anchor"],
        find_batch_spans,
        schema,
        sized_by="bytes",
        slice_bytes=SHARD_SYMBOLS * 3 // 2,
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each window of ``width`` values by repeatedly combining two smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], current_width)
        current_width = current_width + shift
    return values


def _window_anchors(
    data: np.ndarray, length: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the position in ``data`` of its first occurrence within that window."""
    hashes = _sliding_window_reduce(
        _BYTE_HASHES[data],
        anchor_size,
        lambda a, b, n: a * pow(_HASH_MULTIPLIER, n, 2**64) + b,
    )
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_hashes = _sliding_window_reduce(
        packed_hashes, length - anchor_size + 1, lambda a, b, _: np.minimum(a, b)
    )
    positions = (min_hashes & _POSITION_MASK).view(np.int64)
    return hashes[positions].view(np.int64), positions


def _chunk_passages(
    strings: Ragged, chunk_start: int, length: int, anchor_size: int
) -> Columns:
    """Return the passages in the chunk at ``chunk_start``, flagging those whose anchor recurs within the passage."""
    data, bounds = strings
    anchors, positions = _window_anchors(
        data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1],
        length,
        anchor_size,
    )
    is_start = is_run_start(anchors)
    split_points = np.concatenate([bounds, bounds - length + 1]) - chunk_start
    is_start[split_points[(split_points >= 0) & (split_points < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    run_idx, part_idx = ragged_indices(
        -(-np.diff(starts, append=len(anchors)) // _MAX_PASSAGE_WINDOWS)
    )
    starts = starts[run_idx] + part_idx * _MAX_PASSAGE_WINDOWS
    last_windows = np.append(starts[1:], len(anchors)) - 1

    row_idx = np.searchsorted(bounds, chunk_start + starts, "right") - 1
    in_bounds = chunk_start + starts + length <= bounds[row_idx + 1]
    row_idx = row_idx[in_bounds]
    starts = starts[in_bounds]
    last_windows = last_windows[in_bounds]
    offsets = chunk_start + starts - bounds[row_idx]
    sizes = last_windows - starts + length
    return [
        row_idx,
        offsets,
        sizes,
        anchors[starts],
        positions[starts] != positions[last_windows],
    ]


def _locate_passages(
    length: int, anchor_size: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    strings = Ragged.of_bytes(batch["bytes"])
    chunk_starts = range(0, len(strings.values) - length + 1, _CHUNK_WINDOWS)
    chunks = [
        _chunk_passages(strings, chunk_start, length, anchor_size)
        for chunk_start in chunk_starts
    ]
    row_idx, offsets, sizes, anchors, recurs = map(np.concatenate, zip(*chunks))
    yield [
        batch["key"].take(row_idx),
        offsets,
        sizes,
        anchors,
        recurs | (batch["copies"].to_numpy()[row_idx] > 1),
    ]


def _extract_passages(batch: pa.RecordBatch) -> Iterator[Columns]:
    data, bounds = Ragged.of_bytes(batch["bytes"])
    row_idx, _ = ragged_indices(batch["cuts"].value_lengths().to_numpy())
    offsets, sizes, anchors = (
        field.to_numpy() for field in batch["cuts"].flatten().flatten()
    )
    # Adjacent passages overlap, so writing them in position order improves compression.
    sort_order = np.argsort(bounds[row_idx] + offsets)
    for row_range in row_ranges(sizes[sort_order], 1 << 20):
        indices = sort_order[row_range]
        source_rows = row_idx[indices]
        passages = Ragged.of_slices(
            data, bounds[source_rows] + offsets[indices], sizes[indices]
        ).to_binary()
        yield [
            batch["key"].take(source_rows),
            offsets[indices],
            anchors[indices],
            batch["copies"].take(source_rows),
            passages,
        ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each key.

    Starts and ends are sorted independently, so there is a gap wherever an end is less than the next start.
    """
    return (
        spans.groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .selectExpr(
            "key", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
        )
        .selectExpr(
            "key",
            "filter(starts, (place, i) -> i = 0 OR place > get(ends, i - 1)) AS start",
            "filter(ends, (place, i) -> i = size(ends) - 1 OR place < get(starts, i + 1)) AS end",
        )
        .select("key", F.arrays_zip("start", "end").alias("runs"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans`` as a string that may be invalid UTF-8, or null if ``spans`` is null."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Expand each span so that it starts and ends on a UTF-8 character boundary."""

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * distance for distance in range(4)]
        is_boundary = [
            ~F.substring(content, candidate + 1, 1).between(b"\x80", b"\xbf")
            for candidate in candidates
        ]
        return F.coalesce(*map(F.when, is_boundary, candidates), position)

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )
