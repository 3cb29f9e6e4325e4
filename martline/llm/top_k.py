"""Exact top-k search by inner product, with distributed histogram selection.

The full set of scores is never stored or shuffled. Each pass recomputes it block by block and builds one histogram per
query over the range known to contain its k-th highest score. The bin containing that score becomes the range for the
next pass. Once a bin is a single value, a final pass emits the scores above it and as many ties as are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import frexp
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.batches import Columns, map_slices
from martline.llm.steps import temporary_steps
from martline.llm.vectors import (
    Vectors,
    filter_finite_vectors,
    from_blob,
    search_in_batches,
    to_blob,
)

# A histogram has 2**10 bins.
BIN_BITS = 10
BLOCK_BYTES = 4 << 20

_SCORES_PER_CHUNK = 1 << 19
_MAX_SCORE = 2**63 - 1


class BinRanges(NamedTuple):
    """The histogram range for each query in a batch. A score falls in bin ``(score >> shift) - low``.

    ``wanted`` is the number of results each query still needs after counting the scores above its range.
    """

    shift: int
    low: np.ndarray
    wanted: np.ndarray


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` rows (all, if fewer exist) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components are quantised to the integers ``floor(scale * x)``, and the score is their exact inner product, clamped
    to the 64-bit range. Ties are broken by the smaller id, and rows with the query's own id are excluded.

    A row is skipped if its id or vector is null, or any component is null or non-finite. Shorter vectors, including
    empty ones, are zero-padded. Duplicate corpus rows are separate candidates, while queries are deduplicated. Extra
    columns are ignored, and the result is empty if either input is empty.
    """

    def quantise(df: DataFrame) -> DataFrame:
        limit = F.lit(2.0**62)
        scaled = F.transform(
            "vector", lambda x: F.floor(F.greatest(-limit, F.least(limit, x * scale)))
        )
        return filter_finite_vectors(df, id_column, vector_column).withColumn(
            "vector", scaled
        )

    with temporary_steps(corpus.sparkSession) as step:
        packed_df = map_slices(
            quantise(corpus),
            _pack_blocks,
            "block binary, norm double",
            "vector",
            BLOCK_BYTES,
        )
        blocks = step(packed_df, norm=F.zeroifnull(F.max("norm")))
        return search_in_batches(
            quantise(queries),
            k,
            partial(_radix_select, blocks.rows, blocks.totals["norm"], k),
        )


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix, axis=1).max(initial=0))


def _pack_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the batch as a serialised block with its maximum norm. Rows are sorted by id so smaller ids win ties."""
    block = Vectors.of(batch["id"], batch["vector"])
    yield [
        pa.array([to_blob(*block.take(np.argsort(block.ids)))]),
        pa.array([_max_norm(block.matrix)]),
    ]


def _radix_select(
    blocks: DataFrame, block_norm: float, k: int, wave: Broadcast[Vectors]
) -> DataFrame:
    """Narrow each query's score range down to its k-th highest score, then return candidates at or above it."""
    sc = blocks.sparkSession.sparkContext
    query_ids = pd.Index(wave.value.ids)
    _, magnitude_bits = frexp(block_norm * _max_norm(wave.value.matrix) * (1 + 1e-9))
    initial_shift = min(63, magnitude_bits) // BIN_BITS * BIN_BITS
    low = np.full(len(query_ids), -(1 << BIN_BITS) // 2)
    remaining = np.full(len(query_ids), k)
    for shift in range(initial_shift, -1, -BIN_BITS):
        ranges = sc.broadcast(BinRanges(shift, low, remaining))
        counts_df = map_slices(
            blocks,
            partial(_count, wave, ranges),
            "query_id bigint, bin int, n bigint",
            "block",
        )
        found_ids, bins, counts_above = (
            column.to_numpy()
            for column in _find_kth_score_bins(counts_df, k).toArrow().columns
        )
        ranges.destroy()
        query_idx = query_ids.get_indexer(found_ids)
        low[query_idx], remaining[query_idx] = (low[query_idx] + bins) << (
            BIN_BITS if shift else 0
        ), k - counts_above
    filter_candidates = partial(
        _filter_by_kth_score, wave, sc.broadcast(BinRanges(0, low, remaining))
    )
    return map_slices(
        blocks,
        filter_candidates,
        "query_id bigint, vec_id bigint, score bigint",
        "block",
    )


def _find_kth_score_bins(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the bin of each query's k-th score (or its lowest, if it has fewer) and the score count above that bin."""
    higher_bins = (
        Window.partitionBy("query_id")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_df.groupBy("query_id", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.zeroifnull(F.sum("n").over(higher_bins)))
        .where(F.col("above") < k)
        .groupBy("query_id")
        .agg(F.min("bin"), F.max("above"))
    )


def _inner_products(
    queries: np.ndarray, corpus: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute exact inner products. Doubles are exact only for sums up to 2**53, so large bounds use Python ints."""
    width = min(queries.shape[1], corpus.shape[1])
    queries = queries[:, :width]
    corpus = corpus[:, :width]
    if score_bound < 2**52:
        return (queries @ corpus.T).astype(np.int64)
    exact_scores = queries.astype(np.int64).astype(object) @ corpus.T.astype(
        np.int64
    ).astype(object)
    return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _scores(
    wave: Vectors, batch: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block and query chunk, yield the chunk slice, block ids, scores and a mask excluding self-matches."""
    for blob in batch["block"].to_pylist():
        block = Vectors(*from_blob(blob))
        block_norm, chunk_size = _max_norm(block.matrix), max(
            1, _SCORES_PER_CHUNK // max(len(block.ids), 1 << BIN_BITS)
        )
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(wave.ids), chunk_size)
        ):
            query_ids, query_matrix = wave.take(chunk)
            scores = _inner_products(
                query_matrix, block.matrix, block_norm * _max_norm(query_matrix)
            )
            yield chunk, block.ids, scores, query_ids[:, None] != block.ids


def _count(
    wave: Broadcast[Vectors], ranges: Broadcast[BinRanges], batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield per-block histograms with an overflow bin for higher scores, pruning bins too low to reach the top k."""
    (shift, low, remaining), bin_count = ranges.value, 1 << BIN_BITS
    for chunk, _, scores, is_candidate in _scores(wave.value, batch):
        lower_bounds = low[chunk, None]
        prefixes = scores >> shift
        query_idx, row_idx = np.nonzero(is_candidate & (prefixes >= lower_bounds))
        bins = np.minimum(
            (prefixes[query_idx, row_idx] - lower_bounds[query_idx, 0]).view(np.uint64),
            bin_count,
        ).view(np.int64)
        flat_counts = np.bincount(
            query_idx * (bin_count + 1) + bins, minlength=len(scores) * (bin_count + 1)
        )
        counts = flat_counts.reshape(len(scores), -1)
        higher_in_range = (
            counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts - counts[:, -1:]
        )
        query_idx, bins = np.nonzero(
            (counts > 0) & (higher_in_range < remaining[chunk, None])
        )
        yield [wave.value.ids[chunk][query_idx], bins, counts[query_idx, bins]]


def _filter_by_kth_score(
    wave: Broadcast[Vectors], ranges: Broadcast[BinRanges], batch: pa.RecordBatch
) -> Iterator[Columns]:
    _, kth_scores, remaining = ranges.value
    for chunk, ids, scores, is_candidate in _scores(wave.value, batch):
        is_tie = is_candidate & (scores == kth_scores[chunk, None])
        is_selected_tie = is_tie & (
            is_tie.cumsum(axis=1, dtype=np.int32) <= remaining[chunk, None]
        )
        query_idx, row_idx = np.nonzero(
            is_selected_tie | is_candidate & (scores > kth_scores[chunk, None])
        )
        yield [
            wave.value.ids[chunk][query_idx],
            ids[row_idx],
            scores[query_idx, row_idx],
        ]
