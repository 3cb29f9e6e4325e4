"""Approximate nearest neighbours by cosine similarity, with one vantage-point tree per shard (Yianilos, 1993).

For unit vectors, higher cosine similarity means smaller distance. Each node splits its rows at their median distance
from a vantage point. By the triangle inequality, a query's distance to that boundary is a lower bound on its distance
to any row on the other side. A subtree is pruned if that bound, times ``factor``, exceeds the distance to the current
k-th nearest row. With factor 1 the search is exact. Larger factors prune more and may miss neighbours, which
``recall`` measures.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.batches import Columns, map_slices
from martline.llm.ragged import index_in_run, is_run_start
from martline.llm.vectors import (
    Vectors,
    top_k_indices,
    filter_finite_vectors,
    from_blob,
    search_in_batches,
    to_blob,
)

# Tolerances that exceed the rounding error of a cosine and of a distance derived from it.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-5

_QUERIES_PER_CHUNK = 4_096


def build_trees(
    df: DataFrame,
    shard_bytes: int = 16 << 20,
    leaf_rows: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an index with one ``tree`` per shard (a contiguous slice of a partition). It can be stored as a table.

    A row is skipped if its id or vector is null, the vector is empty or zero, or any component is null or non-finite.
    Shorter vectors are zero-padded. Duplicate rows are indexed separately, and extra columns are ignored. Empty input
    produces no trees.
    """

    def build_tree(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield [
            pa.array(
                [
                    to_blob(
                        *VantagePointTree.build(
                            Vectors.of(batch["id"], batch["vector"]), leaf_rows
                        )
                    )
                ]
            )
        ]

    return map_slices(
        _filter_nonzero_vectors(df, id_column, vector_column),
        build_tree,
        "tree binary",
        "vector",
        shard_bytes,
    )


def nearest_neighbours(
    queries: DataFrame,
    trees: DataFrame,
    k: int,
    factor: float = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``k`` nearest rows found per query (all, if fewer) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
    Rows with the query's own id are excluded. Queries are filtered and padded as in ``build_trees``, and are also
    deduplicated. The result is empty if there are no queries or no trees.
    """
    if factor < 1:
        raise ValueError("The factor must be 1 or more")

    def find_candidates(wave: Broadcast[Vectors]) -> DataFrame:
        schema = "query_id bigint, vec_id bigint, score double"
        return map_slices(
            trees, partial(_search_trees, wave, k, factor), schema, sized_by="tree"
        )

    return search_in_batches(
        _filter_nonzero_vectors(queries, id_column, vector_column), k, find_candidates
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of the neighbours in ``exact_df`` (e.g. a search with factor 1) found in ``approx_df``."""
    hits_df = approx_df.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    (hit_rate,) = (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .select(F.avg(F.zeroifnull("hit")))
        .first()
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return filter_finite_vectors(df, id_column, vector_column).filter(
        F.exists("vector", lambda x: x != 0)
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row from left to right, so equal vectors get identical scores regardless of position or padding."""
    return matrix.cumsum(axis=1)[:, -1]


class ScaledVectors(NamedTuple):
    """Vectors with their norms. Each is scaled by a power of two, which prevents overflow and preserves cosines."""

    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, width: int) -> ScaledVectors:
        """Scale the rows and truncate or pad them to the ``width`` of the vectors they will be multiplied with."""
        scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        resized = np.pad(scaled, [(0, 0), (0, max(0, width - matrix.shape[1]))])[
            :, :width
        ]
        return cls(resized, np.sqrt(_row_sums(scaled * scaled)))

    def units(self, row_idx: np.ndarray | slice) -> np.ndarray:
        """Return the selected rows normalised to unit length."""
        return self.matrix[row_idx] / self.norms[row_idx, None]

    def distances(self, row_idx: np.ndarray, unit_vector: np.ndarray) -> np.ndarray:
        """Return the chord distance from each selected row, once normalised, to ``unit_vector``."""
        return _chord_distance(self.matrix[row_idx] @ unit_vector / self.norms[row_idx])


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


class VantagePointTree(NamedTuple):
    """A complete binary tree. Node ``n`` has children ``2n + 1`` (inside its radius) and ``2n + 2`` (outside).

    Rows are stored in leaf order, and ``leaf_offsets`` holds the start offset of each leaf.
    """

    ids: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray
    vantage_points: np.ndarray
    radii: np.ndarray
    leaf_offsets: np.ndarray

    @classmethod
    def build(cls, vectors: Vectors, leaf_rows: int) -> VantagePointTree:
        """Halve nodes until each fits the leaf size. Splitting by rank keeps the tree balanced despite duplicates."""
        points = ScaledVectors.of(vectors.matrix, vectors.matrix.shape[1])
        level = [np.arange(len(vectors.ids))]
        vantage_points = []
        radii = []
        while max(map(len, level)) > max(2, leaf_rows):
            parents, level = level, []
            for members in parents:
                # Members are sorted by distance from the parent's vantage point. Take the last, as outliers split best.
                vantage_points.append(points.units(members[-1:])[0])
                distances = points.distances(members, vantage_points[-1])
                order = np.argsort(distances, kind="stable")
                mid = len(members) // 2
                radii.append(distances[order[mid - 1 : mid + 1]].mean())
                level += [members[order[:mid]], members[order[mid:]]]
        order = np.concatenate(level)
        offsets = np.cumsum([0, *map(len, level)])
        nodes = np.array(vantage_points), np.array(radii)
        return cls(
            vectors.ids[order],
            points.matrix[order],
            points.norms[order],
            *nodes,
            offsets,
        )


class TreeSearch:
    """A vectorised search of one tree for a batch of queries. ``compared`` counts the query-row pairs scored."""

    def __init__(
        self, tree: VantagePointTree, queries: Vectors, k: int, factor: float
    ) -> None:
        self._tree = tree
        self._k = k
        self._factor = factor
        self._ids = queries.ids
        self._queries = ScaledVectors.of(queries.matrix, tree.matrix.shape[1])
        self._best_ids = np.zeros((len(queries.ids), k), np.int64)
        self._best_scores = np.full((len(queries.ids), k), -np.inf)
        self.compared = 0

    def run(self) -> Columns:
        """Return query ids, neighbour ids and cosines. Each query scans its own leaf first to get an initial bound."""
        all_queries = np.arange(len(self._ids))
        for is_first_pass in (True, False):
            self._visit(
                0, all_queries, np.full(len(all_queries), -np.inf), is_first_pass
            )
        query_idx, ranks = np.nonzero(self._best_scores > -np.inf)
        return [
            self._ids[query_idx],
            self._best_ids[query_idx, ranks],
            self._best_scores[query_idx, ranks],
        ]

    def _visit(
        self, node: int, query_idx: np.ndarray, bounds: np.ndarray, is_first_pass: bool
    ) -> None:
        """Search the subtree rooted at ``node``.

        ``bounds`` holds each query's largest distance to a boundary crossed so far, and is negative if it crossed none.
        """
        search_radii = (
            _chord_distance(self._best_scores[query_idx, -1]) / self._factor
        ) + _DISTANCE_SLACK
        should_visit = bounds < 0 if is_first_pass else bounds <= search_radii
        if (leaf := node - len(self._tree.radii)) >= 0:
            self._scan(leaf, query_idx[should_visit & ((bounds < 0) == is_first_pass)])
        elif should_visit.any():
            query_idx = query_idx[should_visit]
            bounds = bounds[should_visit]
            margins = (
                self._queries.distances(query_idx, self._tree.vantage_points[node])
                - self._tree.radii[node]
            )
            self._visit(
                2 * node + 1,
                query_idx,
                np.where(margins > 0, np.maximum(bounds, margins), bounds),
                is_first_pass,
            )
            self._visit(
                2 * node + 2,
                query_idx,
                np.where(margins > 0, bounds, np.maximum(bounds, -margins)),
                is_first_pass,
            )

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        """Find a leaf's top-k candidates with a matrix product, then rescore only those exactly."""
        rows = slice(*self._tree.leaf_offsets[leaf : leaf + 2])
        ids = self._tree.ids[rows]
        points = ScaledVectors(self._tree.matrix[rows], self._tree.norms[rows])
        approx_scores = self._queries.units(query_idx) @ points.units(slice(None)).T
        approx_scores[self._ids[query_idx, None] == ids] = -np.inf
        self.compared += approx_scores.size
        kth_scores = np.partition(
            np.hstack([approx_scores, self._best_scores[query_idx]]), -self._k, axis=1
        )[:, -self._k, None]
        candidate_queries, candidate_rows = np.nonzero(
            approx_scores > kth_scores - _COSINE_SLACK
        )
        for start in range(0, len(candidate_rows), _QUERIES_PER_CHUNK):
            chunk_queries = query_idx[candidate_queries[start:][:_QUERIES_PER_CHUNK]]
            chunk_rows = candidate_rows[start:][:_QUERIES_PER_CHUNK]
            products = _row_sums(
                self._queries.matrix[chunk_queries] * points.matrix[chunk_rows]
            )
            self._offer(
                chunk_queries,
                ids[chunk_rows],
                products
                / (self._queries.norms[chunk_queries] * points.norms[chunk_rows]),
            )

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(unique_queries, self._k)])
        ids = np.append(ids, self._best_ids[unique_queries])
        scores = np.append(scores, self._best_scores[unique_queries])
        top_idx = top_k_indices(query_idx, ids, scores, self._k)
        positions = query_idx[top_idx], index_in_run(is_run_start(query_idx[top_idx]))
        self._best_ids[positions], self._best_scores[positions] = (
            ids[top_idx],
            scores[top_idx],
        )


def _search_trees(
    wave: Broadcast[Vectors], k: int, factor: float, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for blob in batch["tree"].to_pylist():
        tree = VantagePointTree(*from_blob(blob))
        for start in range(0, len(wave.value.ids), _QUERIES_PER_CHUNK):
            yield TreeSearch(
                tree,
                wave.value.take(slice(start, start + _QUERIES_PER_CHUNK)),
                k,
                factor,
            ).run()
