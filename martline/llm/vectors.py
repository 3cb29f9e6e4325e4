"""Shared vector search utilities for packing rows into matrices and broadcasting queries in bounded batches.

The corpus is never shuffled. A query set of any size is split into batches (*waves*) small enough to broadcast, and
each batch takes one scan of the packed corpus.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.ragged import Ragged, ragged_indices, index_in_run, is_run_start
from martline.llm.steps import temporary_steps, write_step
from martline.sources.scratch import scratch_folder

# Target size of a query batch, and the per-query overhead for state such as its id and bounds.
WAVE_BYTES = 32 << 20
_BYTES_PER_QUERY = 64


class Vectors(NamedTuple):
    """Ids and their vectors. Shorter vectors are zero-padded."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: pa.Array) -> Vectors:
        """Create an instance from Arrow arrays of ids and vectors."""
        components = Ragged.of_lists(vectors)
        matrix = np.zeros((len(ids), components.lengths.max(initial=0)))
        matrix[ragged_indices(components.lengths)] = components.values
        return cls(ids.to_numpy(), matrix)

    def take(self, rows: np.ndarray | slice) -> Vectors:
        """Return the selected rows."""
        return Vectors(self.ids[rows], self.matrix[rows])


def to_blob(*arrays: np.ndarray) -> bytes:
    """Serialise arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def from_blob(blob: bytes) -> Iterator[np.ndarray]:
    """Deserialise the arrays written by ``to_blob``."""
    buffer = io.BytesIO(blob)
    while buffer.tell() < len(blob):
        yield np.load(buffer)


def filter_finite_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or any component is null, infinite or NaN."""
    typed_df = rows.select(
        F.col(id_column).cast("bigint"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    return typed_df.filter(
        F.isnotnull("id") & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, sorted by query and rank. The smaller id breaks ties."""
    order = np.lexsort((ids, -scores, query_idx))
    return order[index_in_run(is_run_start(query_idx[order])) < k]


def search_in_batches(
    queries: DataFrame,
    k: int,
    find_candidates: Callable[[Broadcast[Vectors]], DataFrame],
) -> DataFrame:
    """Run ``find_candidates`` on each query batch and keep the top ``k`` ``(query_id, vec_id, score)`` rows per query.

    Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    folder = scratch_folder(queries.sparkSession, "neighbours")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    with temporary_steps(spark) as step:
        deduplicated = step(
            queries.groupBy("id").agg(F.min("vector").alias("vector")),
            width=F.max(F.size("vector")),
        )
        total_bytes = deduplicated.count * (
            _BYTES_PER_QUERY + 8 * (deduplicated.totals["width"] or 0)
        )
        paths = [
            f"{folder}/{batch_id}" for batch_id in range(1 + total_bytes // WAVE_BYTES)
        ]
        for batch_id, path in enumerate(paths):
            table = deduplicated.rows.filter(
                F.pmod(F.xxhash64("id"), len(paths)) == batch_id
            ).toArrow()
            query_batch = spark.sparkContext.broadcast(
                Vectors.of(*(column.combine_chunks() for column in table.columns))
            )
            ranked_df = find_candidates(query_batch).select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            schema = write_step(ranked_df.filter(F.col("rank") <= k), path).schema
            query_batch.destroy()
    return spark.read.schema(schema).parquet(*paths)
