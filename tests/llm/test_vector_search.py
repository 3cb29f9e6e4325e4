"""Test histogram-based top-k selection and vantage-point trees against brute-force search."""

from math import floor, inf, isfinite, nan, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from martline.llm import vectors
from martline.llm.queries import cosine_neighbours, read_corpus
from martline.llm.top_k import top_inner_products
from martline.llm.vantage import (
    TreeSearch,
    VantagePointTree,
    build_trees,
    nearest_neighbours,
    recall,
)

EDGE_CASE_ROWS = [
    (1_000, None),
    (1_010, [1.0, None]),
    (1_020, [nan, 1.0]),
    (1_030, [-inf, 1.0]),
    (None, [1.0, 1.0]),
    (1_040, []),
    (1_050, [0.0] * 6),
    (1_060, [0.5]),
    (1_070, [0.1] * 900),
    (1_080, [-0.3, 0.2, 0.9]),
    (1_080, [-0.3, 0.2, 0.9]),
]


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
        3
    )
    return df.withColumns(
        {name: F.lit("old") for name in ("id", "vector", "score", "rank", "query_id")}
    )


def make_vector_rows():
    """Return 300 random rows, a third of which share the same vector, plus the edge cases."""
    embeddings = np.random.default_rng(0).normal(size=(300, 6)).tolist()
    return [
        *((vec_id, embeddings[vec_id if vec_id % 3 else 0]) for vec_id in range(300)),
        *EDGE_CASE_ROWS,
    ]


def brute_force_top_k(score_fn, rows, is_query, k):
    valid_rows = [
        (n, v)
        for n, v in rows
        if None not in (n, v) and None not in v and all(map(isfinite, v))
    ]
    results = []
    for query_id, query in {n: v for n, v in valid_rows if is_query(n)}.items():
        top_k = sorted(
            (-score_fn(query, vector), n) for n, vector in valid_rows if n != query_id
        )[:k]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    return sorted(results)


def integer_product(one, other):
    return sum(floor(256 * x) * floor(256 * y) for x, y in zip(one, other))


def cosine(one, other):
    return sum(x * y for x, y in zip(one, other)) / sqrt(
        sum(x * x for x in one) * sum(y * y for y in other)
    )


@pytest.mark.parametrize(
    "rows",
    [
        make_vector_rows(),
        [(0, [1.0]), (1, [-2.0]), (2, [-3.0])],
        [(0, [1.0])],
        [],
        [(n, [9e6 + n, -5e6 + 3 * n]) for n in range(12)],
    ],
    ids=["odd", "fewer than k", "alone", "empty", "beyond doubles"],
)
def test_top_inner_products_are_exact(spark, rows):
    actual_df = top_inner_products(
        table(spark, rows).filter("vec_id % 10 = 0"), table(spark, rows), k=5
    )
    assert sorted(actual_df.collect()) == brute_force_top_k(
        integer_product, rows, lambda n: n % 10 == 0, 5
    )


def test_search_with_factor_one_is_exact_across_query_batches(spark, monkeypatch):
    monkeypatch.setattr(vectors, "WAVE_BYTES", 100_000)
    df = table(spark, make_vector_rows())
    actual = sorted(
        nearest_neighbours(
            df.filter("vec_id % 10 = 0"), build_trees(df, leaf_rows=4), 5, 1
        ).collect()
    )
    expected = brute_force_top_k(
        cosine,
        [row for row in make_vector_rows() if any(row[1] or [])],
        lambda n: n % 10 == 0,
        5,
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1e300, 1e300]), (1, [1e-300, 0.0])]]
)
def test_handles_fewer_than_k_neighbours(spark, rows):
    actual = nearest_neighbours(
        table(spark, rows).filter("vec_id = 0"), build_trees(table(spark, rows)), 5
    ).collect()
    assert [tuple(row) for row in actual] == [(0, 1, 1, pytest.approx(sqrt(0.5)))] * (
        len(rows) == 2
    )


def test_larger_approximation_factor_reduces_comparisons():
    corpus = vectors.Vectors(
        np.arange(8_000), np.random.default_rng(1).normal(size=(8_000, 5))
    )
    exact, approximate = (
        TreeSearch(
            VantagePointTree.build(corpus, 16), corpus.take(slice(50)), 5, factor
        )
        for factor in (1, 4)
    )
    for search in exact, approximate:
        search.run()
    assert approximate.compared < exact.compared / 2 < 50 * 8_000 / 20


def test_cosine_neighbours_meets_recall_threshold(spark, large_dir):
    rows = (
        read_corpus(spark, large_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_top_k(cosine, rows, lambda n: n % 50 == 0, 5)
    exact_df = spark.createDataFrame(
        expected, "query_id bigint, rank int, vec_id bigint, score double"
    )
    assert recall(cosine_neighbours(spark, large_dir), exact_df) >= 0.9
    assert recall(exact_df.filter("rank = 1"), exact_df) == pytest.approx(0.2)
