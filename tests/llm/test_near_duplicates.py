"""Tests that check circulant MinHash against its definition and near-duplicate groups against brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    filter_candidate_members,
    near_duplicate_groups,
)
from martline.llm.ragged import Ragged
from martline.llm.shingles import Shingles, circulant_minhash, permutations
from martline.llm.steps import temporary_steps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    make_near_duplicate,
    random_edge_case_texts,
    random_prose,
    shingle_set,
)


def test_signature_values_are_minima_over_shifted_permutation():
    initial_perm, circulant_perm = permutations(0)
    items = [5, 77, int(initial_perm.argmax())]
    signature = circulant_minhash(Ragged.of_lists(pa.array([items])), 8, seed=0)[0]
    assert signature.tolist() == [
        np.roll(circulant_perm, -shift)[initial_perm[items]].min() for shift in range(8)
    ]


def test_signatures_approximate_jaccard_similarity():
    left, right = circulant_minhash(
        Ragged.of_lists(pa.array([np.arange(900), np.arange(100, 1_000)])),
        4_000,
        seed=0,
    )
    assert abs((left == right).mean() - 0.8) < 0.03


def test_shingle_set_sizes_are_exact():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_edge_case_texts(0, 300),
        random_prose(0, 20_000),
        "A b a B a",
    ]
    for width in 1, 2, 5, 9:
        sizes = Shingles(pa.array(texts), width).sets().lengths
        assert sizes.tolist() == [len(shingle_set(text, width)) for text in texts]


def assert_matches_brute_force(spark, texts, config):
    docs_df = documents(spark, texts).withColumns(
        {name: F.lit("old") for name in ("id", "key", "kept", "n_shingles")}
    )
    labels = components(texts, config.shingle_words)
    width = config.shingle_words
    expected = [
        (n, len(shingle_set(text, width)), labels[n], labels[n] == n)
        for n, text in enumerate(texts)
    ]
    assert sorted(near_duplicate_groups(docs_df, config).collect()) == expected


def test_grouping_handles_duplicates_transitive_matches_threshold_and_edge_cases(spark):
    words = [f"w{n}" for n in range(200)]
    long_text = random_prose(1, 50_000)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 50, 8)]
    threshold_cases = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "One",
        "oNE\n",
        "É",
        "é",
        *chain,
        *threshold_cases,
        *[random_prose(2, 30)] * 40,
    ]
    assert_matches_brute_force(
        spark,
        [*texts, long_text, make_near_duplicate(long_text, 0, 900)],
        SimilarityConfig(shingle_words=2),
    )


def test_large_sparse_cluster_matches_brute_force_when_split_across_blocks_and_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("martline.llm.components.LINKS_PER_TASK", 30)
    base = random_prose(3, 100)
    variants = [make_near_duplicate(base, seed, 7) for seed in range(40)]
    texts = [
        *variants,
        *(make_near_duplicate(text, 100 + n, 4) for n, text in enumerate(variants)),
    ]
    texts += [make_near_duplicate(base, 200 + n, 2) for n in range(60)]
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(shingle_words=2, block_shingles=1_000)
    )


def make_templated_page(prefix, body_size):
    """Build a page of 80 shared boilerplate words followed by ``body_size`` words specific to ``prefix``."""
    return " ".join(
        [*(f"menu{n}" for n in range(80)), *(f"{prefix}-{n}" for n in range(body_size))]
    )


def test_templated_page_groups_match_brute_force(spark):
    texts = [make_templated_page(page_id, 8 + page_id % 12) for page_id in range(120)]
    texts += [
        make_templated_page(page_id, 18 + page_id % 3) for page_id in range(11, 120, 12)
    ]
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(shingle_words=2, block_shingles=500)
    )


def test_prunes_candidates_with_too_many_unshared_shingles(spark):
    # Jaccard similarity to "least" is exactly 80/100 for "at" and 80/101 for "below". "one" and "two" already share a root.
    pages = [
        ("least", "least", 8),
        ("at", "at", 12),
        ("below", "below", 13),
        ("one", "twin", 30),
        ("two", "twin", 31),
    ]
    rows = [
        ("hub", key, root, 80 + body_size, make_templated_page(root, body_size))
        for key, root, body_size in pages
    ]
    df = spark.createDataFrame(
        rows, "hub string, key string, root string, n_shingles bigint, text string"
    )
    with temporary_steps(spark) as step:
        candidates_df = filter_candidate_members(
            df.drop("text"),
            df.select("key", "text"),
            SimilarityConfig(shingle_words=1),
            step,
        )
        assert {row.key for row in candidates_df.collect()} == {"least", "at"}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (random_prose(seed, 200) for seed in range(3))
    texts = [
        text_a,
        text_a,
        make_near_duplicate(text_a, 0, 1),
        text_b,
        make_near_duplicate(text_b, 0, 1),
        text_c,
        text_c.replace("t", "T"),
        None,
        "",
    ]
    docs_df = documents(
        spark, texts, ids=[1, 1, 2, None, 3, None, None, 4, 4]
    ).withColumn("key", F.create_map())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        3: 1,
        None: 1,
        4: 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
