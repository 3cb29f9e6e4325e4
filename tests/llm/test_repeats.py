"""Tests that check Burrows-Wheeler transform merging and substring deduplication against brute force."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import functions as F

from martline.llm.bwt import BwtInterleave, build_bwt_shard
from martline.llm.repeats import find_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    random_prose,
    repeated_runs,
)


@pytest.mark.parametrize("seed", range(20))
def test_bwt_merge_produces_sorted_suffixes_and_lcp_array(seed):
    rng = random.Random(seed)
    texts = [
        rng.choices(range(1, 2 + seed % 4), k=rng.randint(0, 60))
        for _ in range(rng.randint(1, 4))
    ]
    shards = [build_bwt_shard(np.array(text, np.uint16)) for text in texts]
    # Each shard is terminated by a unique sentinel.
    terminated_texts = [
        [*text, shard_id - len(texts)] for shard_id, text in enumerate(texts)
    ]
    suffixes = [
        text[start:]
        for text, shard in zip(terminated_texts, shards)
        for start in shard.starts
    ]

    interleave = BwtInterleave([shard.transform for shard in shards], depth=64)
    merged = [suffixes[row] for row in interleave.order]
    assert merged == sorted(suffixes)
    assert interleave.common_prefixes()[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


def assert_matches_brute_force(result_df, min_bytes):
    rows = result_df.collect()
    byte_strings = [(row.text or "").encode() for row in rows]
    for row, data, runs in zip(
        rows, byte_strings, repeated_runs(byte_strings, min_bytes)
    ):
        bounds = [0, *(offset for run in runs for offset in run), len(data)]
        gaps = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        assert [tuple(run) for run in row.repeats] == runs
        assert row.kept_bytes == b"".join(gaps)
        assert row.kept_text == (
            row.text and "".join(gap.decode(errors="ignore") for gap in gaps)
        )
    return rows


def test_find_repeats_handles_shared_passages_duplicates_periodic_text_and_edge_cases(
    spark,
):
    passage = random_prose(0, 80)
    base = random_prose(1, 600)
    at_min, below_min = (
        random_prose(seed, 99, "abcdefg")[:size] for seed, size in ((2, 200), (3, 199))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_prose(10 + n, 50)} {passage} {random_prose(20 + n, 50)}"
            for n in range(4)
        ),
        *(base, base, make_near_duplicate(base, 0, 5)),
        *(
            f"1{at_min}2",
            f"3{at_min}4",
            f"5{below_min}6",
            f"7{below_min}8",
            below_min,
            below_min,
        ),
        *(
            f"é{random_prose(4, 50)}é",
            f"©{random_prose(4, 50)}è",
            "z" * 200,
            "y" * 201,
            f"{random_prose(5, 40)}-{random_prose(5, 40)}",
        ),
        *(random_prose(6, 60)[:150], random_prose(6, 60)[150:300], random_prose(6, 60)),
        f"{random_prose(7, 30_000)} {random_prose(8, 6_000)} {random_prose(7, 9_000)}",
    ]
    docs_df = documents(spark, texts, ids=[None, 1, *[2] * (len(texts) - 2)])
    docs_df = docs_df.withColumns(
        {name: F.lit("old") for name in ("repeats", "key", "bytes", "start", "runs")}
    )
    result_df = find_repeats(docs_df)
    assert result_df.columns == [*docs_df.columns, "kept_bytes", "kept_text"]
    assert len(assert_matches_brute_force(result_df, 200)) == len(texts)


def test_splitting_skewed_anchors_preserves_all_repeats(spark):
    rng = random.Random(0)

    def generate_context():
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    texts = [
        f"{generate_context()}a line that all texts share{generate_context()}"
        for _ in range(300)
    ]
    assert_matches_brute_force(
        find_repeats(documents(spark, texts), min_bytes=38, max_anchor_passages=2), 38
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []
