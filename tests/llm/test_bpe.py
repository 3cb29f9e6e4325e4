"""Tests that compare BPE token counts and IDs with the tokenizers library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martline.llm.bpe import BpeEncoder, MergeTable, count_tokens
from martline.llm.queries import get_tokenizer_path
from martline.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_edge_case_texts,
    random_prose,
)


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return get_tokenizer_path(request.param)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_merges_apply_per_sequence_by_lowest_rank_then_leftmost():
    merge_table = MergeTable(
        np.array([1, 0, 0]), np.array([2, 0, 1]), np.array([3, 4, 5])
    )
    sequences = Ragged.of_lists(
        pa.array([[0, 1, 2], [0, 0, 0, 1], [0], [1, 0, 0, 0, 0, 0]])
    )
    assert merge_table.apply(sequences).to_lists().to_pylist() == [
        [0, 3],
        [4, 5],
        [0],
        [1, 4, 4, 0],
    ]


def test_token_ids_match_reference(path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_edge_case_texts(1, 3_000),
        random_prose(1, 2_000),
    ]
    assert BpeEncoder(path).encode(
        pa.array(texts)
    ).to_lists().to_pylist() == reference_token_ids(path, texts)


def test_character_classes_match_reference(path):
    chars = (
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [f"a{char}1{char}!{char} {char} B{char}c.{char}" for char in chars]
    assert BpeEncoder(path).encode(
        pa.array(texts)
    ).to_lists().to_pylist() == reference_token_ids(path, texts)


def test_count_tokens_handles_edge_cases_and_column_name_collisions(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", random_prose(2, 200_000)]
    docs_df = documents(spark, texts, ids=[None] * len(texts)).withColumn(
        "n_tokens", F.lit("old")
    )
    counts_df = count_tokens(docs_df, path)
    assert counts_df.columns == docs_df.columns
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(ids) for ids in reference_token_ids(path, texts)
    ]
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_unsupported_normalizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        BpeEncoder(tmp_path / "other.json")
