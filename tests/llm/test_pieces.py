"""Tests that compare encoding and decoding with the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martline.llm.pieces import (
    SentencePieceModel,
    Segmenter,
    decode_ids,
    encode_texts,
    encode_and_decode,
)
from martline.llm.queries import get_tokenizer_path
from martline.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_edge_case_texts,
    random_prose,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_segmenter_backtracks_when_longest_match_violates_merge_order():
    assert Segmenter({"bc": 0, "ab": -1}).segment("abc") == ["a", "bc"]
    assert Segmenter({"cd": 0, "ab": -1, "abc": -2}).segment("abcdabc") == [
        "ab",
        "cd",
        "abc",
    ]


def test_token_ids_match_reference(path, library):
    rng = random.Random(0)
    pieces = library.id_to_piece(list(range(259, 32_000)))
    joined_pieces = [
        "".join(rng.choices(pieces, k=6)).replace("▁", "") for _ in range(2_000)
    ]
    spaces = [
        f"{left}{' ' * count}{right}"
        for count in range(70)
        for left in ("", "a")
        for right in ("", "the", "1")
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_edge_case_texts(2, 3_000),
        *joined_pieces,
        *spaces,
        " " * 200_001,
    ]
    assert SentencePieceModel(path).encode(
        pa.array(texts)
    ).to_lists().to_pylist() == library.encode(texts)


def test_decoding_arbitrary_ids_matches_reference(path, library):
    rng = random.Random(1)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        28706,
        198,
        172,
        229,
        153,
        132,
        243,
        162,
        240,
    ]
    sequences = [rng.choices(edge_case_ids, k=rng.randint(1, 7)) for _ in range(5_000)]
    assert SentencePieceModel(path).decode(
        Ragged.of_lists(pa.array(sequences))
    ).to_pylist() == library.decode(sequences)


def test_round_trip_handles_edge_cases_and_column_name_collisions(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        random_prose(3, 200_000),
        random_prose(4, 20_000).replace(" ", ""),
    ]
    df = documents(spark, texts, ids=[None] * len(texts)).withColumns(
        {"ids": F.lit("old"), "decoded": F.lit(1)}
    )
    expected = [
        (ids, library.decode(ids))
        for ids in library.encode([text or "" for text in texts], add_eos=True)
    ]
    for result_df in encode_and_decode(df, path, add_end=True), decode_ids(
        encode_texts(df, path, add_end=True), path
    ):
        assert result_df.columns == df.columns
        assert [(row.ids, row.decoded) for row in result_df.collect()] == expected
    assert encode_and_decode(documents(spark, []), path).collect() == []


def test_null_and_out_of_range_ids_decode_as_unknown(spark, path, library):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 272, 99_999, -1],)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode_ids(ids_df, path).collect()] == [
        "",
        "",
        library.decode([0, 272, 0, 0]),
    ]
