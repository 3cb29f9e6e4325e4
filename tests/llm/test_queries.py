"""Tests that compare the built-in jobs with their reference SQL or the tokenizer libraries on the sample data."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martline.llm import queries
from martline.plans.statements import read_job_sql
from tests.llm.corpus import documents, random_prose


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        duckdb.read_parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .fetchall()
    )


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_bytes,
        queries.highest_inner_products,
        queries.near_duplicate_components,
        queries.url_verdicts,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in "documents", "embeddings", "pages":
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(read_job_sql(job)).fetchall()
    assert Counter(map(tuple, job(spark, sample_dir).collect())) == Counter(expected)


def test_all_jobs_handle_edge_cases_and_column_name_collisions(spark, tmp_path):
    columns = "n_bytes n_tokens held_out size id key score host path rule ids shard slot law start length rank row kept"
    tables = {
        "documents": documents(
            spark,
            [None, "", *[random_prose(0, 90)] * 3],
            [0, 1, 2, 2, None],
            [None] * 5,
            [None] * 5,
        ),
        "embeddings": spark.createDataFrame(
            [(0, [1.0]), (1, [2.0]), (None, None)], ["vec_id", "embedding"]
        ),
        "pages": spark.createDataFrame(
            [(None, None)] * 2, "page_id bigint, url string"
        ),
    }
    for name, df in tables.items():
        widened_df = df.withColumns(dict.fromkeys(columns.split(), F.lit("x")))
        widened_df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    expected_counts = {
        queries.token_counts: 5,
        queries.repeated_bytes: 5,
        queries.highest_inner_products: 1,
        queries.predicted_languages: 5,
        queries.piece_round_trips: 5,
        queries.near_duplicate_components: 5,
        queries.url_verdicts: 2,
        queries.cosine_neighbours: 1,
        queries.document_shards: 5,
    }
    assert {
        job: len(job(spark, tmp_path).collect()) for job in expected_counts
    } == expected_counts
    assert queries.packed_pieces(spark, tmp_path).filter("start = 0").count() == 5


def test_token_counts(spark, sample_dir, texts):
    ids = reference_token_ids("word_bpe_49k.json", texts)
    expected = [
        (n, len(text.encode()), len(ids[n]), len(ids[n]) > 2_048)
        for n, text in sorted(texts.items())
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == expected


def test_packed_pieces(spark, sample_dir, texts):
    tokens = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in reference_token_ids("byte_bpe_50k.json", texts).items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, tokens.values()))
    assert all(
        piece.ids_crc32 == crc32(tokens[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_piece_round_trips(spark, sample_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    )
    actual = {
        row.doc_id: row[1:]
        for row in queries.piece_round_trips(spark, sample_dir).collect()
    }
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_eos=True)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), tokenizer.decode(ids))
        )
        assert actual[doc_id] == (len(ids), *digests)


def test_document_shards(spark, sample_dir, texts):
    rows = sorted(queries.document_shards(spark, sample_dir).collect())
    encoded = [(doc_id, text.encode()) for doc_id, text in sorted(texts.items())]
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in encoded
    ]
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(row.size for row in rows)
        for size in shard_sizes
    )
