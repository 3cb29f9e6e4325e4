"""Per-stage and end-to-end tests of the corpus pipeline on a synthetic corpus with known data quality issues."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martline.llm.queries import get_tokenizer_path
from tests.llm.corpus import documents, make_near_duplicate, random_prose

CLEAN = random_prose(0, 200)
LONG = random_prose(1, 60_000)
PASSAGE = random_prose(2, 60)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    other_language = random_prose(3, 200, ("xu", "zyw", "qa", "vv"))
    shared_passage_texts = [
        f"{random_prose(4, 50)}[{PASSAGE}]",
        f"({PASSAGE}){random_prose(5, 50)}",
    ]
    texts = [
        CLEAN,
        other_language,
        "123 456",
        None,
        CLEAN,
        make_near_duplicate(CLEAN, 0, 1),
        *shared_passage_texts,
    ]
    documents(spark, texts, langs=["en", "de", *["en"] * 6]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == {
        0: CLEAN,
        1: other_language,
        6: f"{random_prose(4, 50)}[]",
        7: f"(){random_prose(5, 50)}",
    }


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [None, "", CLEAN, CLEAN, LONG]
    ids = [1, 2, 3, 3, None]
    labels = ["en", "en", "en", "en", None]
    colliding_columns = (
        "doc",
        "score",
        "lang_pred",
        "repeats",
        "kept_text",
        "key",
        "id",
        "kept",
        "ids",
        "length",
    )
    return documents(spark, texts, ids, labels, labels).withColumns(
        {name: F.lit("mine") for name in colliding_columns}
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_identified, [CLEAN, CLEAN, LONG]),
        (corpus_pipeline.keep_one_per_group, [None, "", CLEAN, LONG]),
        (corpus_pipeline.cut_repeats, [None, "", LONG]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_filter_stage_handles_edge_cases_and_column_name_collisions(
    spark, odd_docs, stage, kept
):
    result_df = stage(spark, odd_docs, "")
    rows = result_df.orderBy(F.length("text")).collect()
    assert result_df.dtypes == odd_docs.dtypes
    assert [row.text for row in rows] == kept
    assert {value for row in rows for value in row[5:]} == {"mine"}


def test_packing_handles_edge_cases_and_column_name_collisions(spark, odd_docs):
    first_pieces = (
        corpus_pipeline.pack(spark, odd_docs, "")
        .filter("start = 0")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in first_pieces] == [None, 1, 2, 3, 3]


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabeled(spark):
    docs_df = documents(spark, ["word", "42"], langs=[None, None])
    assert [
        row.text
        for row in corpus_pipeline.keep_identified(spark, docs_df, "").collect()
    ] == ["word"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
