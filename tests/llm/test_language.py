"""Tests for language identification, using hand-computed scores and accuracy on held-out documents."""

from math import log

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martline.llm.language import LanguageModel, fit_language_model, identify_languages
from martline.llm.queries import predicted_languages, read_corpus
from tests.llm.corpus import documents, random_prose


def make_language_model(*entries):
    columns = "language", "kind", "feature", "log_frequency"
    return LanguageModel(
        pa.Table.from_pylist(
            [dict(zip(columns, (*entry[:3], log(entry[3])))) for entry in entries]
        )
    )


def test_predict_prefers_words_then_backs_off_to_shorter_ngrams():
    model = make_language_model(
        ("aa", 0, "kelo", 0.3),
        ("bb", 0, "kelo", 0.1),
        ("bb", 5, " kelo", 0.9),
        ("aa", 3, "elo", 0.9),
        ("bb", 1, "é", 0.9),
        ("bb", 1, "o", 0.9),
    )
    languages, scores = model.predict(
        pa.array(["Kelo!", "kelo, " * 4, "kelon", "melo", "é", "zzz", "12 ?"])
    )
    assert languages.to_pylist() == ["aa", "aa", "bb", "aa", "bb", "aa", "und"]
    assert scores.tolist() == pytest.approx([0.75, 0.9, 1, 1, 1, 0, 0], abs=1e-6)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = (
        predicted_languages(spark, sample_dir)
        .join(read_corpus(spark, sample_dir), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert len(held_out) > 20 and all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)


def test_identify_languages_handles_edge_cases_and_column_name_collisions(spark):
    texts = [
        random_prose(0, 100_000, "abc"),
        *[random_prose(1, 50, "xyz")] * 2,
        None,
        "",
        "4 2",
        "zyzzyx",
        "b" * 99_999,
    ]
    langs = ["first", "second", "second", "third", "first", "first", None, "first"]
    df = documents(spark, texts, [None] * len(texts), langs).withColumns(
        {"score": F.lit("x"), "language": F.lit(1)}
    )
    model = fit_language_model(df, max_features=600)
    predictions_df = identify_languages(df, model)
    assert model.languages == ["first", "second"]
    assert predictions_df.columns == [*df.columns, "lang_pred"]
    assert [row.lang_pred for row in predictions_df.collect()] == [
        *langs[:3],
        "und",
        "und",
        "und",
        "second",
        "first",
    ]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert identify_languages(documents(spark, ["word"]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
