"""Corpus pipeline: language filtering, near-duplicate removal, substring deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including any extra ones.
Each result is checkpointed to Parquet, so losing an executor never recomputes more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.language import UNDETERMINED, fit_language_model, identify_languages
from martline.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from martline.llm.packing import pack_documents
from martline.llm.queries import (
    CONTEXT_TOKENS,
    END_OF_DOCUMENT_ID,
    ensure_min_partitions,
    read_corpus,
    get_tokenizer_path,
)
from martline.llm.repeats import find_repeats
from martline.llm.steps import write_persistent_step, temporary_steps

# Below this score, the top language barely leads the next two. Text that mixes two languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the other columns in a ``doc`` struct so operator outputs cannot overwrite them."""
    return docs.select("text", F.struct("*").withField("text", F.lit("")).alias("doc"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a confident language prediction, using a model trained on those with a ``lang`` label.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` is filled with the prediction. If no
    document has both a ``lang`` and a letter, there is no training data and all texts containing a letter are kept.
    Duplicate rows are either all kept or all dropped.
    """
    docs = ensure_min_partitions(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_nest_doc_columns(docs), model)
    confident_df = scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    doc = (
        F.col("doc")
        .withField("text", F.col("text"))
        .withField("lang", F.coalesce("doc.lang", "lang_pred"))
    )
    return confident_df.select(doc.alias("doc")).select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster linked by 80 percent overlap of five-word shingles.

    Null ids sort last, duplicate rows are reduced to one, and texts without words are always kept.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), SimilarityConfig(shingle_words=5, percent=80)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated substrings of at least 200 bytes and recompute ``n_chars``.

    Documents that lose all their text, such as long duplicate rows, are dropped. Null, empty and short texts are
    unchanged.
    """
    has_repeats = F.size("repeats") > 0
    kept_text = F.col("kept_text")
    n_chars = F.when(has_repeats, F.length(kept_text)).otherwise(F.col("doc.n_chars"))
    doc = F.col("doc").withField("text", kept_text).withField("n_chars", n_chars)
    is_fully_duplicated = F.exists(
        "repeats", lambda span: span["end"] - span["start"] == F.octet_length("text")
    )
    annotated_df = find_repeats(
        _nest_doc_columns(ensure_min_partitions(docs)), min_bytes=200
    )
    return (
        annotated_df.filter(~is_fully_duplicated)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments and pack them into full context windows that match the corpus's source mix.

    A null or empty text yields only the end-of-document token. Rows with a null source share a queue, and duplicate
    rows are all packed.
    """
    return pack_documents(
        ensure_min_partitions(docs),
        get_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT_ID,
        CONTEXT_TOKENS,
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's ``documents`` and return the packed segments. Empty input yields no rows."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, last_stage) = STAGES
    with temporary_steps(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir)).rows
        return write_persistent_step(last_stage(spark, docs, sf_dir)).rows
