"""Predefined jobs that run each operator with production settings over a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url) as ``<name>.parquet``. Tokenizer files are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable. Jobs return digests instead of texts and token ids, so that runs are cheap to
compare. The underlying operators return the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.bpe import count_tokens
from martline.llm.language import fit_language_model, identify_languages
from martline.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from martline.llm.packing import pack_documents
from martline.llm.pieces import encode_and_decode
from martline.llm.repeats import find_repeats
from martline.llm.sharding import assign_shards
from martline.llm.steps import write_persistent_step, temporary_steps
from martline.llm.top_k import top_inner_products
from martline.llm.url_filter import ALLOW, BLOCK, RuleIndex, classify_urls
from martline.llm.vantage import build_trees, nearest_neighbours

CONTEXT_TOKENS = 2_048
END_OF_DOCUMENT_ID = 1
NUM_NEIGHBOURS = 5

# Each rule is (verdict, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

_N_BYTES = "CAST(coalesce(octet_length(text), 0) AS bigint)"
_IS_QUERY = "vec_id % 50 = 0"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has more than one partition but fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 1 < df.rdd.getNumPartitions() < parallelism
        else df
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and word-level BPE tokens, and flag documents that exceed the context length."""
    documents = ensure_min_partitions(read_corpus(spark, data_dir))
    counts = count_tokens(
        documents, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    over_limit = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr("doc_id", f"{_N_BYTES} AS n_bytes", "n_tokens", over_limit)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much 200-byte substring deduplication removes from each document, with a digest of the remainder."""
    return find_repeats(
        ensure_min_partitions(read_corpus(spark, data_dir)), min_bytes=200
    ).selectExpr(
        "doc_id",
        f"{_N_BYTES} AS n_bytes",
        "aggregate(repeats, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "CAST(size(repeats) AS bigint) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into windows that match the corpus's source mixture, and return the position of each piece."""
    documents = ensure_min_partitions(read_corpus(spark, data_dir))
    path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        documents, path, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the exact top five others by inner product, quantized to 8 fractional bits."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(_IS_QUERY), vectors, NUM_NEIGHBOURS, scale=256
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged ``held_out`` are excluded from training."""
    documents = ensure_min_partitions(read_corpus(spark, data_dir))
    documents = documents.withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS string)) % 4 = 2")
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    documents = ensure_min_partitions(read_corpus(spark, data_dir))
    path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_and_decode(documents, path, add_end=True).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents, using an 80% similarity threshold on word bigrams."""
    return near_duplicate_groups(
        ensure_min_partitions(read_corpus(spark, data_dir)),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = RuleIndex(
        spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    )
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, search vantage-point trees for its five nearest neighbours by cosine similarity."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    with temporary_steps(spark) as materialize:
        return nearest_neighbours(
            vectors.filter(_IS_QUERY),
            materialize(build_trees(vectors)).rows,
            NUM_NEIGHBOURS,
        )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal byte size, clustered by source, language and size.

    Duplicates within a cell are adjacent.
    """
    derived_columns = (
        f"{_N_BYTES} + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    documents = write_persistent_step(
        read_corpus(spark, data_dir).selectExpr(
            "doc_id", "source", "lang", *derived_columns
        )
    ).rows
    sharded = assign_shards(
        documents,
        ["source", "lang", "size"],
        "size",
        shards=8,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )
