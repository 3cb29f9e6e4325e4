"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Exact duplicates are treated as one text. Texts whose signatures match in a band share a *bucket*, and each bucket is
assigned to the *neighbourhood* of its most connected text, the *hub*. This groups the many buckets of one cluster of
near duplicates. Each neighbourhood is verified in *tiles* of bounded size, which emit spanning edges, not all pairs:

1. Each block of a neighbourhood forms a tile together with the hub. This resolves all small neighbourhoods and
   connects nearly all of a large cluster in linear time.
2. A neighbourhood is *fragmented* if much of it is still outside its largest component, as with pages that share a
   template and little else. Counting the shingles exclusive to each component prunes such texts in linear time.
3. The remaining texts outside the largest component are compared with the whole neighbourhood, block by block. Two
   texts that share a bucket therefore stay in separate components only if they are provably below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.batches import (
    Columns,
    fingerprint,
    map_groups,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from martline.llm.components import EDGE_SCHEMA, find_component_roots
from martline.llm.ragged import Ragged
from martline.llm.shingles import Shingles, circulant_minhash, mixed, cluster_by_jaccard
from martline.llm.steps import Step, write_persistent_step, temporary_steps
from martline.operators.keyed import broadcast_if_small, lookup_join

# Each text takes up at least 1 / _MAX_BLOCK_TEXTS of a block, which bounds the number of texts per tile.
_MAX_BLOCK_TEXTS = 1_024

# With more blocks than this outside the largest component, counting shingles is cheaper than comparing the blocks.
_MAX_OUTER_BLOCKS = 3

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by default 5 in a
    million at exactly 0.8, and less than 1 in 100 million at 0.85 or above. ``block_shingles`` sets the block size and
    only affects how the work is partitioned.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 0
    block_shingles: int = 400_000


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component, including its own) and ``kept`` (whether its id equals ``component_id``).

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Duplicate rows are
    treated as copies and each gets an output row. Null ids sort last, so ``component_id`` is null only if the
    component has no other id. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(documents, similarity, id_column, text).select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.col("keeper.id").alias("component_id"),
        F.equal_null("id", "keeper.id").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns regardless of name.

    The row with the smallest id is kept. Ties are broken by text hash, and exact duplicates are reduced to one row.
    Rows with no words are always kept.
    """
    join_keys = [temp_column_name("key"), temp_column_name("id")]
    is_canonical = F.equal_null("id", "keeper.id") & (
        F.col("key") == F.col("keeper.key")
    )
    non_empty = _assign_duplicate_groups(documents, similarity, id_column, text).filter(
        "n_shingles > 0"
    )
    counts = (
        non_empty.groupBy("key", "id", is_canonical.alias("is_keeper"))
        .count()
        .filter("count > 1 OR NOT is_keeper")
    )
    duplicates = write_persistent_step(counts, keepers=F.count_if("is_keeper"))

    def build_lookup(df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            df.select("key", "id").toDF(*join_keys), duplicates.count
        )

    keyed = documents.withColumns(
        dict(zip(join_keys, [fingerprint(sanitize_text(text)), F.col(id_column)]))
    )
    deduplicated = lookup_join(
        keyed, build_lookup(duplicates.rows), join_keys, "left_anti"
    )
    if duplicates.totals["keepers"]:
        canonical_copies = lookup_join(
            keyed,
            build_lookup(duplicates.rows.filter("is_keeper")),
            join_keys,
            "left_semi",
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates(join_keys))
    return deduplicated.drop(*join_keys)


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``id``, text ``key``, ``n_shingles`` and ``keeper`` (its group's canonical id and key)."""
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.withColumn("key", fingerprint("text"))
    with temporary_steps(documents.sparkSession) as step:
        schema = "n_shingles bigint, buckets array<bigint>"
        sketched = with_computed_columns(
            texts,
            F.col("text"),
            partial(_compute_sketches, similarity),
            schema,
            _SLICE_BYTES,
        )
        sketches = step(sketched.drop("text")).rows
        members = _build_candidate_neighbourhoods(
            sketches.filter("n_shingles > 0"), step
        )
        roots = _find_connected_components(members, texts.drop("id"), similarity, step)

        sort_key = F.struct(F.isnull("id").alias("has_no_id"), "id", "key")
        with_roots = _with_roots(sketches.drop("buckets"), roots)
        grouped = lookup_join(
            with_roots,
            with_roots.groupBy("root").agg(F.min(sort_key).alias("keeper")),
            ["root"],
        )
        canonical = F.when(F.col("n_shingles") > 0, F.col("keeper")).otherwise(sort_key)
        return write_persistent_step(
            grouped.select("id", "key", "n_shingles", canonical.alias("keeper"))
        ).rows


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    shingles = Shingles(texts, similarity.shingle_words)
    bands = similarity.bands
    signatures = circulant_minhash(
        shingles.items(), bands * similarity.band_rows, similarity.seed
    )
    band_rows = signatures.reshape(len(texts), bands, -1).transpose(2, 0, 1)
    buckets = reduce(
        mixed, band_rows, np.arange(bands, dtype=np.uint64) << np.uint64(32)
    )
    bucket_lists = Ragged(
        buckets.ravel().view(np.int64), np.arange(len(texts) + 1) * bands
    ).to_lists()
    return [shingles.sets().lengths, bucket_lists]


def _build_candidate_neighbourhoods(sketches: DataFrame, step: Step) -> DataFrame:
    """Return ``(hub, key, n_shingles)`` rows such that any two texts that share a bucket also share a hub."""
    entries = sketches.select("key", "n_shingles", F.explode("buckets").alias("bucket"))
    has_multiple_keys = F.min(F.xxhash64("key")) < F.max(F.xxhash64("key"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.when(has_multiple_keys, F.count("*")).alias("size"))
        .dropna()
    )
    candidates = (
        lookup_join(entries, bucket_sizes.hint("shuffle_hash"), ["bucket"], "inner")
        .groupBy("key", "n_shingles")
        .agg(F.sum("size").alias("reach"), F.collect_set("bucket").alias("buckets"))
    )
    bucket_members = step(candidates).rows.withColumn("bucket", F.explode("buckets"))
    hubs = bucket_members.groupBy("bucket").agg(
        F.max(F.struct("reach", "key"))["key"].alias("hub")
    )
    return (
        lookup_join(bucket_members, hubs, ["bucket"], "inner")
        .select("hub", "key", "n_shingles")
        .distinct()
    )


def _find_connected_components(
    neighbourhoods: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    step: Step,
) -> DataFrame:
    """Return a ``(node, root)`` row for each key that is connected to a smaller key."""
    weight = F.greatest(
        F.col("n_shingles") / similarity.block_shingles, F.lit(1 / _MAX_BLOCK_TEXTS)
    )
    members = step(
        neighbourhoods.withColumn("weight", F.ceil(weight * _MAX_BLOCK_TEXTS))
    )
    keys = broadcast_if_small(members.rows.select("key"), members.count)
    candidates = step(lookup_join(texts, keys, ["key"], "left_semi").distinct()).rows
    sizes = step(
        members.rows.groupBy("hub").agg(_count_blocks(F.lit(True)).alias("blocks")),
        most=F.max("blocks"),
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = lookup_join(tiles, candidates, ["key"], "inner")
        return map_groups(
            tile_texts,
            ["hub", "low", "high"],
            partial(_verify_candidates, similarity),
            EDGE_SCHEMA,
            "text",
            _SLICE_BYTES,
        )

    roots = find_component_roots(
        find_edges(
            _assign_diagonal_tiles(lookup_join(members.rows, sizes.rows, ["hub"]))
        ),
        step,
    )
    if (sizes.totals["most"] or 0) <= 1:
        return roots
    multi_block_members = lookup_join(
        members.rows,
        sizes.rows.filter("blocks > 1").select("hub"),
        ["hub"],
        "left_semi",
    )
    unresolved = step(_with_roots(multi_block_members, roots)).rows
    fragmented = step(
        _count_blocks_by_side(_with_outside_flag(unresolved))
        .filter(F.col("outer") > _MAX_OUTER_BLOCKS)
        .select("hub")
    )
    if fragmented.count:
        to_filter, others = (
            lookup_join(unresolved, fragmented.rows, ["hub"], how)
            for how in ("left_semi", "left_anti")
        )
        unresolved = step(
            others.union(
                filter_candidate_members(to_filter, candidates, similarity, step)
            )
        ).rows
    return find_component_roots(
        find_edges(_assign_outer_tiles(unresolved)).union(roots), step
    )


def filter_candidate_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, step: Step
) -> DataFrame:
    """Keep the ``members`` (hub, key, root, n_shingles) that could match one with the same hub and a different root.

    A shingle is *private* if it occurs in only one component. For two texts in different components, the private
    shingles of both are in the union but not the intersection, which gives an upper bound on their similarity. Hash
    collisions can only lower the private count, so the bound never prunes a true match.
    """
    with_roots = lookup_join(
        texts, members.select("key", "root").distinct(), ["key"], "inner"
    )
    hashed = with_computed_columns(
        with_roots,
        F.col("text"),
        partial(_hash_shingles, similarity),
        "hashes array<bigint>",
        _SLICE_BYTES,
    )
    entries = hashed.selectExpr(
        "key",
        "xxhash64(root) AS component",
        "explode(array_distinct(hashes)) AS shingle",
    )
    shingle_flags = entries.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("are_several")
    )
    shared = step(shingle_flags.filter("are_several").select("shingle"))
    private = lookup_join(
        entries, broadcast_if_small(shared.rows, shared.count), ["shingle"], "left_anti"
    )

    private_counts = private.groupBy("key").agg(F.count("*").alias("private"))
    with_counts = step(
        lookup_join(members, private_counts, ["key"]).fillna({"private": 0})
    ).rows
    min_counts = with_counts.groupBy("hub").agg(F.min("private").alias("fewest"))
    can_meet_threshold = (
        f"100 * (n_shingles - private) >= {similarity.percent} * (n_shingles + fewest)"
    )
    return (
        lookup_join(with_counts, min_counts, ["hub"])
        .filter(can_meet_threshold)
        .select(*members.columns)
    )


def _hash_shingles(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    return [Shingles(texts, similarity.shingle_words).hashes().to_lists()]


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots.toDF("key", "root"), ["key"]).withColumn(
        "root", F.coalesce("root", "key")
    )


def _count_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members that satisfy ``condition``."""
    weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
    return F.least(F.ceil(weight / _MAX_BLOCK_TEXTS), F.count_if(condition))


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its block's diagonal tile, and replicate the hub to every diagonal tile.

    A tile is identified by its ``low`` and ``high`` block, which are equal on the diagonal.
    """
    blocks = "if(key = hub, sequence(0, blocks - 1), array(pmod(xxhash64(hub, key), blocks)))"
    return members.selectExpr("hub", "key", f"explode({blocks}) AS low").withColumn(
        "high", F.col("low")
    )


def _with_outside_flag(members: DataFrame) -> DataFrame:
    """Add ``is_outside``, which is true for members outside the largest component of their neighbourhood."""
    component_sizes = members.groupBy("hub", "root").count()
    largest = component_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    return lookup_join(members, largest, ["hub"]).withColumn(
        "is_outside", F.col("root") != F.col("largest")
    )


def _count_blocks_by_side(flagged: DataFrame) -> DataFrame:
    """Count each neighbourhood's blocks outside (``outer``) and inside (``inner``) its largest component."""
    is_outside = F.col("is_outside")
    return flagged.groupBy("hub").agg(
        _count_blocks(is_outside).alias("outer"),
        _count_blocks(~is_outside).alias("inner"),
    )


def _assign_outer_tiles(members: DataFrame) -> DataFrame:
    """Hash members outside the largest component into the first blocks, and pair each of those with every block."""
    flagged = _with_outside_flag(members)
    block_counts = _count_blocks_by_side(flagged)
    is_outside = F.col("is_outside")
    outer = F.col("outer")
    inner = F.col("inner")
    key_hash = F.xxhash64("key")
    block_id = F.when(is_outside, F.pmod(key_hash, outer)).otherwise(
        outer + F.pmod(key_hash, inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outside, outer + inner).otherwise(outer) - 1
    )
    return (
        lookup_join(flagged, block_counts.filter(outer > 0), ["hub"], "inner")
        .select(
            "hub",
            "key",
            block_id.alias("own"),
            F.explode(paired_blocks).alias("partner"),
        )
        .select(
            "hub",
            "key",
            F.least("own", "partner").alias("low"),
            F.greatest("own", "partner").alias("high"),
        )
    )


def _verify_candidates(
    similarity: SimilarityConfig, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Cluster each tile by exact Jaccard similarity and emit edges from texts to the smallest key in their cluster."""
    shingle_sets = Shingles(tiles["text"], similarity.shingle_words).sets()
    keys = tiles["key"].to_numpy(zero_copy_only=False)
    root_indices = np.arange(len(tiles))
    for start, end in pairwise(offsets):
        rows = start + np.argsort(keys[start:end])
        root_indices[rows] = rows[
            cluster_by_jaccard(shingle_sets.take(rows), similarity.percent)
        ]
    non_roots = np.flatnonzero(root_indices != np.arange(len(tiles)))
    yield [tiles["key"].take(non_roots), tiles["key"].take(root_indices[non_roots])]
