"""Tests for Hilbert curve coverage and adjacency, shard balance and file skipping."""

from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martline.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = list("wxyz")[:dimensions]
    cells = list(product(range(2**bits), repeat=dimensions))
    grid_df = (
        spark.createDataFrame(cells, axes)
        .coalesce(1)
        .withColumn("cell", F.array(*axes))
    )
    curve = sorted(
        (row.place, row.cell)
        for row in with_hilbert_index(grid_df, axes, bits, "place").collect()
    )
    assert [index for index, _ in curve] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev, curr)) == 1
        for (_, prev), (_, curr) in pairwise(curve)
    )


def group_by_shard(sharded_df):
    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )
    return shards


def test_shards_are_balanced_with_edge_cases_skew_and_column_name_collisions(
    spark, small_slices
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(seed, 20 + seed) for seed in range(189)),
        *[random_prose(0, 300)] * 100,
    ]
    ids = [None, *range(199), *[7] * 100]
    langs = [*["en", None, "it's \\", "de"] * 50, *["en"] * 100]
    df = documents(spark, texts, ids, langs).withColumns(
        dict.fromkeys(["row", "size", "a.b", "slot"], F.lit("x"))
    )
    sharded_df = assign_shards(
        df, ["source", "lang", "n_chars"], F.length("text"), shards=4, ties=["doc_id"]
    )
    assert sharded_df.columns == [*df.columns, "curve_index", "shard"]
    shards = group_by_shard(sharded_df)
    shard_sizes = [
        sum(row.n_chars for row in shards[shard_id]) for shard_id in range(4)
    ]
    assert sum(map(len, shards.values())) == len(texts)
    assert all(
        abs(size - sum(shard_sizes) / 4) <= len(EDGE_CASE_TEXTS[-1])
        for size in shard_sizes
    )


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(4_099).selectExpr(
        "id", "id % 64 AS x", "date'2026-01-01' + int(id div 64) AS y"
    )
    sharded_df = assign_shards(df, ["x", "y"], F.lit(1), shards=8, ties=["id"])
    assert {len(shard) for shard in group_by_shard(sharded_df).values()} == {512, 513}

    write_shards(sharded_df, str(tmp_path / "shards"), files=32)
    files = [
        pq.read_table(path).to_pydict()
        for path in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    for column, value in (
        df.filter("id = 1300").select("x", "y").first().asDict().items()
    ):
        assert (
            sum(min(file[column]) <= value <= max(file[column]) for file in files)
            <= len(files) / 3
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            documents(spark, []), ["lang"], "n_chars", shards=8, ties=[]
        ).collect()
        == []
    )
