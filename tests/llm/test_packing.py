"""Tests that compare sequence packing with a deficit round-robin simulation and the tokenizers library."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martline.llm.packing import (
    UNITS_PER_TOKEN,
    RoundRobinSchedule,
    assemble_windows,
    pack_documents,
)
from martline.llm.queries import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def simulate_deficit_round_robin(sizes, weights, window_size, packet_size):
    """Run deficit round-robin sequentially and return the queue index of each token in output order."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    schedule = []
    while any(remaining):
        active_weights = np.where(remaining, weights, 0.0)
        for queue, quantum in enumerate(
            np.ceil(
                active_weights / active_weights.sum() * window_size * UNITS_PER_TOKEN
            )
        ):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= packet_size * UNITS_PER_TOKEN:
                deficits[queue] -= packet_size * UNITS_PER_TOKEN
                schedule += [queue] * min(packet_size, remaining[queue])
                remaining[queue] -= min(packet_size, remaining[queue])
    return schedule


@pytest.mark.parametrize("seed", range(25))
def test_schedule_matches_sequential_simulation_for_arbitrary_ranges(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 50, 777, 2_000]) for _ in range(4)] + [300]
    weights = [rng.choice([0.002, 0.3, 1, 5]) for _ in sizes]
    packet_size = rng.choice([1, 3, 16, 100])
    splits = [
        sorted({0, size, *(rng.randint(0, size) for _ in range(5))}) for size in sizes
    ]
    queues, starts, ends = np.array(
        [
            (i, *pair)
            for i, bounds in enumerate(splits)
            for pair in zip(bounds, bounds[1:])
        ]
    ).T

    range_indices, lengths, offsets = RoundRobinSchedule(
        sizes, weights, 64, packet_size
    ).turns(queues, starts, ends)
    schedule = [None] * sum(sizes)
    for queue, length, offset in zip(queues[range_indices], lengths, offsets):
        schedule[offset : offset + length] = [queue] * length
    assert schedule == simulate_deficit_round_robin(sizes, weights, 64, packet_size)
    assert lengths.min() > 0


def windows_of(pieces):
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == len(windows[piece.sequence_id])
        windows[piece.sequence_id] += [piece.source] * piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


def test_packs_each_token_once_and_fills_all_but_last_window(spark, path):
    texts = [*EDGE_CASE_TEXTS, random_prose(0, 30_000), "no id", "twice", "twice"]
    doc_ids = [*range(len(texts) - 3), None, 99, 99]
    sources = ["a", "b", "c", None, "a"] * 3
    df = documents(spark, texts, doc_ids, sources=sources).withColumns(
        {name: F.lit(1) for name in ("ids", "queue")}
    )
    pieces = pack_documents(df, path, end_id=1, max_queues=2).collect()

    tokenizer = Tokenizer.from_file(path)
    tokens = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    expected = Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in zip(doc_ids, tokens)
        for token in enumerate(ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    assert {len(window) for window in windows_of(pieces)[:-1]} == {2_048}


def test_windows_match_target_mixture_regardless_of_partitioning(spark, path):
    df = documents(
        spark,
        [random_prose(seed, 80) for seed in range(150)],
        sources=["a", "b", "c"] * 50,
    )
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    baseline, repartitioned = (
        pack_documents(df.repartition(n), path, 1, 256, weights, packet=1).collect()
        for n in (1, 5)
    )
    assert sorted(baseline) == sorted(repartitioned)

    windows = windows_of(baseline)
    all_source_windows = [window for window in windows if "a" in window][:-1]
    for source, weight in weights.items():
        assert all(
            abs(window.count(source) - weight * 256) <= 3
            for window in all_source_windows
        )
        assert (
            abs(
                sum(
                    window.count(source) - weight * 256 for window in all_source_windows
                )
            )
            <= 3
        )
    assert abs(windows[len(all_source_windows) + 2].count("b") - 0.6 * 256) <= 3


def test_pieces_are_assembled_into_padded_windows(spark, path):
    text = "one two three four five six"
    pieces_df = pack_documents(documents(spark, [text]), path, end_id=1, window=4)
    windows = (
        assemble_windows(pieces_df, pad_id=9, window=4).orderBy("sequence_id").collect()
    )
    expected_ids = [*Tokenizer.from_file(path).encode(text).ids, 1, 9]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in windows] == [
        expected_ids[:4],
        expected_ids[4:],
    ]
    assert [row.piece_offsets for row in windows] == [[0], [0]]


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(documents(spark, []), path, end_id=1).collect() == []
