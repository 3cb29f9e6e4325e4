"""Sequence packing with deficit round-robin, so that every training window has the same source mixture.

Each source is a token queue. In each round, a queue is credited with its share of a window, emits as many whole packets
as its credit covers, and carries the remainder, the *deficit*, into the next round (Shreedhar and Varghese, "Efficient
Fair Queuing Using Deficit Round Robin", 1996). The output stream is split into windows, so only the last is partial.

A queue's credit in any round can be computed from the queue sizes alone. Each task therefore starts with the exact
deficits left by all earlier rounds, and the result matches a sequential run regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.batches import (
    Columns,
    map_slices,
    sanitize_text,
    with_computed_columns,
)
from martline.llm.bpe import BpeEncoder
from martline.llm.ragged import Ragged, ragged_indices, lengths_to_offsets, is_run_start
from martline.llm.steps import write_persistent_step

# Credit is a fixed-point integer so that all tasks compute identical values. At this scale, 64 bits hold 10**14 tokens.
UNITS_PER_TOKEN = 1 << 16

_SLICES_PER_PARTITION = 8


class RoundRobinSchedule:
    """Deficit round-robin schedule for queues with the given ``sizes`` in tokens. A round emits about one ``window``.

    When a queue is exhausted, a new *phase* starts and its quantum is redistributed to the others by ``weights``.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int, packet: int
    ) -> None:
        self.window = window
        self._packet = packet
        self._sizes = np.array(sizes, np.int64)
        cost = self._price(self._sizes)
        phases = []
        first_round = 0
        credit = np.zeros(len(sizes), np.int64)
        while (is_active := credit < cost).any():
            shares = np.where(is_active, weights, 0.0)
            quanta = np.ceil(shares / shares.sum() * window * UNITS_PER_TOKEN).astype(
                np.int64
            )
            phases.append((first_round, credit, quanta))
            num_rounds = (-((credit - cost)[is_active] // quanta[is_active])).min()
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        self._first_rounds, self._credits, self._quanta = (
            np.array([phase[i] for phase in phases]) for i in range(3)
        )

    def _price(self, num_tokens: np.ndarray) -> np.ndarray:
        """Return the credit required to emit ``num_tokens``, rounded up to whole packets."""
        return -(-num_tokens // self._packet) * self._packet * UNITS_PER_TOKEN

    def _round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given position."""
        cost = self._price(positions + 1)
        phases = sum(credit[queues] < cost for credit in self._credits) - 1
        return (
            self._first_rounds[phases]
            + (cost - self._credits[phases, queues] - 1) // self._quanta[phases, queues]
        )

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue ranges into turns and return their range indices, lengths and output positions, in order."""
        # No turn is shorter than the stride, so probing at each stride and at a range's last token finds every turn.
        strides = (
            np.maximum(1, self._quanta[0] // (self._packet * UNITS_PER_TOKEN))
            * self._packet
        )[queues]
        row_idx, probes = ragged_indices((ends - starts) // strides + 2)
        rounds = self._round_of(
            queues[row_idx],
            np.minimum(starts[row_idx] + probes * strides[row_idx], ends[row_idx] - 1),
        )
        is_new_turn = is_run_start(row_idx, rounds)
        row_idx = row_idx[is_new_turn]
        rounds = rounds[is_new_turn]

        queues = queues[row_idx]
        starts = starts[row_idx]
        ends = ends[row_idx]
        phases = np.searchsorted(self._first_rounds, rounds, "right") - 1
        elapsed, (lengths, positions) = rounds - self._first_rounds[phases], np.zeros(
            (2, len(rounds)), np.int64
        )
        for queue, size in enumerate(self._sizes):
            credits = (
                self._credits[phases, queue]
                + np.stack([elapsed, elapsed + 1]) * self._quanta[phases, queue]
            )
            sent_before, sent_after = np.minimum(
                size, credits // (self._packet * UNITS_PER_TOKEN) * self._packet
            )
            turn_starts = np.maximum(sent_before, starts)
            lengths += (queue == queues) * (np.minimum(sent_after, ends) - turn_starts)
            positions += np.select(
                [queue < queues, queue == queues],
                [sent_after, turn_starts],
                sent_before,
            )
        return row_idx, lengths, positions


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2_048,
    shares: Mapping[str, float] | None = None,
    packet: int = 16,
    max_queues: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into pieces that fill windows without gaps.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` within the document, ``length``, the
    window's ``sequence_id``, ``offset`` within the window, and ``ids`` as little-endian 32-bit integers.

    ``shares`` maps sources to their target share of each window. Unlisted sources use their share of the corpus, and
    shares are normalized to sum to 1. No token is dropped or duplicated, so an upweighted source is exhausted early.
    Each turn emits a multiple of ``packet`` tokens: larger packets give longer pieces, but windows deviate more from
    the target mixture. Up to ``max_queues`` sources get a dedicated queue (those in ``shares`` first, then the
    largest), and the rest share one with the null source. Each queue is ordered by a hash of ``seed`` and the
    document id, with the tokens as a tiebreaker.

    A null or empty text yields only the end id, and a long text spans multiple windows. Every row is packed, including
    those with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    shares = dict(shares or {})
    if min(window, packet, max_queues, *shares.values()) <= 0:
        raise ValueError(
            "The window, the packet, the number of queues and all shares must be positive"
        )
    encoder = BpeEncoder(tokenizer_path)
    id_type = np.min_scalar_type(max(encoder.id_count - 1, end_id))
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(texts: pa.Array) -> Columns:
        ids = broadcast_encoder.value.encode(texts)
        ids = Ragged(ids.values.astype(id_type), ids.offsets).ended_with(end_id)
        return [ids.lengths, ids.to_binary()]

    df = documents.select(
        id_column, F.col(source_column).cast("string"), text_column
    ).toDF("doc_id", "source", "text")
    df = with_computed_columns(
        df, sanitize_text("text"), tokenize, "doc_tokens bigint, ids binary"
    ).drop("text")
    tokenized = write_persistent_step(df, tokens=F.zeroifnull(F.sum("doc_tokens")))

    queue_sizes, total_tokens = (
        _count_queue_tokens(tokenized.rows, list(shares), max_queues),
        tokenized.totals["tokens"],
    )
    queue_sizes = {None: total_tokens - sum(queue_sizes.values()), **queue_sizes}
    weights = [
        shares.get(source, size / max(1, total_tokens))
        for source, size in queue_sizes.items()
    ]
    schedule = RoundRobinSchedule(list(queue_sizes.values()), weights, window, packet)
    queue_id = F.zeroifnull(
        F.array_position(
            F.lit(list(queue_sizes)[1:]).cast("array<string>"), F.col("source")
        )
    )

    queued = _with_token_offsets(tokenized.rows.withColumn("queue", queue_id), seed)
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in ("doc_tokens", "start", "length", "sequence_id", "offset")
    )
    schema = f"doc_id {df.schema['doc_id'].dataType.simpleString()}, source string, {bigint_fields}, ids binary"
    return map_slices(
        queued, partial(_split_into_pieces, schedule, id_type), schema, sized_by="ids"
    )


def assemble_windows(pieces: DataFrame, pad_id: int, window: int = 2_048) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to the window size and their ``piece_offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
    )
    windows = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return windows.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _count_queue_tokens(
    tokenized: DataFrame, priority_sources: list[str], max_queues: int
) -> dict[str, int]:
    """Return the token count of each source that gets a dedicated queue, sorted by source name."""
    totals = (
        tokenized.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    top_sources = totals.orderBy(
        F.col("source").isin(priority_sources).desc(), F.desc("tokens"), "source"
    ).limit(max_queues)
    return dict(sorted(top_sources.collect()))


def _with_token_offsets(tokenized: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, the token offset of each document within its queue.

    Each queue is bucketed into slices by the leading hash bits, which spreads a large source across all tasks. The
    join and the window function use the same keys, so the tokens are shuffled only once.
    """
    num_slices = _SLICES_PER_PARTITION * int(
        tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "doc_tokens")
    sliced = tokenized.withColumn(
        "slice", F.shiftright(sort_hash, 64 - num_slices.bit_length())
    )
    preceding_slices = (
        Window.partitionBy("queue")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sliced.groupBy("queue", "slice").agg(F.sum("doc_tokens").alias("tokens"))
    slice_offsets = totals.select(
        "queue",
        "slice",
        F.zeroifnull(F.sum("tokens").over(preceding_slices)).alias("first"),
    )
    slice_window = Window.partitionBy("queue", "slice").orderBy(
        sort_hash, "doc_id", "source", "ids"
    )
    offset_in_slice = F.zeroifnull(
        F.sum("doc_tokens").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    joined = sliced.join(slice_offsets.hint("shuffle_hash"), ["queue", "slice"])
    return joined.select(
        "doc_id",
        "source",
        "ids",
        "queue",
        (F.col("first") + offset_in_slice).alias("place"),
    )


def _split_into_pieces(
    schedule: RoundRobinSchedule, id_type: np.dtype, batch: pa.RecordBatch
) -> Iterator[Columns]:
    data, byte_offsets = Ragged.of_bytes(batch["ids"])
    ids = Ragged(data.view(id_type), byte_offsets // id_type.itemsize)
    queue_offsets = batch["place"].to_numpy()
    row_idx, lengths, positions = schedule.turns(
        batch["queue"].to_numpy(), queue_offsets, queue_offsets + ids.lengths
    )

    window = schedule.window
    ends = positions + lengths
    turn_idx, part_idx = ragged_indices((ends - 1) // window - positions // window + 1)
    sequence_ids = positions[turn_idx] // window + part_idx
    offsets = np.maximum(0, positions[turn_idx] - sequence_ids * window)
    row_idx = row_idx[turn_idx]
    lengths = np.minimum(window, ends[turn_idx] - sequence_ids * window) - offsets

    pieces = Ragged(ids.values.astype("<u4"), lengths_to_offsets(lengths))
    starts = pieces.offsets[:-1] - ids.offsets[row_idx]
    doc_columns = [
        batch["doc_id"].take(row_idx),
        batch["source"].take(row_idx),
        ids.lengths[row_idx],
    ]
    yield [*doc_columns, starts, lengths, sequence_ids, offsets, pieces.to_binary()]
