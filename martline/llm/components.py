"""Connected components, using per-partition union-find to do as much work as possible before any distributed pass."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from martline.llm.batches import Columns, map_partitions
from martline.llm.steps import Step
from martline.operators.graph import component_roots

EDGE_SCHEMA = "node binary, other binary"

# A union-find over this many edges takes about 150 MB.
LINKS_PER_TASK = 500_000


def find_component_roots(edges: DataFrame, step: Step) -> DataFrame:
    """Return ``(node, root)`` rows mapping each non-root node to the smallest node in its component.

    ``edges`` must match ``EDGE_SCHEMA``. Each task contracts a bounded partition of the edges into star graphs. If
    there are several partitions, their stars are then merged by the distributed passes of ``component_roots``.
    """
    materialized = step(edges)
    if materialized.count <= LINKS_PER_TASK:
        return step(
            map_partitions(
                materialized.rows.coalesce(1), _contract_to_stars, EDGE_SCHEMA
            )
        ).rows.toDF("node", "root")
    partitioned = materialized.rows.repartitionByRange(
        -(-materialized.count // LINKS_PER_TASK), "other", "node"
    )
    return component_roots(map_partitions(partitioned, _contract_to_stars, EDGE_SCHEMA))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parents: dict[bytes, bytes] = {}

    def find_root(node: bytes) -> bytes:
        while parent := parents.get(node):
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    yield [
        pa.array(list(parents), pa.binary()),
        pa.array(list(map(find_root, parents)), pa.binary()),
    ]
