"""URL filtering against allowlists and blocklists of any size, using memory-mapped arrays of sorted digests.

Spark hashes and sorts the rules into *segments* of bounded size. Each node fetches these files once, and all its
workers memory-map the same copy. Keys are looked up in batches by binary search over the 64-bit xxhash digests, and
each hit is verified against the stored string. Pages are never shuffled, so a hot host causes no skew.
If the index exceeds ``MAX_INDEX_BYTES``, it is joined with the addresses instead of being distributed to every node.

There are two kinds of keys. ``host#path`` identifies a rule. ``host`` alone maps to the lengths of that host's rule
paths, so only URL path prefixes of those lengths need to be looked up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martline.llm.batches import (
    Columns,
    temp_column_name,
    write_shared_file,
    sanitize_text,
    with_computed_columns,
)
from martline.llm.ragged import Ragged, is_run_start
from martline.llm.steps import write_persistent_step, temporary_steps
from martline.operators.keyed import lookup_join

ALLOW, BLOCK = "allow", "block"

# Maximum index size to memory-map on each node: about 35 million hosts with one rule each.
MAX_INDEX_BYTES = 4 << 30
SEGMENT_BYTES = 64 << 20
_BYTES_PER_ENTRY = 32

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def find_keys(
    entries: pa.RecordBatch, keys: pa.Array, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matched ``keys`` and their rows in ``entries``, which must be sorted by ``digest``."""
    stored_digests = entries["digest"].to_numpy()
    pending = np.arange(len(keys))
    row_idx = np.searchsorted(stored_digests, digests)
    matched_rows = np.full(len(keys), -1)
    while len(pending) and len(stored_digests):
        is_hit = (row_idx < len(stored_digests)) & (
            stored_digests.take(row_idx, mode="clip") == digests[pending]
        )
        pending = pending[is_hit]
        row_idx = row_idx[is_hit]
        is_equal = pc.equal(entries["key"].take(row_idx), keys.take(pending)).to_numpy(
            zero_copy_only=False
        )
        matched_rows[pending[is_equal]] = row_idx[is_equal]
        pending = pending[~is_equal]
        row_idx = row_idx[~is_equal] + 1
    return np.flatnonzero(matched_rows >= 0), matched_rows[matched_rows >= 0]


class RuleIndex:
    """An index of rules with columns ``host``, ``path`` and ``verdict`` (allow or block), sent to executors as files.

    A null path is treated as empty and matches every URL on the host. Rules are ignored if the host is null, empty or
    contains ``#``, or if they have any other verdict. Extra columns are ignored. If a rule is listed with both
    verdicts, block takes precedence.
    """

    def __init__(self, rules: DataFrame) -> None:
        spark = rules.sparkSession
        host = _ascii_lower(sanitize_text("host"))
        valid_df = rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (host != "") & ~host.contains("#")
        )
        deduplicated_df = valid_df.groupBy(
            host.alias("host"), sanitize_text("path").alias("path")
        ).agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        hosts_df = deduplicated_df.groupBy(F.col("host").alias("key")).agg(
            F.collect_set(F.length("path")).alias("path_lengths")
        )
        entries_df = deduplicated_df.selectExpr(
            "concat(host, '#', path) AS key", "blocks"
        ).unionByName(hosts_df, True)
        total_bytes = F.sum(F.octet_length("key") + _BYTES_PER_ENTRY)
        max_labels = F.max(F.size(F.split("key", "[.]")))

        with temporary_steps(spark) as step:
            hashed = step(
                entries_df.withColumn("digest", F.xxhash64("key")),
                size=total_bytes,
                labels=max_labels,
            )
            self._max_labels = hashed.totals["labels"] or 0
            index_bytes = hashed.totals["size"] or 0
            fits_in_memory = index_bytes <= MAX_INDEX_BYTES
            self._files = (
                _distribute_segments(hashed.rows, 1 + index_bytes // SEGMENT_BYTES)
                if fits_in_memory
                else []
            )
            self._unshared = (
                None if fits_in_memory else write_persistent_step(hashed.rows).rows
            )

    def with_decision(self, df: DataFrame, name: str) -> DataFrame:
        """Add the struct ``name``: the longest ``rule`` matching ``host`` and ``path``, and whether it ``blocks``."""
        if self._unshared is not None:
            decisions_df = _join_rules(
                df.select("host", "path").distinct(), self._unshared, self._max_labels
            )
            return lookup_join(
                df, decisions_df.toDF("host", "path", name), ["host", "path"]
            )
        address = F.concat_ws("#", "host", "path")
        return with_computed_columns(
            df,
            address,
            self._longest_rules,
            f"{name} struct<rule: string, blocks: boolean>",
        )

    def _longest_rules(self, addresses: pa.Array) -> Columns:
        """Return the longest matching rule for each ``host#path`` and whether it blocks, or nulls if none matches."""
        encoded = addresses.dictionary_encode()
        hosts, paths = zip(
            *(address.split("#") for address in encoded.dictionary.to_pylist())
        )
        domains = [
            (i, domain)
            for i, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        domain_idx, entries = self._find([domain for _, domain in domains])

        lengths = Ragged.of_lists(entries["path_lengths"])
        candidates = [
            (*domains[j], length)
            for j, length in zip(
                domain_idx[lengths.owners].tolist(), lengths.values.tolist()
            )
        ]
        matched_idx, rules = self._find(
            [f"{domain}#{paths[i][:length]}" for i, domain, length in candidates]
        )

        address_idx = np.array([i for i, _, _ in candidates], int)[matched_idx]
        key_lengths, host_lengths = (
            pc.utf8_length(rules["key"]).to_numpy(),
            pc.find_substring(rules["key"], "#").to_numpy(),
        )
        order = np.lexsort((-host_lengths, -key_lengths, address_idx))
        best_idx = order[is_run_start(address_idx[order])]
        rule_by_address = np.full(len(hosts), -1)
        rule_by_address[address_idx[best_idx]] = best_idx
        best_rules = rules.take(
            pa.array(rule_by_address, mask=rule_by_address < 0).take(encoded.indices)
        )
        rule = pc.replace_substring(best_rules["key"], "#", "", max_replacements=1)
        return [
            pa.StructArray.from_arrays([rule, best_rules["blocks"]], ["rule", "blocks"])
        ]

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, limited to the maximum label count of any rule."""
        labels = host.rsplit(".", self._max_labels)
        return [
            ".".join(labels[-count:])
            for count in range(1, 1 + min(len(labels), self._max_labels))
        ]

    def _find(self, keys: Sequence[str]) -> tuple[np.ndarray, pa.RecordBatch]:
        """Look up ``keys`` and return the indices of those found, along with their entries."""
        digests = np.fromiter(
            map(partial(xxh64_intdigest, seed=_SEED), keys), np.uint64, len(keys)
        ).view(np.int64)
        key_array = pa.array(keys, pa.string())
        key_idx = []
        entries = []
        for segment_id, filename in enumerate(self._files):
            segment = pa.ipc.open_file(
                pa.memory_map(SparkFiles.get(filename))
            ).get_batch(0)
            segment_key_idx = np.flatnonzero(digests % len(self._files) == segment_id)
            matched_idx, row_idx = find_keys(
                segment, key_array.take(segment_key_idx), digests[segment_key_idx]
            )
            key_idx.append(segment_key_idx[matched_idx])
            entries.append(segment.take(row_idx))
        return np.concatenate(key_idx), pa.concat_batches(entries)


def _join_rules(
    addresses_df: DataFrame, entries_df: DataFrame, max_labels: int
) -> DataFrame:
    """Run the host and rule lookups as joins.

    Each host is looked up once, and only hosts that have rules are joined back to their addresses.
    """
    domains = F.expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    hosts_df = (
        addresses_df.select("host").distinct().withColumn("key", F.explode(domains))
    )
    matched_hosts_df = lookup_join(
        hosts_df, entries_df.select("key", "path_lengths"), ["key"], "inner"
    ).withColumnRenamed("key", "domain")
    prefixes_df = lookup_join(
        addresses_df, matched_hosts_df, ["host"], "inner"
    ).withColumn("path_length", F.explode("path_lengths"))
    candidates_df = prefixes_df.selectExpr(
        "host", "path", "domain", "concat(domain, '#', left(path, path_length)) AS key"
    )
    decision = F.expr(
        "struct(concat(domain, substring_index(key, '#', -1)) AS rule, blocks)"
    )
    matches_df = lookup_join(
        candidates_df, entries_df.select("key", "blocks"), ["key"], "inner"
    )
    return matches_df.groupBy("host", "path").agg(
        F.max_by(decision, F.struct(F.length("key"), F.length("domain")))
    )


def _distribute_segments(entries_df: DataFrame, num_segments: int) -> list[str]:
    """Hash-partition the entries into sorted segment files, distribute them to every node and return their names."""
    spark, filenames = entries_df.sparkSession, []
    for segment_id in range(num_segments):
        segment = (
            entries_df.filter(F.pmod("digest", num_segments) == segment_id)
            .orderBy("digest")
            .toArrow()
        )
        path = write_shared_file(spark, _to_arrow_bytes(segment), ".arrow")
        spark.sparkContext.addFile(path)
        filenames.append(path.rpartition("/")[2])
    return filenames


def _to_arrow_bytes(table: pa.Table) -> bytes:
    """Serialise the table as a single-batch Arrow file, allowing zero-copy column access when memory-mapped."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_batch(
            pa.record_batch(
                [column.combine_chunks() for column in table.columns],
                schema=table.schema,
            )
        )
    return sink.getvalue().to_pybytes()


def classify_urls(
    pages: DataFrame, rules: RuleIndex, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (host and path concatenated, or null) and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to the next ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule wins, with ties broken by the longer host. If no rule matches, the verdict is ``default``.

    A URL that is null, empty or missing ``://`` has an empty host and path. URLs are never truncated, duplicate rows
    get the same verdict, and empty input produces empty output. Other columns are preserved, except that existing
    columns with the four output names are replaced.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    decision_column = temp_column_name("decision")
    rule = F.col(decision_column)["rule"]
    is_blocked = F.col(decision_column)["blocks"]
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return (
        rules.with_decision(parsed_df, decision_column)
        .withColumns({"rule": rule, "verdict": verdict})
        .drop(decision_column)
    )
