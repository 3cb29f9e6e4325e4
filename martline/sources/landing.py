"""The landing zone: a directory shared by several loads, where producers deliver newline-delimited JSON files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions.clock import to_utc_ntz
from martline.operators.keyed import alias_columns, broadcast_if_small
from martline.operators.merge import VERSION
from martline.operators.ordered import sum_before, with_running_aggregates
from martline.operators.slices import sampled_ordering
from martline.sources.files import FileEntry, Files
from martline.sources.inputs import ALL_FILES_OPTIONS
from martline.sources.scratch import WriteResult

# A file is routed to a load if its entire path relative to the landing zone matches. It may match both patterns.
ORDER_FILES = ".*orders.*[.]json"
ACCOUNT_FILES = ".*accounts.*[.]json"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = "^[^/]*:(//[^/]*)?"

# Producers write in-progress files with a leading dot or, in the case of Spark jobs, under a _temporary directory.
_TEMP_PATH_PATTERN = re.compile(r"(^|/)([.]|_temporary/)")
_HIDDEN_BY_SPARK = re.compile(r"(^|/)_[^/=]*(/|$)")

# A block is an input split: the byte range of one physical file read by a single task.
_BLOCK_KEYS = ["_part_path", "_block_start"]


@dataclass(frozen=True)
class LandingZone:
    """A directory of input files, read recursively. A file's arrival time is its modification time.

    If ``partitioned``, each delivery is laid out as ``landed_at=<time>/file_path=<name>/part-<n>...`` instead. This
    supports producers that write large files in multiple parts, and directory copies, which lose modification times.
    """

    root: str
    partitioned: bool = False

    def files(self, spark: SparkSession) -> DataFrame:
        """List ``file_path``, ``landed_at`` and ``size_bytes`` for all non-temporary files without opening them."""
        reader = spark.read.format("binaryFile").option(
            "recursiveFileLookup", not self.partitioned
        )
        listing_df = reader.schema(self._schema(_LISTING_SCHEMA)).load(self.root)
        parts_df = listing_df.withColumns(self._origin(spark)).select(
            "file_path", "landed_at", "length"
        )
        if not (uris := listing_df.inputFiles()):
            # With no input files, Spark cannot distinguish partition columns from data columns.
            parts_df = parts_df.limit(0)
        if not self.partitioned and (
            skipped := [
                *self.unreadable_files(spark),
                *self._empty_files(listing_df, uris),
            ]
        ):
            landed_at = to_utc_ntz(F.timestamp_millis("modified"))
            parts_df = parts_df.union(
                spark.createDataFrame(skipped).select("name", landed_at, "size")
            )
        aggregates = F.min("landed_at").alias("landed_at"), F.sum("length").alias(
            "size_bytes"
        )
        return parts_df.groupBy("file_path").agg(*aggregates)

    def unreadable_files(self, spark: SparkSession) -> list[FileEntry]:
        """List files that Spark treats as hidden because a file or directory name starts with an underscore."""
        candidates = [] if self.partitioned else Files(spark, self.root).in_names("_*")
        return sorted(
            file
            for file in candidates
            if _HIDDEN_BY_SPARK.search(file.name)
            and not _TEMP_PATH_PATTERN.search(file.name)
        )

    def _empty_files(self, listing_df: DataFrame, uris: list[str]) -> list[FileEntry]:
        """Find zero-byte files, which Spark lists as inputs but returns no rows for."""
        spark = listing_df.sparkSession
        if len(uris) == listing_df.count():
            return []
        uris_df = spark.createDataFrame([(uri,) for uri in uris], "uri string")
        non_empty_files_df = listing_df.select(
            _uri_to_path("_metadata.file_path").alias("path")
        )
        empty_files_df = uris_df.join(
            non_empty_files_df, _uri_to_path("uri") == F.col("path"), "left_anti"
        )
        return [
            Files(spark, self.root).describe(uri) for (uri,) in empty_files_df.collect()
        ]

    def stream(
        self, spark: SparkSession, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream lines from existing and newly arriving files, tagging each line with its source block."""
        reader = spark.readStream.options(
            recursiveFileLookup=not self.partitioned, lineSep="\n", **ALL_FILES_OPTIONS
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return (
            reader.schema(self._schema("line string"))
            .text(self.root)
            .withColumns(self._origin(spark))
            .selectExpr(
                "*",
                "_metadata.file_path AS _part_path",
                "_metadata.file_block_start AS _block_start",
            )
        )

    def _schema(self, data_schema: str) -> str:
        return (
            f"{data_schema}, landed_at timestamp_ntz, file_path string"
            if self.partitioned
            else data_schema
        )

    def _origin(self, spark: SparkSession) -> dict[str, Column]:
        if self.partitioned:
            return {}
        root = F.regexp_replace(
            F.lit(Files(spark, self.root).root.rstrip("/")), _SCHEME_AND_HOST, ""
        )
        return {
            "file_path": F.substr(
                _uri_to_path("_metadata.file_path"), F.length(root) + 2
            ),
            "landed_at": to_utc_ntz(F.col("_metadata.file_modification_time")),
        }


def _uri_to_path(uri_column: str) -> Column:
    return F.regexp_replace(
        F.expr(f"url_decode(replace({uri_column}, '+', '%2B'))"), _SCHEME_AND_HOST, ""
    )


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add the read-order ID that ``measure_blocks`` needs. Apply directly to the output of ``LandingZone.stream``.

    A task reads its blocks sequentially, so the IDs are deterministic across task retries.
    """
    return lines_df.withColumn("_counter", F.monotonically_increasing_id())


def measure_blocks(lines_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per block with its source file, line count (``lines``) and any additional ``aggregates``."""
    part_number = F.expr(
        "try_cast(regexp_extract(_part_path, '/part-([0-9]+)[^/]*$') AS bigint)"
    )
    return (
        lines_df.groupBy("file_path", "landed_at", *_BLOCK_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.min("_counter").alias("_first"),
            *alias_columns(aggregates),
        )
        .withColumn("_part_number", part_number)
    )


def with_line_numbers(lines_df: DataFrame, staged_blocks: WriteResult) -> DataFrame:
    """Add 1-based line numbers: ``line_no`` per file and ``batch_line_no`` across the batch in file arrival order.

    Only block metadata is sorted, so a large file stays distributed across tasks.
    """
    blocks_df = staged_blocks.rows
    order = ["landed_at", "file_path", "_part_number", *_BLOCK_KEYS]
    batch_ordering = sampled_ordering(blocks_df, [VERSION], order, staged_blocks.count)
    offsets_df = (
        with_running_aggregates(
            blocks_df, batch_ordering, _in_batch=sum_before("lines")
        )
        .withColumn(
            "_in_file",
            F.sum("lines").over(Window.partitionBy("file_path").orderBy(*order))
            - F.col("lines"),
        )
        .select(*_BLOCK_KEYS, "_first", "_in_file", "_in_batch")
    )
    block_line_no = F.expr("_counter - _first + 1")
    return (
        lines_df.join(broadcast_if_small(offsets_df, staged_blocks.count), _BLOCK_KEYS)
        .withColumns(
            {
                "line_no": F.col("_in_file") + block_line_no,
                "batch_line_no": F.col("_in_batch") + block_line_no,
            }
        )
        .drop(*offsets_df.columns, "_counter")
    )
