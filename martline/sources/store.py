"""A merge-on-read store of Parquet tables with atomic multi-table commits.

Spark cannot update Parquet files in place, and rewriting a large table for every batch is too expensive. Instead, a
transaction writes its rows and edits to new folders, followed by one commit marker listing each table's folders and
each load's read offset. Readers use the latest marker. Nothing is overwritten, so a failed transaction needs no
rollback. Concurrency is optimistic: if two writers start from the same commit, the slower one fails and may retry.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.keyed import union_by_name
from martline.operators.merge import (
    DELETE,
    EDIT,
    INSERT,
    MATCHED_ROWS,
    UPDATE,
    VERSION,
    is_edit,
    overlay_edits,
)
from martline.sources.files import Files
from martline.sources.scratch import KeyFilter, WriteResult, write_with_metrics
from martline.sources.tables import Table

# Compact this many small batches into one folder to keep file listing fast for tables loaded every minute.
BATCHES_PER_BUNDLE = 32
SMALL_BATCH_ROWS = 1_000_000

# Edits contain full rows, so never broadcast more than this many, regardless of their size on disk.
MAX_BROADCAST_EDITS = 100_000

# Scan column holding the URI of each row's source file.
FILE_COLUMN = "_file"

_MAX_COMMIT_ATTEMPTS = 10


class WriteConflictError(FileExistsError):
    """Raised when a concurrent writer commits first."""


def retry_on_write_conflict(write_fn: Callable[[], None]) -> None:
    """Call ``write_fn``, retrying against the latest state if a concurrent writer commits first."""
    for _ in range(_MAX_COMMIT_ATTEMPTS - 1):
        with suppress(WriteConflictError):
            return write_fn()
    write_fn()


class Folder(NamedTuple):
    """A table's data folder, with the last ``version`` that wrote to it and its update and delete counts (``edits``).

    Files listed in ``without`` have been rewritten elsewhere and are excluded from reads.
    """

    path: str
    version: int
    edits: dict[str, int]
    without: list[str]
    is_small: bool = False


class Commit(NamedTuple):
    """A snapshot of store metadata after a transaction. ``tables`` and ``folders`` are keyed by table name."""

    version: int
    tables: dict[str, Table]
    folders: dict[str, list[Folder]]
    positions: dict[str, Any]

    @classmethod
    def from_json(cls, text: str) -> Commit:
        """Deserialize a commit from its JSON marker."""
        payload = json.loads(text)
        tables = {name: Table(*table) for name, table in payload["tables"].items()}
        folders = {
            name: [Folder(*folder) for folder in entries]
            for name, entries in payload["folders"].items()
        }
        return cls(payload["version"], tables, folders, payload["positions"])


def _commit_marker_path(version: int) -> str:
    return f"_commits/{version:012}.json"


class Store:
    """A transactional table store at ``root``. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = Files(spark, str(root))
        self.root = self.files.root
        self._known = Commit(0, {}, {}, {})
        # Staging folders written by this instance's transactions and not yet deleted, keyed by table name.
        self._own_staging: dict[str, list[str]] = {}

    def latest(self) -> Commit:
        """Return the latest commit. Uses exponential search because a busy store has too many markers to list."""
        cached_commit = self._known
        version, step = cached_commit.version, 1
        while step:
            found = self.files.exists(_commit_marker_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version != cached_commit.version:
            self._known = cached_commit = Commit.from_json(
                self.files.read(_commit_marker_path(version))
            )
        return cached_commit

    def read(self, table: Table, among: KeyFilter | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame.

        Loads pass their batch keys as ``among`` to filter out other keys at the scan. Without it, predicates on any
        column are pushed down to the scan of rows that have never been updated.
        """
        return self.overlaid(
            table, self.latest().folders.get(table.name, []), among
        ).drop(VERSION)

    def overlaid(
        self, table: Table, folders: Sequence[Folder], among: KeyFilter | None = None
    ) -> DataFrame:
        """Read ``folders`` with their edits applied, including the version that inserted each row."""
        df = self.scan(table, folders, among)
        if edit_folders := [folder for folder in folders if folder.edits]:
            has_updates = any(UPDATE in folder.edits for folder in edit_folders)
            update_columns = [
                name for name in table.columns if has_updates and name not in table.keys
            ]
            inserts_df = df.filter(is_edit(INSERT))
            edits_df = self.scan(table, edit_folders, among)
            exceeds_broadcast_limit = (
                sum(sum(folder.edits.values()) for folder in edit_folders)
                > MAX_BROADCAST_EDITS
            )
            df = overlay_edits(
                inserts_df,
                edits_df,
                table.keys,
                update_columns,
                updates_apart=among is None,
                many_edits=exceeds_broadcast_limit,
            )
        return df.select(*table.columns, VERSION)

    def journal(self, table: Table, since: int = 0) -> DataFrame:
        """Return the table's change log (inserts, updates and deletes) from version ``since`` onward."""
        folders = [
            folder
            for folder in self.latest().folders.get(table.name, [])
            if folder.version >= since
        ]
        return self.scan(table, folders).filter(F.col(VERSION) >= since)

    def appends(self, table: Table, since: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield the version and inserted rows of each commit that added rows, from version ``since`` onward."""
        if self.latest().folders.get(table.name):
            inserts_df = self.journal(table, since).filter(is_edit(INSERT))
            for (version,) in sorted(inserts_df.select(VERSION).distinct().collect()):
                yield version, inserts_df.filter(F.col(VERSION) == version).select(
                    *table.columns
                )

    def scan(
        self, table: Table, folders: Sequence[Folder], among: KeyFilter | None = None
    ) -> DataFrame:
        """Read ``folders`` as edits, with ``FILE_COLUMN``. Plain rows are inserts; external data gets version 0."""
        physical_table = table._replace(
            types={
                **table.types,
                EDIT: "string",
                MATCHED_ROWS: "bigint",
                VERSION: "bigint",
            }
        )
        spark = (among and among.spark) or self.spark
        if not folders:
            return physical_table.without_rows(spark).withColumn(FILE_COLUMN, F.lit(""))
        # Scan small and large folders separately: alongside many small files, large ones would get fewer splits.
        path_groups = (
            [folder.path for folder in folders if folder.is_small == is_small]
            for is_small in (False, True)
        )
        reader = spark.read.schema(physical_table.schema)
        file_expr = f"_metadata.file_path AS {FILE_COLUMN}"
        df = union_by_name(
            reader.parquet(*paths).selectExpr("*", file_expr)
            for paths in path_groups
            if paths
        )
        if rewritten_uris := [uri for folder in folders for uri in folder.without]:
            df = df.filter(~F.col(FILE_COLUMN).isin(rewritten_uris))
        df = df.fillna({EDIT: INSERT, VERSION: 0})
        return df if among is None else among.narrow(df)

    @contextmanager
    def transaction(self, after: int | None = None) -> Iterator[Transaction]:
        """Atomically commit all writes in the ``with`` block. Nothing is committed if it raises.

        If the writes depend on an earlier read, pass the version that was read as ``after`` to detect conflicts.
        """
        transaction = Transaction(self)
        commit = transaction.commit
        if after not in (None, commit.version - 1):
            raise WriteConflictError(f"{self.root} has changed since version {after}")
        try:
            yield transaction
            self.files.publish(
                _commit_marker_path(commit.version), json.dumps(commit._asdict())
            )
            self._known = commit
        except FileExistsError as error:
            raise WriteConflictError(f"Another writer has committed {error}") from error
        finally:
            self._expire_own_staging()

    def _expire_own_staging(self) -> None:
        """Delete this instance's unreferenced staging folders, keeping the last two per table for in-flight readers."""
        sc = self.spark.sparkContext
        referenced_paths = {
            folder.path
            for folders in self.latest().folders.values()
            for folder in folders
        }
        for paths in list(self._own_staging.values()):
            for expired_path in set(paths[:-2]) - referenced_paths:
                paths.remove(expired_path)
                hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(expired_path)
                hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored result."""
        with self.transaction() as transaction:
            transaction.replace(table, rows)
        return self.read(table)

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view for ``spark.sql``."""
        for name, table in self.latest().tables.items():
            self.read(table).createOrReplaceTempView(name)


class Transaction:
    """A pending commit to a store. Different tables may be written from different threads."""

    def __init__(self, store: Store) -> None:
        snapshot = store.latest()
        self.store = store
        self.positions = dict(snapshot.positions)
        self.commit = Commit(
            snapshot.version + 1,
            dict(snapshot.tables),
            dict(snapshot.folders),
            self.positions,
        )

    def truncate(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._set(table, [])

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data at ``path`` as the table's initial state. It is never copied or modified."""
        self._set(
            table,
            [
                Folder(
                    Files(self.store.spark, path).root, version=0, edits={}, without=[]
                )
            ],
        )

    def append(self, table: Table, rows: DataFrame, *extra: str) -> WriteResult:
        """Append rows, cast to the table's schema. ``extra`` columns are stored for tables sharing the same files."""
        return self._write(table, self._stamped(table.conform(rows, *extra)))

    def share(self, table: Table, result: WriteResult) -> None:
        """Add data that this transaction wrote for another table by reference, without copying it.

        A table without keys treats every row as a plain row, regardless of its edit type.
        """
        folders = self.commit.folders.get(table.name, [])
        if result.count:
            edit_counts = {
                op: count
                for op in (UPDATE, DELETE)
                if table.keys and (count := result.totals.get(op))
            }
            folders = [
                *folders,
                Folder(
                    result.path,
                    self.commit.version,
                    edit_counts,
                    [],
                    result.count < SMALL_BATCH_ROWS,
                ),
            ]
        # Merge schemas to preserve columns that only some of the table's writers declare.
        table = table._replace(
            types={**self.commit.tables.get(table.name, table).types, **table.types}
        )
        self._set(table, self._bundled(table, folders))

    def carry_over(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append rows from ``Store.overlaid``, preserving their versions so incremental loads do not reprocess them."""
        return self._write(table, table.conform(rows, VERSION))

    def swap(self, table: Table, old: Sequence[Folder], new: Sequence[Folder]) -> None:
        """Replace the ``old`` folders with ``new`` folders containing the same rows."""
        folders = self.commit.folders.get(table.name, [])
        if any(folder not in folders for folder in old):
            raise WriteConflictError(f"{table.name} was replaced or bundled meanwhile")
        self._set(
            self.commit.tables.get(table.name, table),
            [*new, *(folder for folder in folders if folder not in old)],
        )

    def replace(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite the table with ``rows``."""
        self.truncate(table)
        return self.append(table, rows)

    def merge(self, table: Table, edits: DataFrame, *extra: str) -> WriteResult:
        """Apply edits produced by ``martline.operators.merge``. See ``append`` for ``extra``."""
        edit_metrics = {op: F.count_if(is_edit(op)) for op in (UPDATE, DELETE)}
        return self._write(
            table,
            self._stamped(table.conform(edits, EDIT, MATCHED_ROWS, *extra)),
            **edit_metrics,
        )

    def stage(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Overwrite a staging table, keeping columns outside its schema for downstream steps of the batch."""
        self.truncate(table)
        result = self._write(table, self._stamped(rows), **metrics)
        self.store._own_staging.setdefault(table.name, []).append(result.path)
        return result

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(VERSION, F.lit(self.commit.version).cast("bigint"))

    def _write(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        result = write_with_metrics(
            self.store.spark, rows, self._new_path(table), **metrics
        )
        self.share(table, result)
        return result

    def _bundled(self, table: Table, folders: list[Folder]) -> list[Folder]:
        """Compact small folders once enough accumulate. Rows and edits are versioned, so concatenating them is safe."""
        small_folders = [folder for folder in folders if folder.is_small]
        if len(small_folders) < BATCHES_PER_BUNDLE:
            return folders
        path = self._new_path(table)
        self.store.scan(table, small_folders).drop(FILE_COLUMN).hint(
            "rebalance"
        ).write.parquet(path)
        edit_counts = dict(
            sum((Counter(folder.edits) for folder in small_folders), Counter())
        )
        return [
            *(folder for folder in folders if not folder.is_small),
            Folder(path, self.commit.version, edit_counts, []),
        ]

    def _set(self, table: Table, folders: list[Folder]) -> None:
        self.commit.tables[table.name] = table
        self.commit.folders[table.name] = folders

    def _new_path(self, table: Table) -> str:
        return f"{self.store.root}/{table.name}/v{self.commit.version}-{uuid4().hex}"
