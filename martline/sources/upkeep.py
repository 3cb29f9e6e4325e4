"""Store maintenance. Safe to run alongside loads: rows keep their versions, so newer edits still apply to them."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from martline.functions.logic import is_true
from martline.operators.keyed import MAX_BROADCAST_ROWS, lookup_join
from martline.operators.merge import INSERT, is_edit
from martline.operators.ordered import sorted_across_files
from martline.sources.store import (
    FILE_COLUMN,
    Folder,
    Store,
    Transaction,
    retry_on_write_conflict,
)
from martline.sources.tables import Table


def tables_with_edits(store: Store) -> list[Table]:
    """Return the tables with merge-on-read updates or deletes, which benefit from ``compact`` or ``compact_edits``."""
    commit = store.latest()
    return [
        table
        for name, table in commit.tables.items()
        if any(folder.edits for folder in commit.folders[name])
    ]


def compact(
    store: Store, table: Table, order: Sequence[str] = (), apart: Column | None = None
) -> None:
    """Rewrite a whole table with its edits applied, sorted by ``order`` (its keys by default).

    Rows matching the predicate ``apart`` are written to separate files. Readers can then use Parquet statistics to
    skip files by that predicate as well as by key.
    """
    table, folders = _get_stored_layout(store, table)
    rows = store.overlaid(table, folders)
    parts = (
        [rows] if apart is None else [rows.filter(apart), rows.filter(~is_true(apart))]
    )
    _replace(
        store,
        table,
        folders,
        [sorted_across_files(part, order or table.keys) for part in parts],
    )


def compact_edits(store: Store, table: Table, before: float = inf) -> None:
    """Apply the edits from versions earlier than ``before``, rewriting only the files that contain their keys."""
    table, folders = _get_stored_layout(store, table)
    folders = [folder for folder in folders if folder.version < before]
    edit_folders, base_folders = (
        [folder for folder in folders if bool(folder.edits) == has_edits]
        for has_edits in (True, False)
    )
    edited_keys = (
        store.scan(table, edit_folders)
        .filter(~is_edit(INSERT))
        .select(*table.keys)
        .distinct()
    )
    matched = lookup_join(
        store.scan(table, base_folders), edited_keys, table.keys, "left_semi"
    )
    matched_files = [uri for (uri,) in matched.select(FILE_COLUMN).distinct().collect()]

    touched, untouched = [], []
    for folder in base_folders:
        folder_matches = [
            uri
            for uri in matched_files
            if f"{unquote(uri)}/".startswith(f"{folder.path}/")
        ]
        touched += [
            folder._replace(path=unquote(uri), without=[]) for uri in folder_matches
        ]
        if not folder_matches or len(folder_matches) + len(folder.without) < len(
            store.scan(table, [folder]).inputFiles()
        ):
            untouched.append(
                folder._replace(without=[*folder.without, *folder_matches])
            )
    rows = sorted_across_files(
        store.overlaid(table, [*touched, *edit_folders]), table.keys
    )
    _replace(store, table, folders, [rows], kept=untouched)


def compact_large_edits(store: Store) -> None:
    """Compact edits that are too large to broadcast, since every read would otherwise shuffle their table.

    The first small batch and all later ones are skipped, because a running load may bin-pack them at any time.
    """
    commit = store.latest()
    for name, folders in commit.folders.items():
        cutoff_version = min(
            (folder.version for folder in folders if folder.is_small),
            default=commit.version + 1,
        )
        if (
            sum(
                sum(folder.edits.values())
                for folder in folders
                if folder.version < cutoff_version
            )
            > MAX_BROADCAST_ROWS
        ):
            compact_edits(store, commit.tables[name], before=cutoff_version)


def _get_stored_layout(store: Store, table: Table) -> tuple[Table, list[Folder]]:
    """Return the table definition, with the merged schema of all its writers, and its folders."""
    commit = store.latest()
    return commit.tables.get(table.name, table), commit.folders.get(table.name, [])


def _replace(
    store: Store,
    table: Table,
    old_folders: Sequence[Folder],
    parts: Sequence[DataFrame],
    kept: Sequence[Folder] = (),
) -> None:
    """Swap in rewritten folders. The slow write runs outside the transaction so that loads need not wait or retry."""
    staging_transaction = Transaction(store)
    staging_transaction.truncate(table)
    for part in parts:
        staging_transaction.carry_over(table, part)
    # Sorted folders are never bin-packed, and take the version of their newest rows.
    version = max((folder.version for folder in old_folders), default=0)
    new_folders = [
        folder._replace(version=version, is_small=False)
        for folder in staging_transaction.commit.folders[table.name]
    ]

    def swap_folders() -> None:
        with store.transaction() as transaction:
            transaction.swap(table, old_folders, [*kept, *new_folders])

    retry_on_write_conflict(swap_folders)


def unused_folders(store: Store) -> list[str]:
    """List folders that were replaced, bin-packed or never committed. They can be deleted once no job uses them."""
    commit = store.latest()
    referenced = {
        folder.path for folders in commit.folders.values() for folder in folders
    }
    versions = {
        path: int(path.rpartition("/v")[2].partition("-")[0])
        for path in store.files.glob("[a-z]*/v*-*")
    }
    return sorted(
        path
        for path, version in versions.items()
        if version <= commit.version and path not in referenced
    )
