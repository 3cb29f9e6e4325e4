"""Plain, row-by-row Python versions of reading documents and of the loads, to compare the jobs with."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

MALFORMED = object()

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}


def _unique_members(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) != len(pairs):
        raise ValueError("a key is there twice")
    return dict(pairs)


def parse(text: str):
    """The JSON value with exact numbers, or ``MALFORMED``."""
    try:
        return json.loads(
            text,
            parse_int=Decimal,
            parse_float=Decimal,
            object_pairs_hook=_unique_members,
        )
    except ValueError:
        return MALFORMED


def _get_field(value, key: str):
    return value.get(key) if isinstance(value, dict) else None


def _to_text(value) -> str | None:
    return None if value is None else str(value)


def _to_decimal(value, limit: int, places: str) -> Decimal | None:
    if not re.fullmatch(r"-?\d+(\.\d+)?", str(value)):
        return None
    rounded = Decimal(value).quantize(Decimal(places), ROUND_HALF_UP)
    return rounded if abs(rounded) < limit else None


def _to_integer(value) -> int | None:
    number = _to_decimal(value, 2**63, "1")
    return None if number is None else int(number)


def _time(value) -> datetime | None:
    return (
        datetime.fromisoformat(value)
        if re.fullmatch(r"\d{4}-\d\d-\d\d[T ][\d:]{8}", str(value))
        else None
    )


def read_order(text: str) -> tuple[tuple, tuple, list[tuple]]:
    """The rows that a document offers to the orders, customers and items marts."""
    document = parse(text)
    customer = _get_field(document, "customer")
    elements = _get_field(document, "items")
    order_id = _to_integer(_get_field(document, "order_id"))
    customer_id = _to_integer(_get_field(customer, "customer_id"))
    items = [
        (
            order_id,
            _to_integer(_get_field(element, "item_id")),
            _to_text(_get_field(element, "product")),
            _to_integer(_get_field(element, "qty")),
            _to_decimal(_get_field(element, "unit_price"), 10**8, "0.01"),
        )
        for element in (elements if isinstance(elements, list) else [])
    ]
    order = (
        order_id,
        _time(_get_field(document, "order_date")),
        _to_text(_get_field(document, "status")),
        customer_id,
    )
    return (
        order,
        (
            customer_id,
            *(
                _to_text(_get_field(customer, key))
                for key in ("name", "email", "country")
            ),
        ),
        items,
    )


def read_snapshot(text: str) -> tuple:
    """account_id, customer_id, account_type, status, balance, branch and updated_at."""
    document = parse(text)
    return (
        *(
            _to_integer(_get_field(document, key))
            for key in ("account_id", "customer_id")
        ),
        *(_to_text(_get_field(document, key)) for key in ("account_type", "status")),
        _to_decimal(_get_field(document, "balance"), 10**10, "0.01"),
        _to_text(_get_field(document, "branch")),
        _time(_get_field(document, "updated_at")),
    )


def has_unconvertible_value(snapshot_text: str) -> bool:
    account_id, customer_id, _, _, balance, _, updated_at = read_snapshot(snapshot_text)
    typed = {
        "account_id": account_id,
        "customer_id": customer_id,
        "balance": balance,
        "updated_at": updated_at,
    }
    return any(
        value is None and _get_field(parse(snapshot_text), key) is not None
        for key, value in typed.items()
    )


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def apply_change(
    table: list[tuple], key_width: int, row: tuple, action: str, is_update: bool
) -> None:
    """Apply one change to a table whose key is its first columns."""
    key = row[:key_width]
    matches = (
        []
        if None in key
        else [index for index, old in enumerate(table) if old[:key_width] == key]
    )
    if not matches and action == "INSERT":
        table.append(row)
    for index in reversed(matches):
        if (action, is_update) == ("INSERT", True):
            table[index] = row
        elif (action, is_update) == ("DELETE", False):
            del table[index]


def valid_rows(text: str) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Those rows of ``read_order`` that pass the rules of their mart."""
    order, customer, items = read_order(text)
    is_valid = None not in (order[0], order[3]) and order[2] in (
        "COMPLETED",
        "PENDING",
        "CANCELLED",
    )
    valid_items = [
        item for item in items if None not in item[3:] and item[3] > 0 and item[4] >= 0
    ]
    return (
        [order] * is_valid,
        [customer] * (None not in (customer[0], customer[2])),
        valid_items,
    )


def apply_order_changes(
    orders: list, customers: list, items: list, changes: Iterable[dict]
) -> None:
    """Apply the changes to the three marts, one at a time."""
    for change in sorted(changes, key=lambda change: change["change_id"]):
        for table, key_width, rows in zip(
            (orders, customers, items), (1, 1, 2), valid_rows(change["raw_data"])
        ):
            for row in rows:
                apply_change(
                    table,
                    key_width,
                    row,
                    change["metadata_action"],
                    change["metadata_isupdate"],
                )


def keys_after_batch(
    mart_keys: list[list[tuple]], changes: Iterable[dict]
) -> list[list[tuple]]:
    """The key of every row of the three marts, after all changes have met the marts as they were before."""
    offers = [[], [], []]
    for change in sorted(changes, key=lambda change: change["change_id"]):
        for offered, rows in zip(offers, valid_rows(change["raw_data"])):
            offered += [
                (row, change["metadata_action"], change["metadata_isupdate"])
                for row in rows
            ]
    result = []
    for keys, width, offered, counted in zip(
        mart_keys, (1, 1, 2), offers, (list, set, list)
    ):
        present = {key for key in keys if None not in key}
        last = {
            row[:width]: action
            for row, action, is_update in offered
            if (action == "INSERT") == is_update
        }
        inserted = [
            row[:width] for row, action, _ in counted(offered) if action == "INSERT"
        ]
        added = [key for key in inserted if key not in present]
        result.append(
            [key for key in keys if key not in present or last.get(key) != "DELETE"]
            + added
        )
    return result


def has_unconvertible_order_value(text: str) -> bool:
    document, ((order_id, order_date, _, customer_id), _, items) = parse(
        text
    ), read_order(text)
    fields = [(document, "order_id", order_id), (document, "order_date", order_date)]
    fields.append((_get_field(document, "customer"), "customer_id", customer_id))
    for element, (_, item_id, _, qty, price) in zip(
        document["items"] if items else [], items
    ):
        fields += [
            (element, "item_id", item_id),
            (element, "qty", qty),
            (element, "unit_price", price),
        ]
    return any(
        value is None and _get_field(parent, key) is not None
        for parent, key, value in fields
    )


def load_snapshots(history: list[tuple], texts: Iterable[str]) -> list[tuple]:
    """The history after one batch. Of snapshots with the same time, the later text wins."""
    snapshots = sorted(
        map(read_snapshot, texts), key=lambda snapshot: snapshot[6] or datetime.min
    )
    latest = {
        snapshot[0]: snapshot for snapshot in snapshots if snapshot[0] is not None
    }
    result = []
    for version in history:
        new = latest.get(version[0]) if version[8] else None
        differs = new and any(
            None not in pair and pair[0] != pair[1]
            for pair in zip(version[3:6], new[3:6])
        )
        result.append((*version[:7], new[6], False) if differs else version)
    still_current = {version[0] for version in result if version[8]}
    opening = [snapshot for key, snapshot in latest.items() if key not in still_current]
    keyless = [snapshot for snapshot in snapshots if snapshot[0] is None]
    return result + [(*snapshot, None, True) for snapshot in opening + keyless]


def daily_batches(raw: Iterable[dict]) -> dict[object, list[str]]:
    """The raw texts of each load day by row_id, oldest day first."""
    days = group_by(
        sorted(raw, key=lambda row: row["row_id"]), lambda row: row["load_time"].date()
    )
    return {day: [row["raw_data"] for row in days[day]] for day in sorted(days)}


def order_id_of(raw_row: dict) -> int | None:
    return read_order(raw_row["raw_data"])[0][0]


def sort_by_load_order(raw: Iterable[dict]) -> list[dict]:
    return sorted(raw, key=lambda row: (row["load_time"], row["row_id"]))


def deduplicate_orders(raw: Iterable[dict]) -> Iterator[tuple]:
    """The raw orders that no equal document preceded within 24 hours."""
    for order_id, rows in group_by(sort_by_load_order(raw), order_id_of).items():
        for index, row in enumerate(rows):
            recent = [
                old
                for old in rows[:index]
                if row["load_time"] - old["load_time"] <= timedelta(hours=24)
            ]
            if order_id is None or parse(row["raw_data"]) not in [
                parse(old["raw_data"]) for old in recent
            ]:
                yield row["row_id"], order_id, row["load_time"]


def walk_json(value, path: str = "$") -> Iterator[tuple[str, str]]:
    """The path and JSON type of a value and of everything in it."""
    if value is not MALFORMED:
        yield path, _JSON_TYPES[type(value)]
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")
