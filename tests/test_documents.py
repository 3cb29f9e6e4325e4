"""Test document profiling against Python reference implementations, and verify that exports round-trip."""

import json

import pyarrow.parquet as pq

from martline.orders.loads import order_flow
from martline.plans.documents.profiles import json_schema_drift, resent_orders
from martline.plans.marts.exports import (
    order_documents_export,
    order_items_sorted_export,
)
from martline.sources.landing import LandingZone
from martline.sources.tables import MART_ORDER_ITEMS, MART_ORDERS, ORDERS_RAW
from tests import models
from tests.builders import read_rows
from tests.compare import assert_same_rows, collect_rows


def test_schema_drift_lists_every_path_and_type(spark, data_dir):
    raw_rows = read_rows(data_dir, ORDERS_RAW)
    occurrences = [
        (field, row["load_time"])
        for row in raw_rows
        for field in set(models.walk_json(models.parse(row["raw_data"])))
    ]
    by_field = models.group_by(sorted(occurrences), lambda occurrence: occurrence[0])
    expected = [
        (*field, len(group), group[0][1], group[-1][1])
        for field, group in by_field.items()
    ]
    assert_same_rows(json_schema_drift(spark, data_dir), expected)


def test_resent_orders_are_compared_as_json_values(spark, data_dir):
    by_order = models.group_by(
        models.sort_by_load_order(read_rows(data_dir, ORDERS_RAW)), models.order_id_of
    )
    expected = []
    for order_id, rows in by_order.items():
        values = [models.parse(row["raw_data"]) for row in rows]
        distinct_count = sum(
            value not in values[:index] for index, value in enumerate(values)
        )
        if order_id is not None and len(rows) > 1:
            first, last = rows[0], rows[-1]
            expected.append(
                (
                    order_id,
                    len(rows),
                    distinct_count,
                    first["load_time"],
                    last["load_time"],
                    last["row_id"],
                )
            )
    assert_same_rows(resent_orders(spark, data_dir), expected)


def test_exported_documents_round_trip_through_ingest_and_load(
    spark, odd_dir, tmp_path, store
):
    exported_df = order_documents_export(spark, odd_dir, str(tmp_path / "export"))
    flow = order_flow(store)
    flow.drain(flow.lines(LandingZone(str(tmp_path / "export"))))

    assert_same_rows(
        store.read(flow.target.raw).select("raw_data"),
        collect_rows(exported_df.select("document")),
    )
    order_ids = {row["order_id"] for row in read_rows(odd_dir, MART_ORDERS)}
    expected_items = {
        tuple(row.values())
        for row in read_rows(odd_dir, MART_ORDER_ITEMS)
        if row["order_id"] in order_ids
    }
    assert set(collect_rows(store.read(MART_ORDER_ITEMS))) == expected_items
    assert list(json.loads(exported_df.first().document)) == [
        "order_id",
        "order_date",
        "status",
        "customer",
        "items",
    ]


def test_exported_items_are_sorted_by_key_across_files(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    order_items_sorted_export(session, odd_dir, str(tmp_path / "export"))

    files = sorted((tmp_path / "export").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        [(row[key] is None, row[key]) for key in MART_ORDER_ITEMS.keys] for row in rows
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert len(rows) == len(read_rows(odd_dir, MART_ORDER_ITEMS))
