"""The order document schema, and helpers that parse documents into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.variant import DOCUMENT, Field, VariantPath, with_parsed_json
from martline.sources.inputs import read_table, repartition_small_scan
from martline.sources.tables import Table

ORDER_FIELDS = (
    Field("order_id", "bigint"),
    Field("order_date", "timestamp_ntz"),
    Field("status", "string"),
    Field("customer.customer_id", "bigint"),
    Field("customer.name", "string"),
    Field("customer.email", "string"),
    Field("customer.country", "string"),
)
ITEM_ID = Field("item_id", "bigint")
AMOUNT_FIELDS = (Field("qty", "bigint"), Field("unit_price", "decimal(10,2)"))
ITEM_FIELDS = (ITEM_ID, Field("product", "string"), *AMOUNT_FIELDS)

ITEMS = DOCUMENT.at("items")

ORDER_COLUMNS = tuple(field.name for field in ORDER_FIELDS)


def parse_orders(
    df: DataFrame,
    column: str = "raw_data",
    item_fields: Sequence[Field] = ITEM_FIELDS,
    only_if: Column | bool = True,
) -> DataFrame:
    """Add ``ORDER_COLUMNS`` and the ``items`` struct array. Missing fields, JSON nulls and failed casts become null.

    Unused columns are pruned and never extracted. Pruning does not apply within ``items``, hence ``item_fields``.
    """
    typed_columns = {
        **DOCUMENT.columns(ORDER_FIELDS),
        "items": ITEMS.records(item_fields),
    }
    return with_parsed_json(df, column, only_if).withColumns(typed_columns)


def read_orders(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    item_fields: Sequence[Field] = ITEM_FIELDS,
) -> DataFrame:
    """Read a table and parse the order documents in its ``raw_data`` column."""
    return parse_orders(
        repartition_small_scan(read_table(spark, data_dir, table)),
        item_fields=item_fields,
    )


def conversion_error() -> Column:
    """Return an error message for the first value in a parsed order or its items that fails type conversion."""
    item_errors = F.transform(
        ITEMS.elements(),
        lambda element: VariantPath(element).conversion_error(ITEM_FIELDS),
    )
    return F.coalesce(
        DOCUMENT.conversion_error(ORDER_FIELDS), F.get(F.array_compact(item_errors), 0)
    )


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, with the order columns, a zero-based ``item_pos`` and the item fields."""
    # With a plain explode, Spark would add an empty-array filter that converts all the items two more times.
    exploded = orders.selectExpr(
        "*", "posexplode_outer(items) AS (item_pos, item)"
    ).filter("item_pos IS NOT NULL")
    return exploded.select("*", "item.*").drop("items", "item")


def is_first_row_of_document() -> Column:
    """Return a predicate that matches exactly one row per document after an outer explode of the items."""
    return F.expr("coalesce(item_pos, 0) = 0")
