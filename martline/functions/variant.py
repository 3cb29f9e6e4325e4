"""JSON parsing with Spark's VARIANT type: one strict parse per row, then typed access by path."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """An expected JSON field, defined by its dotted ``path`` and target SQL type."""

    path: str
    type: str

    @property
    def name(self) -> str:
        """The column name: the last key of the path."""
        return self.path.rpartition(".")[2]


@dataclass(frozen=True)
class VariantPath:
    """A JSON path into a VARIANT column."""

    column: Column | str
    path: str = "$"

    def at(self, path: str) -> VariantPath:
        """Return this path extended by a dotted path of case-sensitive keys."""
        return VariantPath(self.column, f"{self.path}.{path}")

    def read(self, sql_type: str) -> Column:
        """Return the value as ``sql_type``, or null if it is missing, is JSON null or cannot be cast."""
        return F.try_variant_get(self.column, self.path, sql_type)

    def columns(self, fields: Iterable[Field]) -> dict[str, Column]:
        """Return one typed column per field, keyed by name."""
        return {field.name: self.at(field.path).read(field.type) for field in fields}

    def members(self) -> Column:
        """Return the object as a map of VARIANT values, or null if the value is not an object."""
        return self.read("map<string,variant>")

    def elements(self) -> Column:
        """Return the array's VARIANT elements, or null if the value is not an array."""
        return self.read("array<variant>")

    def records(self, fields: Iterable[Field]) -> Column:
        """Return an array of typed structs, or null if the value is not an array. Non-object elements become null."""
        record_type = ", ".join(f"{field.path}: {field.type}" for field in fields)
        return self.read(f"array<struct<{record_type}>>")

    def text(self) -> Column:
        """Serialize the value as canonical JSON: sorted keys, no extra whitespace, no trailing decimal zeros."""
        return F.to_json(self.read("variant"))

    def fingerprint(self) -> Column:
        """Return a 32-byte digest that is identical for equal JSON objects or arrays, regardless of formatting."""
        return F.unhex(F.sha2(self.read("string"), 256))

    def with_members(self, **members: Column) -> Column:
        """Return a VARIANT copy of the object with the given members added or replaced."""
        unchanged = F.map_filter(self.members(), lambda key, _: ~key.isin(*members))
        updates = (
            F.create_map(F.lit(key), value.cast("variant"))
            for key, value in members.items()
        )
        return F.to_variant_object(F.map_concat(unchanged, *updates))

    def is_absent(self) -> Column:
        """Return true if the key is missing, its parent is not an object, or the document is malformed."""
        return F.isnull(self.read("variant"))

    def is_json_null(self) -> Column:
        """Return true if the key exists and holds an explicit JSON ``null``, as distinct from SQL NULL."""
        return F.is_variant_null(self.read("variant"))

    def is_object(self) -> Column:
        """Return true if the value is a JSON object, including an empty one."""
        return F.isnotnull(self.read("struct<>"))

    def unconvertible(self, fields: Iterable[Field]) -> dict[Field, Column]:
        """Map each non-string field to its value as text if the cast fails, or to null otherwise."""
        paths = {
            field: self.at(field.path) for field in fields if field.type != "string"
        }
        return {
            field: F.when(F.isnull(path.read(field.type)), path.read("string"))
            for field, path in paths.items()
        }

    def conversion_error(self, fields: Iterable[Field]) -> Column:
        """Return an error message for the first field that cannot be cast, or null if there is none."""
        cast_failures = self.unconvertible(fields).items()
        return F.coalesce(
            *(
                F.concat(F.lit(f"{field.path} is no {field.type}: "), value)
                for field, value in cast_failures
            )
        )


# Paths to the document parsed by ``with_parsed_json`` and the array element produced by ``explode_variant_array``.
DOCUMENT = VariantPath("_document", "$[0]")
ELEMENT = VariantPath("_element")


def _parse_envelope(json_col: str) -> Column:
    """Parse the JSON text wrapped as ``[<text>, <hash of text>]``.

    Spark's parser stops after the first value, so it would accept ``{"a": 1} junk`` and drop the second of two
    documents on one line. The hash is parsed as the second element only if the text is exactly one value.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            json_col,
            F.lit(","),
            F.xxhash64(json_col).cast("string"),
            F.lit("]"),
        )
    )


def _has_valid_checksum(envelope: Column | str, json_col: str) -> Column:
    return F.equal_null(
        F.try_variant_get(envelope, "$[1]", "bigint"), F.xxhash64(json_col)
    )


def is_valid_json(column: str) -> Column:
    """Return true if the text is exactly one standard JSON value with no duplicate keys in any object."""
    return _has_valid_checksum(_parse_envelope(column), column)


def with_parsed_json(
    df: DataFrame, column: str = "raw_data", only_if: Column | bool = True
) -> DataFrame:
    """Parse the JSON text in ``column`` for access through ``DOCUMENT``. All fields of malformed JSON read as null.

    The same applies to rows that fail ``only_if``, which avoids parsing documents that are never read.

    The single-element explode blocks predicate pushdown, which would duplicate the parse in each downstream filter.
    The parse stays outside the explode, or Spark would greatly underestimate the parsed rows' size and broadcast them.
    """
    document_col = DOCUMENT.column
    valid_document = F.when(
        _has_valid_checksum(document_col, column), F.col(document_col)
    )
    parsed_df = df.withColumn(
        document_col, F.when(F.lit(only_if), _parse_envelope(column))
    )
    return parsed_df.withColumn(document_col, F.explode(F.array(valid_document)))


def explode_variant_array(
    df: DataFrame, array: VariantPath, position_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``array`` into one row per element, accessible through ``ELEMENT``. Non-arrays are treated as empty.

    With ``keep_empty``, rows without elements are retained with a null position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return df.select("*", explode(array.elements()).alias(position_col, ELEMENT.column))
