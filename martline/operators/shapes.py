"""Path and type discovery for JSON documents of unknown schema and depth.

Documents are first normalized to their *shape* by replacing values with placeholders. Most documents share a shape,
so they can be counted by shape, and only the distinct shapes need to be parsed and traversed.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.variant import DOCUMENT, VariantPath, with_parsed_json
from martline.operators.keyed import union_by_name
from martline.sources.scratch import materialize

# The string and number tokens of the JSON standard.
_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"

# A quote after a letter or digit is a closing quote, so a following colon identifies the string as a key.
_VALUE_OF_MEMBER = rf'":(?<=\w":) *+(?:("){_CHARACTERS}"|{_NUMBER})'

# A value that starts with any other character is a number.
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# More deeply nested documents require additional passes.
_LEVELS_PER_PASS = 6


def extract_json_shape(json_text: Column | str) -> Column:
    """Replace string values with ``" 0 "`` and numbers with `` 0 `` for keys that end in a word character.

    Only valid tokens are replaced, so a shape is well-formed if and only if its document is.
    """
    return F.regexp_replace(json_text, _VALUE_OF_MEMBER, '":$1 0 $1')


def explode_typed_paths(shapes: DataFrame, column: str) -> DataFrame:
    """Explode the shape ``column`` into one row per value with its ``path`` and ``json_type``, keeping other columns.

    Paths look like ``$.items[].qty``. Objects and arrays count as values. Malformed JSON produces no rows.
    """
    roots = {
        "path": F.lit("$"),
        "_value": DOCUMENT.read("variant"),
        "_opened": F.lit(False),
    }
    nodes = (
        with_parsed_json(shapes, column)
        .filter(~DOCUMENT.is_absent())
        .withColumns(roots)
        .drop(column, DOCUMENT.column)
    )
    type_map = F.create_map(*map(F.lit, chain(*_TYPE_BY_FIRST_CHARACTER.items())))
    json_type = F.coalesce(
        type_map[F.substring(F.to_json("_value"), 1, 1)], F.lit("number")
    )
    pass_results = []
    while not pass_results or pass_results[-1].totals["unopened"]:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_child_nodes(nodes)
        typed = nodes.withColumns(
            {
                "json_type": json_type,
                "_value": F.when(~F.col("_opened"), F.col("_value")),
            }
        )
        pass_results.append(materialize(typed, unopened=F.count("_value")))
        nodes = pass_results[-1].rows.filter("NOT _opened")
    return (
        union_by_name(result.rows for result in pass_results)
        .filter("_opened")
        .drop("_value", "_opened")
    )


def _expand_child_nodes(nodes: DataFrame) -> DataFrame:
    """Add a row for each object member or array element of every unexpanded node."""

    def build_node(suffix: Column, value: Column, expanded: bool = False) -> Column:
        return F.struct(
            F.concat("path", suffix).alias("path"),
            value.alias("_value"),
            F.lit(expanded).alias("_opened"),
        )

    parent = VariantPath(F.when(~F.col("_opened"), F.col("_value")))
    members = F.transform(
        F.map_entries(parent.members()),
        lambda kv: build_node(F.concat(F.lit("."), kv.key), kv.value),
    )
    elements = F.transform(
        parent.elements(), lambda element: build_node(F.lit("[]"), element)
    )
    parent_node = build_node(F.lit(""), F.col("_value"), expanded=True)
    other_columns = [
        name for name in nodes.columns if name not in ("path", "_value", "_opened")
    ]
    return nodes.select(
        *other_columns,
        F.inline(
            F.concat(F.array(parent_node), F.coalesce(members, elements, F.array()))
        ),
    )
