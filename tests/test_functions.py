"""Test JSON access, timestamp arithmetic, string functions and validation rules. Malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from martline.functions.clock import (
    epoch_micros,
    hour_start,
    to_utc_ntz,
    timestamp_ntz_lit,
    seconds_between,
)
from martline.functions.text import (
    is_blank,
    matches_fully,
    trimmed_lower,
    trimmed_upper,
)
from martline.functions.variant import (
    DOCUMENT,
    ELEMENT,
    is_valid_json,
    with_parsed_json,
    explode_variant_array,
)
from martline.operators.rules import first_failure_reason, passes_rules
from martline.operators.shapes import extract_json_shape
from martline.orders.documents import parse_orders
from martline.orders.validation import ITEM_RULES, POSITIVE_QUANTITY
from martline.sources.inputs import read_table
from martline.sources.landing import ORDER_FILES
from martline.sources.tables import ORDERS_RAW
from tests import models
from tests.builders import make_df
from tests.compare import assert_same_rows, explain_plan, collect_rows

WELL_FORMED = [
    '{"a": 1}',
    ' \t{"a": [1, {"a": -2.5e+3}]}\r',
    "[]",
    "7",
    "null",
    '"a\\"b: 1"',
    '{"1": "\\u00e9"}',
]
MALFORMED = [
    "",
    " ",
    "text",
    '{"a": 1',
    '{"a": "cut',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 1} junk',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    "1, 2]",
    '{"a": 1, "a": 2}',
    '{"a": {"b": 1, "\\u0062": 2}}',
    '{"a": NaN}',
    '{"a": 012}',
    '{"a": 1.}',
    '{"a": 1.5.2}',
    '{"a": -}',
    '{"a": "\\x"}',
    '{"a": "tab\there"}',
]


def documents(spark, texts):
    return with_parsed_json(
        make_df(spark, [(text,) for text in texts], "raw_data string")
    )


def test_valid_json_requires_single_standard_value_and_shape_preserves_validity(spark):
    df = documents(spark, WELL_FORMED + MALFORMED).withColumn(
        "shape", extract_json_shape("raw_data")
    )
    validated_df = df.select(
        "raw_data",
        is_valid_json("raw_data"),
        ~DOCUMENT.is_absent(),
        is_valid_json("shape"),
    )
    assert_same_rows(
        validated_df,
        [(text, *[text in WELL_FORMED] * 3) for text in WELL_FORMED + MALFORMED],
    )


def test_fuzzed_json_validity_and_shape_match_python_parser(spark):
    rng, texts = Random(8), set()
    while len(texts) < 20_000:
        text = rng.choice(
            [
                '{"a": "x", "b": [10, ": ", {"a": -0.5e2}]}',
                '{"k\\": 1":1,"c":"\\\\","d":true}',
            ]
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", '":', '"a"', *'"\\:,{}[] -.01ae'])
                + text[pos + rng.randrange(3) :]
            )
        texts.add(text)
    actual = collect_rows(
        documents(spark, texts).select(
            "raw_data", is_valid_json("raw_data"), extract_json_shape("raw_data")
        )
    )
    for text, is_valid, shape in actual:
        assert is_valid == (models.parse(text) is not models.MALFORMED), text
        assert list(models.walk_json(models.parse(shape))) == list(
            models.walk_json(models.parse(text))
        ), text


def test_distinguishes_absent_json_null_and_present_values(spark):
    expected = [
        ('{"a": {"b": ""}}', False, False, ""),
        ('{"a": {"b": null}}', False, True, None),
        ('{"a": {"B": 1}}', True, False, None),
        ('{"a": null}', True, False, None),
        ('{"a": [{"b": 1}]}', True, False, None),
        ('{"a": {"b": 1}', True, False, None),
    ]
    field = DOCUMENT.at("a.b")
    df = documents(spark, [row[0] for row in expected])
    assert_same_rows(
        df.select(
            "raw_data", field.is_absent(), field.is_json_null(), field.read("string")
        ),
        expected,
    )


def test_read_casts_valid_values_and_returns_null_otherwise(spark):
    cases_by_type = {
        "bigint": {
            '"12"': 12,
            "9007199254740993": 9007199254740993,
            "9223372036854775808": None,
            '"two"': None,
        },
        "decimal(10,2)": {
            "1.005": Decimal("1.01"),
            '"-0.005"': Decimal("-0.01"),
            "-0.004": Decimal(0),
            "99999999.995": None,
            '"3,50"': None,
        },
        "timestamp_ntz": {
            '"2026-03-29T02:30:00"': datetime(2026, 3, 29, 2, 30),
            '"2026-03-29 02:30:00"': datetime(2026, 3, 29, 2, 30),
            '"29-03-2026 02:30:00"': None,
            '"yesterday"': None,
        },
        "string": {"42": "42", '" a "': " a ", "null": None},
    }
    for sql_type, expected in cases_by_type.items():
        assert (
            dict(
                collect_rows(
                    documents(spark, expected).select(
                        "raw_data", DOCUMENT.read(sql_type)
                    )
                )
            )
            == expected
        )


def test_explode_variant_array_skips_non_arrays(spark):
    texts = [
        '{"a": [{"b": 1.50}, null, 3]}',
        '{"a": []}',
        '{"a": null}',
        '{"a": {"b": 1}}',
        '{"a": "[1]"}',
        "{}",
    ]
    elements_df = explode_variant_array(
        documents(spark, texts), DOCUMENT.at("a"), "position"
    )
    assert_same_rows(
        elements_df.select("position", ELEMENT.text()),
        [(0, '{"b":1.5}'), (1, "null"), (2, "3")],
    )


def test_fingerprints_match_only_for_semantically_equal_json(spark):
    equivalent = ['{"a": [1, 2.50], "b": "é"}', '{ "b":"\\u00e9","a":[1.0,2.5] }']
    distinct = [
        '{"a": [2.5, 1], "b": "é"}',
        '{"a": ["1", 2.5], "b": "é"}',
        '{"a": [1, 2.5], "b": "é", "c": null}',
    ]
    actual = dict(
        collect_rows(
            documents(spark, equivalent + distinct).select(
                "raw_data", DOCUMENT.fingerprint()
            )
        )
    )
    assert actual[equivalent[0]] == actual[equivalent[1]]
    assert len(set(actual.values())) == 1 + len(distinct)


def test_plan_parses_json_once_pushes_down_filters_and_does_not_broadcast(
    spark, large_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    orders_df = parse_orders(read_table(session, large_dir, ORDERS_RAW))
    ids_df = orders_df.filter(
        "row_id > 5 AND status = 'PENDING' AND email IS NOT NULL"
    ).select("order_id")
    plan = explain_plan(ids_df.join(session.range(10**9).toDF("order_id"), "order_id"))
    assert (
        plan.count("parseJson"),
        "GreaterThan(row_id,5)" in plan,
        "Broadcast" in plan,
    ) == (1, True, False)


def test_timestamp_arithmetic_is_unaffected_by_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    in_gap = timestamp_ntz_lit(datetime(2026, 3, 29, 2, 30, 0, 7))
    before_gap = timestamp_ntz_lit(datetime(2026, 3, 29, 1))
    df = session.range(1).select(
        hour_start(in_gap),
        seconds_between(before_gap, in_gap),
        to_utc_ntz(F.timestamp_micros(epoch_micros(in_gap))),
    )
    assert collect_rows(df) == [
        (
            datetime(2026, 3, 29, 2),
            Decimal("5400.000007"),
            datetime(2026, 3, 29, 2, 30, 0, 7),
        )
    ]


def test_string_matching_and_normalization_edge_cases(spark):
    expected = {
        "a/orders/b.json": True,
        "orders.json.tmp": False,
        "ORDERS.json": False,
        "orders.json\n": False,
    }
    paths_df = make_df(spark, [(path,) for path in expected], "path string")
    assert (
        dict(collect_rows(paths_df.select("path", matches_fully("path", ORDER_FILES))))
        == expected
    )
    text = F.lit(" aÉßZ\t ")
    df = spark.range(1).select(
        trimmed_upper(text),
        trimmed_lower(text),
        is_blank(text),
        is_blank(F.lit(" \t\r")),
    )
    assert collect_rows(df) == [("AÉßZ\t", "aÉßz\t", False, True)]


def test_rules_propagate_null_unless_strict(spark):
    df = make_df(
        spark, [(1, 0), (0, -1), (None, -1), (None, 1)], "qty bigint, unit_price bigint"
    )
    validated_df = df.select(
        passes_rules(ITEM_RULES),
        first_failure_reason(ITEM_RULES),
        POSITIVE_QUANTITY.strict().outcome(),
    )
    assert collect_rows(validated_df) == [
        (True, None, True),
        (False, "Invalid quantity", False),
        (False, "Negative unit_price", False),
        (None, None, False),
    ]
