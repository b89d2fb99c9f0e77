"""Tests for parsers and exact decimal arithmetic. The malformed inputs are synthetic."""

from decimal import Decimal

from pyspark.sql.functions import array, col

from stayframe.frames import create_small_df
from stayframe.functions import money
from stayframe.functions.parsing import (
    parse_flag,
    parse_money,
    parse_tag_array,
    register_sql_functions,
)
from stayframe.functions.tags import has_tag, normalize_tags

NINES = "9" * 29


def apply_parser(spark, parser, inputs, data_type="string") -> dict:
    df = create_small_df(spark, [(value,) for value in inputs], f"raw {data_type}")
    return dict(df.select("raw", parser("raw")).collect())


def apply_to_pairs(spark, function, pairs) -> list:
    df = create_small_df(spark, pairs, "a string, b string")
    result = function(col("a").cast(money.MONEY), col("b").cast(money.MONEY))
    return [row[0] for row in df.select(result).collect()]


def test_parse_money_formats(spark):
    cases = {
        "$1,234.00": "1234",
        "\t7\n": "7",
        "$\N{NO-BREAK SPACE}85\N{IDEOGRAPHIC SPACE}": "85",
        "-$5": "-5",
        "+.5": "0.5",
        "5.": "5",
        "1$2,3": "123",
        "1.234,56": "1.23456",
        "1.5E2": "150",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "0e99": "0",
        "1e-999999999": "0",
        NINES: NINES,
    }
    assert apply_parser(spark, parse_money, cases) == {
        raw: Decimal(x) for raw, x in cases.items()
    }


def test_parse_money_returns_null_for_invalid_input(spark):
    invalid = [
        "(5)",
        "abc",
        "NaN",
        "",
        ".",
        "1 2",
        "1.2.3",
        "€85",
        "５",
        "\x015",
        "1e999999999",
        None,
    ]
    assert set(apply_parser(spark, parse_money, [*invalid, NINES + "9"]).values()) == {
        None
    }


def test_parse_flag_formats(spark):
    cases = (
        dict.fromkeys(["t", "T", " TRUE\n", "\N{NO-BREAK SPACE}1"], True)
        | dict.fromkeys(["f", "False", "0 "], False)
        | dict.fromkeys(["yes", "n", "2", "tf", "true1", "", None])
    )
    assert apply_parser(spark, parse_flag, cases) == cases


def test_parsers_accept_native_types(spark):
    assert apply_parser(spark, parse_flag, [True, False], "boolean") == {
        True: True,
        False: False,
    }
    assert apply_parser(spark, parse_money, [1.5, 2e10], "double") == {
        1.5: 1.5,
        2e10: 2e10,
    }


def test_parse_tag_array_formats(spark):
    cases = {
        '["a"," b ","",null]': ["a", "b"],
        '["A","a","a"]': ["A", "a", "a"],
        '["\\t\N{NO-BREAK SPACE}a  b\N{EM SPACE}"]': ["a  b"],
        '["Cr\\u00eape, \\"pan\\""]': ['Crêpe, "pan"'],
        "[1,true]": ["1", "true"],
        '["a",["b"]]': ["a", '["b"]'],
        "[]": [],
        '[" "]': [],
    }
    cases |= dict.fromkeys(
        [None, "", '["a"', '["a",]', "['a']", '{"a":1}', '"a"', "null", "[NaN]"]
    )
    assert apply_parser(spark, parse_tag_array, cases) == cases


def test_tags_match_whole_items_and_propagate_null(spark):
    rows = [(["b", "LOCKBOX", "B"],), (["Spare lockbox"],), ([],), (None,)]
    df = create_small_df(spark, rows, "tags array<string>")
    assert df.select(has_tag("tags", "Lockbox"), normalize_tags("tags")).collect() == [
        (True, ["b", "lockbox"]),
        (False, ["spare lockbox"]),
        (False, []),
        (None, None),
    ]


def test_parsers_are_callable_from_sql(spark):
    register_sql_functions(spark)
    query = """SELECT parse_money('$1,000.50'), parse_flag(' T'), parse_tag_array('[" a"]')"""
    assert spark.sql(query).first() == (Decimal("1000.5"), True, ["a"])


def test_percent_rounds_once_half_away_from_zero(spark):
    cases = {
        ("2124996", "10000000"): 21.2,
        ("212499999999.999999999", "1000000000000"): 21.2,
        ("2125", "10000"): 21.3,
        ("-2125", "10000"): -21.3,
        ("2125", "-10000"): -21.3,
        (NINES, NINES): 100.0,
        ("1000000000000", "0.000000001"): 1e12 / 1e-9 * 100,
        ("1", "0"): None,
        (None, "1"): None,
    }
    assert apply_to_pairs(spark, money.percent, cases) == list(cases.values())


def test_difference_keeps_nine_decimals_without_overflow(spark):
    results = apply_to_pairs(
        spark, money.difference, [("1.000000003", "1"), (NINES, "1"), ("1", None)]
    )
    assert results == [Decimal("0.000000003"), Decimal(int(NINES) - 1), None]


def test_mean_keeps_nine_decimals_without_overflow(spark):
    pairs = [("1", NINES), ("1", None), ("0", None), (None, None)]
    means = apply_to_pairs(
        spark, lambda a, b: array(money.mean(a), money.mean(b)), pairs
    )
    assert means == [[Decimal("0.666666667"), Decimal(NINES)]]
