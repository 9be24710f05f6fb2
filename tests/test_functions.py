"""Edge case tests for column expressions."""

import unicodedata
from datetime import date

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from shelfcast.functions import parsing
from shelfcast.functions.aggregates import value_with_max_weight, units
from shelfcast.functions.keys import concat_id_digits, hash_if_long
from shelfcast.functions.periods import sold_in_years
from shelfcast.functions.text import normalize_text, normalize_path, names_phrase
from shelfcast.session import create_small_df
from tests.support.tables import collect_rows


def assert_values(spark, schema, expression, expected):
    """Assert that the expression matches ``expected``, which maps each input (a value or tuple) to its output."""
    rows = [value if isinstance(value, tuple) else (value,) for value in expected]
    actual = {
        row[:-1]: row[-1]
        for row in collect_rows(
            create_small_df(spark, schema, rows).select("*", expression)
        )
    }
    assert actual == dict(zip(rows, expected.values(), strict=True))


@pytest.mark.parametrize(
    ("parse", "fitting", "misfits"),
    [
        (
            parsing.parse_integer,
            {"5": 5, "-5.0": -5, "007": 7, str(-(2**63)): -(2**63)},
            [" 5", "+5", "5\n", "5.", "5.00", "2.5", "1e3", "٥", str(2**63)],
        ),
        (
            parsing.parse_day,
            {"2020-02-29": date(2020, 2, 29), "0217-05-05 23:59:59": date(217, 5, 5)},
            [
                "2019-02-29",
                "2019-1-5",
                "2019-01",
                "0000-01-01",
                "2019-01-01 24:00:00",
                "2019-01-01T00:00:00",
            ],
        ),
        (
            parsing.parse_release_date,
            {
                "2019": date(2019, 1, 1),
                "2019-07": date(2019, 7, 1),
                "2019-07-31": date(2019, 7, 31),
            },
            ["19", "2019-13", "2019-7", "2019-07-01 00:00:00"],
        ),
        (
            parsing.parse_boolean,
            {"True": True, "FALSE": False},
            ["yes", "1", "t", " true"],
        ),
    ],
    ids=["integer", "day", "release_date", "boolean"],
)
def test_parsers_convert_valid_strings_and_return_null_otherwise(
    spark, parse, fitting, misfits
):
    assert_values(
        spark,
        {"text": "string"},
        parse(F.col("text")),
        fitting | dict.fromkeys([*misfits, "", None]),
    )


def test_serial_dates_use_workbook_date_system(spark):
    expected = {
        ("42737", False): date(2017, 1, 2),
        ("42737.99", False): date(2017, 1, 2),
        ("41275", True): date(2017, 1, 2),
        ("59", False): date(1900, 2, 28),
        ("60", False): None,
        ("61", False): date(1900, 3, 1),
        ("0", True): date(1904, 1, 1),
        ("-0.5", True): None,
        ("1E30", False): None,
    }
    parsed_date = parsing.parse_serial_date(F.col("digits"), F.col("from_1904"))
    assert_values(
        spark, {"digits": "string", "from_1904": "boolean"}, parsed_date, expected
    )


def test_ids_are_concatenated_without_separator(spark):
    expected = {
        (1, 11): 111,
        (11, 1): 111,
        (0, 5): 5,
        (-1, 2): -12,
        (1, -2): None,
        (10**10, 10**10): None,
    }
    composite_key = concat_id_digits(["line", "brand"], with_period=False).try_cast(
        "bigint"
    )
    assert_values(
        spark,
        {"line": "bigint", "brand": "bigint"},
        composite_key,
        expected | {(None, 1): None},
    )


def test_period_is_padded_to_two_digit_month_and_four_digit_year(spark):
    expected = {
        (7, 1, 2017): "7012017",
        (7, 12, 217): "7120217",
        (7, 1, 20170): "70120170",
        (7, None, None): None,
    }
    schema = dict.fromkeys(["brand", "mes_venda", "ano_venda"], "bigint")
    assert_values(
        spark, schema, concat_id_digits(["brand"], with_period=True), expected
    )


def test_phrase_is_matched_literally(spark):
    phrase = "Cé 1_0%"
    non_matches = [
        phrase.lower(),
        "Ce 1_0%",
        unicodedata.normalize("NFD", phrase),
        "Cé 100 off",
    ]
    expected = {f"<{phrase}>": True, None: None} | dict.fromkeys(non_matches, False)
    assert_values(spark, {"name": "string"}, names_phrase(phrase), expected)


def test_normalize_text_strips_accents_lowercases_and_collapses_whitespace(spark):
    expected = {
        "AÇÃO\N{NO-BREAK SPACE}\t\r\n É": "acao e",
        "E\N{COMBINING ACUTE ACCENT}": "e",
        "ｚ": "ｚ",
        None: None,
    }
    assert_values(spark, {"text": "string"}, normalize_text(F.col("text")), expected)


def test_normalize_path_strips_copy_suffixes_but_preserves_year(spark):
    path_variants = [
        "in/Relatório 2017.xlsx",
        "in/RELATORIO_2017 (1).XLSX",
        "in/Relatório-2017 (2) - cópia.xlsx",
    ]
    expected = dict.fromkeys(path_variants, "in/relatorio2017.xlsx") | {
        "in (1)/R 2018.xlsx": "in(1)/r2018.xlsx"
    }
    assert_values(spark, {"path": "string"}, normalize_path(F.col("path")), expected)


def test_hash_if_long_keeps_distinct_strings_distinct(spark):
    texts = [None, "", "short", "x" * 63, "x" * 64, "x" * 9000 + "a", "x" * 9000 + "b"]
    keys = collect_rows(
        create_small_df(spark, {"text": "string"}, zip(texts * 2)).select(
            hash_if_long("text")
        )
    )
    assert len(set(keys)) == len(texts)
    assert all(len(text or "") <= 64 for (text,) in keys)


def test_year_filter_includes_boundaries_and_none_matches_null_dates(spark):
    days = [
        None,
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2018, 12, 31),
        date(2019, 1, 1),
    ]
    sales_df = create_small_df(spark, {"data_venda": "date"}, zip(days))
    assert [
        day for (day,) in collect_rows(sales_df.filter(sold_in_years([2018, None])))
    ] == [None, *days[2:4]]
    assert sales_df.filter(sold_in_years([])).isEmpty()


def test_value_with_max_weight_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_small_df(
        spark,
        {"label": "string", "weight": "bigint"},
        [(None, 9), ("b", 2), ("Z", 2), ("A", -(2**63))],
    )
    assert df.agg(value_with_max_weight("label", "weight")).first()[0] == "Z"


def test_sum_raises_on_bigint_overflow(spark):
    with pytest.raises(ArithmeticException):
        create_small_df(spark, {"qtd_venda": "bigint"}, [(2**63 - 1,), (1,)]).agg(
            units()
        ).collect()
