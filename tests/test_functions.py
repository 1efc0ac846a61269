import itertools
import math
import random
import re
import struct
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit

from ordermill.functions import numbers
from ordermill.functions.dates import is_in_months, build_months_predicate
from ordermill.functions.text import has_text, shape
from ordermill.period import Period
from tests.comparison import to_tuples
from tests.plain_python import plain_decimal
from tests.rows import make_df


def test_formats_doubles_as_shortest_plain_decimal(spark):
    rng = random.Random(0)
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        5.0,
        -100.0,
        1e-3,
        5e-4,
        1e7,
        23456789.5,
        2e23,
        1e23,
        0.1 + 0.2,
    ]
    values += [2.0**power for power in range(-1074, 1024, 7)] + [
        step * 5e-324 for step in range(1, 300)
    ]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    values += [-(10 ** rng.uniform(-6, 20)) for _ in range(2000)]
    formatted_df = make_df(spark, [(value,) for value in values], "x double").select(
        numbers.format_plain_decimal("x")
    )
    assert to_tuples(formatted_df) == [(plain_decimal(value),) for value in values]


def test_number_patterns_match_only_positive_plain_numbers(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("01.-\n", repeat=length)
    ]
    result_df = make_df(spark, [(text,) for text in texts], "x string").select(
        "x",
        numbers.is_positive_integer_string("x"),
        numbers.is_positive_decimal_string("x"),
    )
    for text, is_integer, is_decimal in to_tuples(result_df):
        assert is_integer == bool(
            re.fullmatch(r"[0-9]+(\.0*)?", text) and Decimal(text) > 0
        ), text
        assert is_decimal == bool(
            re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) and Decimal(text) > 0
        ), text


def test_has_text_treats_only_ascii_spaces_as_whitespace(spark):
    df = make_df(
        spark, [(None,), ("",), ("  ",), ("\t",), ("\u00a0",), (" a",)], "x string"
    )
    assert [row[0] for row in to_tuples(df.select(has_text("x")))] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_shape_masks_only_letters_and_ascii_digits(spark):
    assert (
        spark.range(1).select(shape(lit("Яя-09 ５😀\n"))).first()[0] == "AA-99 ５😀\n"
    )


def test_period_computes_month_boundaries():
    assert Period.month_of(date(2024, 2, 10)) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert Period.month_of().start == date.today().replace(day=1)
    assert Period(date(2023, 12, 31), date(2024, 1, 1)).months() == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


def test_reversed_period_is_empty(spark):
    period = Period(date(2024, 1, 20), date(2024, 1, 10))
    assert period.months() == []
    assert spark.range(1).select(period.days()).first()[0] == []


def test_months_predicate_merges_adjacent_months_and_is_never_null(spark):
    months = [date(2023, 12, 1), date(2024, 1, 1), date(2024, 3, 1)]
    assert build_months_predicate(months, "day").count(">=") == 2
    days = [
        None,
        date(2023, 11, 30),
        date(2023, 12, 1),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 3, 31),
    ]
    result_df = make_df(spark, [(day,) for day in days], "day date").select(
        is_in_months(months, "day"),
        is_in_months([None], "day"),
        is_in_months([], "day"),
    )
    assert list(zip(*to_tuples(result_df), strict=True)) == [
        (False, False, True, True, False, True),
        (True, False, False, False, False, False),
        (False,) * 6,
    ]
