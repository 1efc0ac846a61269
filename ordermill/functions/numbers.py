"""Numeric parsing and formatting. Invalid or out-of-range values become null instead of raising."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    java_method,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    transform,
    when,
)

from ordermill.functions.logic import ColumnLike, as_column
from ordermill.schemas import MONEY, MONEY_SUM

# Spark formats doubles in this range without an exponent and with the fewest digits.
_PLAIN_NOTATION_MIN = 1e-3
_PLAIN_NOTATION_LIMIT = 1e7

# Subnormal doubles below this have so little precision that one digit may round-trip where the JVM prints two.
_SINGLE_DIGIT_THRESHOLD = 1e-321

# Java 17 formats some very large and very small doubles with extra digits (2e23 as 1.9999999999999998E23).
# The Jackson formatter bundled with Spark does not.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def is_positive_integer_string(value: ColumnLike) -> Column:
    """Return true for ``5``, ``5.`` and ``5.0``; false for ``0``, ``2.5``, ``+5`` and ``1e1``."""
    return as_column(value).rlike(r"\A0*+[1-9][0-9]*+(?:\.0*+)?\z")


def is_positive_decimal_string(value: ColumnLike) -> Column:
    """Return true for ``5`` and ``0.004``; false for ``0.0``, ``5.``, ``.5`` and ``1e2``."""
    return as_column(value).rlike(r"\A(?=[0.]*+[1-9])[0-9]++(?:\.[0-9]++)?\z")


def parse_number_after_prefix(value: ColumnLike, prefix_length: int = 3) -> Column:
    """Parse the integer after a fixed-length prefix, e.g. 7 for both ``ORD000007`` and ``XYZ7``."""
    digits = substr(value, lit(prefix_length + 1))
    return when(digits.rlike(r"\A *+[+-]?[0-9]++ *+\z"), digits.try_cast("bigint"))


def parse_integer_part(value: ColumnLike) -> Column:
    """Parse a numeric string as an int, ignoring any fractional part."""
    return substring_index(value, ".", 1).try_cast("int")


def to_money(value: ColumnLike) -> Column:
    """Cast to the money type, rounding half up to cents with no floating-point conversion."""
    return as_column(value).try_cast(MONEY)


def from_cents(cents: Column) -> Column:
    return to_money(cents * lit(Decimal("0.01")))


def line_total(quantity: ColumnLike, price: ColumnLike) -> Column:
    """Multiply the quantity by a price that is already rounded to cents."""
    return to_money(as_column(quantity) * as_column(price))


def sum_money(value: ColumnLike = "total_amount") -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return coalesce(F.sum(value), lit(0)).cast(MONEY_SUM)


def format_plain_decimal(value: ColumnLike) -> Column:
    """Format a double as the shortest round-trip string without an exponent, or null if it is not finite.

    A plain cast produces strings like ``1.23456789E7``, which would fail price validation downstream.
    """
    number = as_column(value)
    magnitude = F.abs(number)
    sign = when(number < 0, "-").otherwise("")
    return when(
        ((magnitude >= _PLAIN_NOTATION_MIN) & (magnitude < _PLAIN_NOTATION_LIMIT))
        | (magnitude == 0),
        number.cast("string"),
    ).when(
        magnitude < float("inf"),
        concat(
            sign,
            transform(
                array(_format_shortest_scientific(magnitude)),
                _expand_scientific_notation,
            )[0],
        ),
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    single_digit = format_string("%.0E", magnitude)
    return when(
        (magnitude < _SINGLE_DIGIT_THRESHOLD)
        & (single_digit.cast("double") == magnitude),
        single_digit,
    ).otherwise(
        java_method(lit(_DOUBLE_FORMATTER_CLASS), lit("toString"), magnitude, lit(True))
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = regexp_replace(substring_index(scientific, "E", 1), r"\.|0+\z", "")
    decimal_pos = substring_index(scientific, "E", -1).cast("int") + 1
    return (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(
            decimal_pos >= length(digits),
            concat(rpad(digits, decimal_pos, "0"), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, lit(0)))
    )
