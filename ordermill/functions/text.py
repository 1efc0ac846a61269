"""String expressions. Only U+0020 counts as a space; tabs and non-breaking spaces are treated as content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from ordermill.functions.logic import ColumnLike, as_column


def has_text(value: ColumnLike) -> Column:
    """Return false for null, empty and space-only strings, and true otherwise. Never returns null."""
    return as_column(value).isNotNull() & (trim(value) != "")


def normalize_text(value: ColumnLike) -> Column:
    """Trim and lowercase a string so that variants of the same name compare equal."""
    return lower(trim(value))


def find_closest_match(
    value: ColumnLike, choices: Sequence[str], max_distance: int = 2
) -> Column:
    """Return the closest ``choice`` and its Levenshtein ``distance``, or null if none is within ``max_distance``.

    Matching ignores case and leading or trailing spaces. Ties resolve to the choice listed first.
    """
    candidates = [
        struct(
            levenshtein(normalize_text(value), normalize_text(lit(choice))).alias(
                "distance"
            ),
            lit(index).alias("place"),
            lit(choice).alias("choice"),
        )
        for index, choice in enumerate(choices)
    ]
    best_match = array_min(array(*candidates))
    return when(best_match["distance"] <= max_distance, best_match)


def shape(value: ColumnLike) -> Column:
    """Return the string's format pattern, replacing every letter with ``A`` and every ASCII digit with ``9``."""
    return regexp_replace(regexp_replace(value, r"\p{L}", "A"), "[0-8]", "9")
