"""Normalize raw values that are malformed but unambiguous.

No load applies these repairs by default. To opt in, call :func:`repair_text_columns` before cleansing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
)

from ordermill.functions.logic import concat_matching_names
from ordermill.operators.cleanse import (
    PERIOD_RULES,
    CleanseRules,
    rejection_reason,
    get_valid_orders,
)
from ordermill.operators.frames import explode_records
from ordermill.operators.lookup import lookup
from ordermill.schemas import ORDER_COLUMNS
from ordermill.scratch import materialize

_TRIM_WHITESPACE_RULE = (r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")

# Regex replacements per column, applied in order. Ambiguous formats are left unchanged: a comma before
# three digits could be a thousands separator, and a date with slashes could be month-first.
REWRITE_RULES = {
    "order_date": (
        _TRIM_WHITESPACE_RULE,
        (r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z", ""),
        (r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"),
    ),
    "quantity": (_TRIM_WHITESPACE_RULE, (r"\A\+| ?шт\.?\z", "")),
    "price": (
        _TRIM_WHITESPACE_RULE,
        (r" ?р\.?\z|\.\z", ""),
        (r",([0-9]{1,2})\z", ".$1"),
        (r"\A\.", "0."),
    ),
}

# Latin letters and their Cyrillic homoglyphs.
HOMOGLYPHS = ("ABCEHKMOPTXacekopxy", "АВСЕНКМОРТХасекорху")


def _apply_rewrite_rules(name: str) -> Column:
    text = col(name)
    for pattern, replacement in REWRITE_RULES[name]:
        text = regexp_replace(text, pattern, replacement)
    return text


def _match_allowed_value(value: Column, allowed_values: Sequence[str]) -> Column:
    """Map to the allowed value that differs only in case, padding or homoglyphs. Fuzzier matching is unreliable."""

    def normalize(text: Column) -> Column:
        return lower(
            translate(regexp_replace(text, *_TRIM_WHITESPACE_RULE), *HOMOGLYPHS)
        )

    matches = (
        when(normalize(value) == normalize(lit(allowed)), allowed)
        for allowed in allowed_values
    )
    return when(value.isin(*allowed_values), value).otherwise(coalesce(*matches, value))


def repair_text_columns(
    raw_df: DataFrame, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Normalize dates, numbers and category spellings. The ``repaired`` column lists the columns that changed."""
    category = _match_allowed_value(col("product_category"), rules.categories)
    repair_exprs = {name: _apply_rewrite_rules(name) for name in REWRITE_RULES} | {
        "product_category": category
    }
    aliases = {
        name: f"_mended_{name}" for name in ORDER_COLUMNS if name in repair_exprs
    }
    # The generator blocks predicate pushdown, so downstream format checks won't re-evaluate the rewrites.
    combined_df = raw_df.select(
        "*",
        explode_records(
            [{alias: repair_exprs[name] for name, alias in aliases.items()}]
        ),
    )
    changed_columns = concat_matching_names(
        {name: col(alias) != col(name) for name, alias in aliases.items()}
    )
    return combined_df.select(
        *(col(aliases.get(name, name)).alias(name) for name in raw_df.columns),
        changed_columns.alias("repaired"),
    )


def find_recoverable_rows(
    raw_df: DataFrame, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Return rejected rows that are valid after repair, typed. ``new_order`` flags orders with no prior valid row."""
    repaired_df = repair_text_columns(
        raw_df.where(rejection_reason(rules).isNotNull()), rules
    )
    recovered_df = materialize(
        get_valid_orders(repaired_df, rules).select(
            "ingest_seq", *ORDER_COLUMNS, "repaired"
        )
    )
    valid_order_ids = (
        get_valid_orders(raw_df, rules)
        .select("order_id")
        .distinct()
        .withColumn("new_order", lit(False))
    )
    return lookup(recovered_df, valid_order_ids, ["order_id"]).fillna(
        True, ["new_order"]
    )
