from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ordermill.operators.cleanse import (
    FULL_REBUILD_RULES,
    PERIOD_RULES,
    cleanse,
    get_rejected_rows,
    get_valid_orders,
)
from ordermill.operators.repair import repair_text_columns
from ordermill.period import STANDARD_PERIOD
from tests.comparison import to_tuples
from tests.rows import raw_orders

# Each case overrides one column of the default order (quantity 3, price 10.00); malformed values are synthetic.
# Fields: column, value, expected full-rebuild total (None if rejected), expected period-cleanse rejection reason.
EDGE_CASES = [
    ("total_amount", None, "30.00", None),
    ("order_id", "XYZ7", "30.00", None),
    ("order_id", "ORDabc", None, "conversion"),
    ("order_id", "", None, "missing"),
    ("customer_id", None, None, "missing"),
    ("customer_id", " ", "30.00", "missing"),
    ("region", "\t", "30.00", None),
    ("order_date", "2023-13-01", None, "date"),
    ("order_date", "не дата", None, "date"),
    ("order_date", "2023-1-5", None, "date"),
    ("order_date", "2023-01-15\n", None, "date"),
    ("order_date", "2023-02-30", None, "conversion"),
    ("order_date", "2021-02-30", None, "period"),
    ("order_date", "2019-12-31", None, "date"),
    ("order_date", "2025-01-31", "30.00", None),
    ("order_date", "2025-02-01", "30.00", "period"),
    ("quantity", "5.0", "50.00", None),
    ("quantity", "5.", "50.00", None),
    ("quantity", "2.5", None, "quantity"),
    ("quantity", "0", None, "quantity"),
    ("quantity", "-1.0", None, "quantity"),
    ("quantity", "3000000000", None, "conversion"),
    ("price", "5.", None, "price"),
    ("price", "1e2", None, "price"),
    ("price", "0.004", "0.00", None),
    ("price", "1.005", "3.03", None),
    ("price", "50000000", None, "conversion"),
    ("product_category", "Книгиа", None, "category"),
    ("product_category", " Книги", None, "category"),
    ("status", "отменен_error", "30.00", None),
]


@pytest.fixture
def edge_rows(spark):
    overrides = [
        {"order_id": f"ORD{100 + index}", case[0]: case[1]}
        for index, case in enumerate(EDGE_CASES)
    ]
    return raw_orders(spark, *overrides)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_full_rebuild_converts_edge_cases(edge_rows, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    totals = dict(
        to_tuples(
            get_valid_orders(edge_rows, FULL_REBUILD_RULES).select(
                "ingest_seq", "total_amount"
            )
        )
    )
    assert totals == {
        ingest_seq: Decimal(case[2])
        for ingest_seq, case in enumerate(EDGE_CASES, start=1)
        if case[2]
    }


def test_period_cleanse_reports_first_rejection_reason(edge_rows):
    reasons = dict(
        to_tuples(
            get_rejected_rows(edge_rows, period=STANDARD_PERIOD).select(
                "ingest_seq", "reason"
            )
        )
    )
    assert reasons == {
        ingest_seq: case[3]
        for ingest_seq, case in enumerate(EDGE_CASES, start=1)
        if case[3]
    }
    assert cleanse(edge_rows, period=STANDARD_PERIOD).count() == len(EDGE_CASES) - len(
        reasons
    )


def test_deduplication_keeps_first_valid_row(spark):
    raw_df = raw_orders(
        spark,
        {"price": "0"},
        {"order_id": "XYZ7", "status": "second"},
        {"status": "third"},
    )
    assert to_tuples(cleanse(raw_df).select("order_id", "status")) == [(7, "second")]


def test_labels_are_truncated_to_fifty_code_points_without_trimming(spark):
    raw_df = raw_orders(
        spark, {"product_name": "😀" * 60, "region": " Омск ", "customer_id": "c" * 80}
    )
    order = cleanse(raw_df).first()
    assert (order.product_name, order.region, order.customer_id) == (
        "😀" * 50,
        " Омск ",
        "c" * 80,
    )


@pytest.mark.parametrize(
    ("column", "value"), [case[:2] for case in EDGE_CASES if case[3] == "conversion"]
)
def test_strict_rules_raise_on_conversion_error_even_in_duplicate_row(
    spark, column, value
):
    with pytest.raises(PySparkException, match="ingest_seq 2 cannot be converted"):
        cleanse(
            raw_orders(spark, {}, {column: value}), replace(PERIOD_RULES, strict=True)
        ).count()


def test_strict_rules_still_drop_malformed_and_out_of_period_rows(spark):
    raw_df = raw_orders(spark, {}, {"quantity": "many"}, {"order_date": "2021-02-30"})
    assert (
        cleanse(raw_df, replace(PERIOD_RULES, strict=True), STANDARD_PERIOD).count()
        == 1
    )


def test_repair_normalizes_only_unambiguous_values(spark):
    # The malformed values are synthetic test data.
    unambiguous = {
        "order_date": " 15.01.2023\n",
        "quantity": "+3 шт",
        "price": "10,5 р.",
        "product_category": " KHИГИ",
    }
    ambiguous = [{"price": "1,500"}, {"order_date": "01/02/2023"}]
    ambiguous += [
        {"product_category": name} for name in ("Уценка", "Торт", "Спирт", "книгиа")
    ]
    valid_df = get_valid_orders(
        repair_text_columns(raw_orders(spark, {}, unambiguous, *ambiguous))
    )
    assert to_tuples(valid_df.select("total_amount", "repaired")) == [
        (Decimal("30.00"), ""),
        (Decimal("31.50"), "order_date,product_category,quantity,price"),
    ]


def test_rules_are_configurable(spark):
    raw_df = raw_orders(
        spark, {"product_category": "Игры", "order_date": "2031-01-01"}, {}
    )
    rules = replace(PERIOD_RULES, categories=["Игры"], last_year=2031)
    assert to_tuples(get_valid_orders(raw_df, rules).select("ingest_seq")) == [(1,)]
