from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from ordermill.quality.checks import (
    DependencyCheck,
    RowCheck,
    count_violations,
    build_standard_checks,
    find_violating_rows,
)
from ordermill.quality.queries_sql import DQ_RESULT_LOG_SQL
from ordermill.quality.suite import check_view, evaluate_checks
from tests.comparison import to_tuples
from tests.rows import JANUARY, make_df, make_mart_orders

# Every order has quantity 2 and price 5.00.
ORDERS = [
    (1, date(2023, 1, 1), 10, "new"),
    (1, date(2023, 1, 2), 10, "cancelled"),
    (1, date(2023, 1, 3), 11, "shipped"),
    (None, date(2023, 1, 4), 10, None),
    (None, date(2023, 1, 5), None, "отменен"),
    (2, date(2023, 1, 6), 10, "отменен"),
    (3, date(2023, 1, 7), 0, "отменен"),
    (4, date(2023, 1, 31), 10, "завершен"),
    (4, date(2023, 2, 1), 99, "bad"),
    (2, None, 99, "bad"),
]


@pytest.fixture
def orders(spark):
    overrides = [
        {
            "order_id": order_id,
            "order_date": order_date,
            "total_amount": total and Decimal(total),
            "status": status,
        }
        for order_id, order_date, total, status in ORDERS
    ]
    return make_mart_orders(spark, *overrides)


def test_unresolved_column_in_one_check_does_not_block_other_checks(orders):
    results = evaluate_checks(
        lambda: orders.where(JANUARY.contains()).drop("price"), build_standard_checks()
    )
    assert [result.violations for result in results] == [2, 2, 1, None, 1]
    assert results[3].status == "error"
    assert (
        results[3].error_message.startswith("Ошибка выполнения: ")
        and "price" in results[3].error_message
    )


def test_runtime_error_in_one_check_does_not_block_other_checks(orders):
    raising_check = RowCheck(
        "fragile",
        "is_odd",
        when(col("order_id") == 3, raise_error(lit("bad row"))).isNull(),
    )
    results = evaluate_checks(
        lambda: orders.where(JANUARY.contains()).repartition(2),
        [raising_check, *build_standard_checks()],
    )
    assert [result.violations for result in results] == [None, 2, 2, 1, 2, 1]
    assert "bad row" in results[0].error_message


def test_missing_view_is_logged_as_five_errors(warehouse):
    check_view("no_such_view", warehouse.dq_log, JANUARY)
    assert [row.status for row in warehouse.dq_log.read().collect()] == ["error"] * 5


def test_allowed_statuses_are_configurable(orders):
    checks = build_standard_checks("валидность", statuses=["bad"])
    assert count_violations(orders, checks).first().violations == 7


def test_dependency_check_counts_and_flags_minority_values(spark):
    pairs = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "c"),
        (None, "a"),
        (None, "b"),
    ]
    df = make_df(spark, pairs, "x int, y string")
    check = DependencyCheck("x -> y", "is_odd", "x", "y")
    assert to_tuples(count_violations(df, [check])) == [("x -> y", 7, 1)]
    assert to_tuples(find_violating_rows(df, [check])) == [(1, "b", True)]
