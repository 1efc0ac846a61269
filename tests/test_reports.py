"""Test reports against hand-computed results on small inputs, covering ties, boundaries and nulls."""

from datetime import date, datetime
from decimal import Decimal

from ordermill.analytics.customers import compute_rfm_scores
from ordermill.analytics.products import classify_products_abc
from ordermill.analytics.revenue import compute_daily_trend
from ordermill.analytics.statuses import build_status_history
from ordermill.operators.frames import create_dataframe
from ordermill.operators.star import with_member_id
from ordermill.period import Period
from ordermill.quality.cleanse_reports import preview_reload
from ordermill.quality.track_record import find_failure_streaks
from ordermill.schemas import DQ_LOG, ORDER_COLUMNS, QUANTITY
from tests.comparison import to_multiset, to_tuples
from tests.rows import JANUARY, clean_orders, make_df, make_mart_orders, raw_orders


def january_timestamp(day):
    return day and datetime(2023, 1, day)


def to_decimal(amount):
    return None if amount is None else Decimal(amount)


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark):
    orders = [
        ("a", 31, 10),
        ("a", 1, 10),
        ("b", 31, 20),
        ("c", 21, 5),
        ("d", 11, None),
        ("e", 1, -1),
        (" ", 31, 9),
    ]
    rows = [
        {
            "customer_id": customer_id,
            "order_date": date(2023, 1, day),
            "total_amount": to_decimal(amount),
        }
        for customer_id, day, amount in orders
    ]
    rows += [
        {"customer_id": "e", "order_date": day} for day in (date(2023, 2, 1), None)
    ]
    assert sorted(
        to_tuples(compute_rfm_scores(clean_orders(spark, *rows), JANUARY.end))
    ) == [
        ("a", 0, 2, 20, 4, 5, 4),
        ("b", 0, 1, 20, 4, 1, 4),
        ("c", 10, 1, 5, 3, 1, 3),
        ("d", 20, 1, 0, 2, 1, 2),
        ("e", 30, 1, -1, 1, 1, 1),
    ]


def test_abc_class_changes_when_preceding_share_equals_threshold(spark):
    sales = [
        ("x", 50),
        ("x", 15),
        ("a", 15),
        ("B", 15),
        ("y", 5),
        ("y", None),
        ("refunded", 0),
        ("  ", 99),
        (None, 99),
    ]
    mart_df = make_mart_orders(
        spark,
        *(
            {"product_name": name, "total_amount": to_decimal(amount)}
            for name, amount in sales
        ),
    )
    assert to_tuples(classify_products_abc(mart_df).orderBy("place")) == [
        ("x", 65, 1, 0.65, "A"),
        ("B", 15, 2, 0.8, "A"),
        ("a", 15, 3, 0.95, "B"),
        ("y", 5, 4, 1.0, "C"),
    ]


def test_failure_streaks_skip_errors_and_break_timestamp_ties_by_id(spark):
    runs = [
        (9, 1, "failed", "Обнаружено 7 строк"),
        (2, 2, "error", "Обнаружено 99 строк"),
        (3, None, "passed", None),
        (4, 3, "failed", "Обнаружено 012 строк"),
        (5, 3, "passed", None),
        (6, 3, "failed", "Обнаружено 5"),
        (7, 4, "Passed", None),
    ]
    log_rows = [
        (check_id, "полнота", "central", january_timestamp(day), status, message)
        for check_id, day, status, message in runs
    ]
    log_rows.append((8, "полнота", "branch", january_timestamp(5), "passed", None))
    assert sorted(
        to_tuples(
            find_failure_streaks(create_dataframe(spark, log_rows, DQ_LOG)).drop(
                "table_name", "check_type"
            )
        )
    ) == [
        (6, january_timestamp(3), 1, None, None),
        (9, january_timestamp(1), 2, january_timestamp(3), 12),
    ]


def test_daily_trend_looks_back_before_period_and_resets_year_to_date(spark):
    sales = {
        date(2022, 1, 2): 1,
        date(2022, 12, 25): 10,
        date(2022, 12, 26): 100,
        date(2023, 1, 1): 1000,
        None: 7,
    }
    rows = [
        {"order_date": day, "total_amount": to_decimal(amount)}
        for day, amount in sales.items()
    ]
    rows += [{"order_date": date(2023, 1, 2), "total_amount": None}]
    rows += [{"region": "Омск", "order_date": None}, {"region": ""}]
    days = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 2)]
    assert sorted(
        to_tuples(
            compute_daily_trend(
                make_mart_orders(spark, *rows), Period(days[0], days[2])
            )
        )
    ) == [
        *(("Омск", day, 0, 0, 0, 0) for day in days),
        ("Тверь", days[0], 0, 110, 111, 0),
        ("Тверь", days[1], 1000, 1100, 1000, 1),
        ("Тверь", days[2], 0, 1000, 1000, 0),
    ]


def test_status_history_orders_by_ingest_seq_and_adds_version_for_recurring_status(
    spark,
):
    messages = [("new", 9), ("new", 1), ("shipped", None), ("new", 2)]
    rows = [
        {"status": status, "received_at": january_timestamp(day)}
        for status, day in messages
    ]
    rows += [
        {"status": "lost", "price": "0"},
        {"order_id": "XYZ7"},
        {"order_id": "ORD8", "received_at": january_timestamp(3)},
    ]
    assert sorted(to_tuples(build_status_history(raw_orders(spark, *rows)))) == [
        (7, 1, "new", 1, january_timestamp(9), None, False),
        (7, 2, "shipped", 3, None, january_timestamp(2), False),
        (7, 3, "new", 4, january_timestamp(2), None, True),
        (8, 1, "new", 7, january_timestamp(3), None, True),
    ]


def test_quantity_lookup_matches_only_canonical_string(spark):
    members_df = make_df(
        spark,
        list(enumerate(["2", "03", "4.0", " 5", "-1", "many"], start=1)),
        "id long, quantity string",
    )
    orders_df = clean_orders(
        spark, *({"quantity": quantity} for quantity in (2, 2, 3, 4, 5, -1, None))
    )
    result_df = with_member_id(orders_df, QUANTITY, members_df).select(
        "quantity", "quantity_id"
    )
    assert to_multiset(result_df) == {
        (2, 1): 2,
        (3, None): 1,
        (4, None): 1,
        (5, None): 1,
        (-1, 5): 1,
        (None, None): 1,
    }


def test_reload_preview_detects_changed_null_and_shifted_values(spark):
    changes = [
        {"customer_id": "C1"},
        {"order_date": date(2023, 1, 16)},
        {"product_category": "Книги "},
        {"product_name": ""},
        {"quantity": 20},
        {"price": to_decimal("5.01")},
        {"total_amount": to_decimal("10.01")},
        {"status": "new\0"},
        {"region": "тверь"},
        {"status": "ne", "region": "wТверь"},
        {"status": "new10:Тверь", "region": ""},
        {"status": "Тверь", "region": "new"},
        *(
            {name: None}
            for name in ORDER_COLUMNS
            if name not in ("order_id", "order_date")
        ),
    ]
    stored_rows = [
        {"order_id": order_id} | change
        for order_id, change in enumerate([{}, *changes])
    ]
    incoming_rows = [
        {"order_id": f"ORD{order_id}", "quantity": "2.0", "price": "5"}
        for order_id in range(len(stored_rows))
    ]
    preview_df = preview_reload(
        raw_orders(spark, *incoming_rows), clean_orders(spark, *stored_rows), JANUARY
    )
    assert to_multiset(preview_df.select("order_id", "change_type")) == {
        (n, "update"): 1 for n in range(1, len(stored_rows))
    }


def test_reload_preview_counts_duplicates_and_groups_null_ids(spark):
    unchanged_values = {"quantity": "2", "price": "5"}
    raw_df = raw_orders(
        spark,
        unchanged_values,
        unchanged_values | {"order_id": "ORD8"},
        {"order_id": "ORD8"},
        {"order_id": "ORD9"},
    )
    clean_df = clean_orders(
        spark,
        {},
        {},
        {"order_id": 8},
        {"order_id": None},
        {"order_id": None, "total_amount": None},
    )
    assert set(to_tuples(preview_reload(raw_df, clean_df, JANUARY))) == {
        (7, "update", 2, to_decimal(20), to_decimal(10)),
        (9, "insert", 0, None, to_decimal(30)),
        (None, "delete", 2, to_decimal(10), None),
    }
    assert preview_reload(raw_orders(spark), clean_orders(spark), JANUARY).isEmpty()
