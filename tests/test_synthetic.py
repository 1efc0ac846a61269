import math
import re
import uuid
from collections import Counter
from decimal import Decimal

import pytest

from ordermill.operators.cleanse import get_valid_orders
from ordermill.operators.landing import cast_to_string
from ordermill.schemas import ORDER_COLUMNS
from ordermill.sources import queries, synthetic
from ordermill.sources.snapshot import read_snapshot
from ordermill.vocabulary import CATEGORIES
from tests.comparison import to_multiset


def _add_suffix(text, suffix):
    return None if text is None else text + suffix


def _is_random_total(text):
    return re.fullmatch(r"-?\d+\.\d\d", text or "") and -100 <= Decimal(text) <= 10000


def test_generated_orders_are_valid_and_uniformly_distributed(spark, data_dir):
    orders = synthetic.generate_orders(
        read_snapshot(spark, data_dir, "raw_orders")
    ).collect()
    assert (
        len({order.customer_id for order in orders})
        == read_snapshot(spark, data_dir, "raw_orders").count()
    )
    for order in orders:
        assert (
            order.order_id == f"ORD{order.ingest_seq:06d}"
            and uuid.UUID(order.customer_id).version == 4
        )
        assert (
            synthetic.ORDER_DATE_RANGE.start
            <= order.order_date
            == order.received_at.date()
            <= synthetic.ORDER_DATE_RANGE.end
        )
        assert (
            10 <= order.price <= 1000
            and order.total_amount == order.quantity * order.price
        )
    choices = {
        "product_category": CATEGORIES,
        "status": synthetic.STATUSES,
        "region": synthetic.REGIONS,
        "quantity": range(1, 11),
    }
    for name, values in choices.items():
        expected = dict.fromkeys(values, len(orders) / len(values))
        assert dict(Counter(order[name] for order in orders)) == pytest.approx(
            expected, rel=0.15
        )


def test_defects_match_configured_rates_and_leave_other_values_unchanged(
    spark, any_dir
):
    original_rows = {
        row.ingest_seq: row
        for row in read_snapshot(spark, any_dir, "raw_orders").collect()
    }
    first_seq_by_order_id = {
        original_rows[ingest_seq].order_id: ingest_seq
        for ingest_seq in sorted(original_rows, reverse=True)
    }
    dirty_rows = queries.inject_defects(spark, any_dir).collect()
    assert sorted(row.ingest_seq for row in dirty_rows) == sorted(original_rows)

    defect_counts = Counter()
    for row in dirty_rows:
        original, defect_columns = original_rows[row.ingest_seq], (
            row.defects.split(",") if row.defects else []
        )
        has_expected_defect = {
            "order_id": first_seq_by_order_id[row.order_id] <= row.ingest_seq,
            "order_date": row.order_date in ("2023-13-01", "не дата", None),
            "product_category": row.product_category
            == _add_suffix(original.product_category, "а"),
            "status": row.status == _add_suffix(original.status, "_error"),
            "quantity": row.quantity in ("-1", None),
            "price": row.price in ("-100.0", None),
            "total_amount": _is_random_total(row.total_amount),
        }
        assert defect_columns == [
            name for name in ORDER_COLUMNS if name in defect_columns
        ]
        assert all(
            has_expected_defect.get(name, row[name] is None) for name in defect_columns
        )
        assert all(
            row[name] == original[name]
            for name in original.asDict()
            if name not in defect_columns
        )
        defect_counts.update(defect_columns)
    for name, rate in synthetic.DEFECT_RATES.items():
        assert (
            abs(defect_counts[name] - len(dirty_rows) * rate)
            <= 5 * math.sqrt(len(dirty_rows) * rate) + 1
        )
    assert any(
        row.order_id != original_rows[row.ingest_seq].order_id for row in dirty_rows
    )


def test_defects_depend_on_seed_but_not_partitioning(spark, odd_dir):
    raw_df = read_snapshot(spark, odd_dir, "raw_orders")
    dirty_rows = to_multiset(synthetic.inject_defects(raw_df, seed=1))
    assert dirty_rows == to_multiset(
        synthetic.inject_defects(raw_df.repartition(7), seed=1)
    )
    assert dirty_rows != to_multiset(synthetic.inject_defects(raw_df, seed=2))


def test_defect_rates_are_configurable(spark, odd_dir):
    raw_df = read_snapshot(spark, odd_dir, "raw_orders")
    assert {
        row.defects
        for row in synthetic.inject_defects(raw_df, rates={"region": 1}).collect()
    } == {"region"}
    with pytest.raises(ValueError, match="colour"):
        synthetic.inject_defects(raw_df, rates={"colour": 0.5})


def test_dirty_batch_equals_generated_orders_with_injected_defects(spark):
    valid_df = cast_to_string(
        synthetic.generate_orders(spark.range(2000).toDF("ingest_seq"), seed=3)
    )
    dirty_df = synthetic.inject_defects(valid_df, seed=3).drop("defects")
    assert to_multiset(
        synthetic.generate_dirty_batch(spark, 2000, seed=3)
    ) == to_multiset(dirty_df)


def test_dirty_batch_is_about_60_percent_valid(spark):
    assert get_valid_orders(
        synthetic.generate_dirty_batch(spark, 20_000)
    ).count() / 20_000 == pytest.approx(0.598, abs=0.015)
