"""Synthetic order generation and defect injection, for testing the warehouse at scale without real data.

Every value is derived from the seed and the row's ``ingest_seq``, so the output is independent of partitioning.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    format_string,
    lit,
    timestamp_add,
    when,
)

from ordermill.functions.draws import RandomSampler
from ordermill.functions.logic import concat_matching_names
from ordermill.functions.numbers import line_total
from ordermill.operators.landing import cast_to_string
from ordermill.operators.ordered import add_row_numbers
from ordermill.period import Period
from ordermill.schemas import ORDER_COLUMNS, RAW_ORDERS
from ordermill.vocabulary import CATEGORIES

# Formats and value ranges for synthetic orders.
ORDER_ID_FORMAT = "ORD%06d"
ORDER_DATE_RANGE = Period(date(2023, 1, 1), date(2024, 12, 31))
STATUSES = ("завершен", "отменен", "в ожидании", "отправлен")
REGIONS = ("Москва", "Санкт-Петербург", "Новосибирск", "Екатеринбург")
MAX_QUANTITY = 10
PRICE_RANGE = (10, 1000)

# Fraction of rows in which each column is corrupted.
DEFECT_RATES = {
    "order_id": 0.02,
    "customer_id": 0.10,
    "order_date": 0.10,
    "product_category": 0.02,
    "product_name": 0.02,
    "quantity": 0.02,
    "price": 0.02,
    "total_amount": 0.06,
    "status": 0.02,
    "region": 0.20,
}

# Replacement values and suffixes used to corrupt a column.
BAD_DATES = ("2023-13-01", "не дата", None)
BAD_QUANTITIES = ("-1", None)
BAD_PRICES = ("-100.0", None)
BAD_TOTAL_RANGE = (-100, 10000)
CATEGORY_TYPO = "а"
STATUS_TYPO = "_error"

_CONSONANTS = "бвгдзклмнпрст"
_VOWELS = "аеиоу"
_ROWS_PER_TASK = 2_000_000


def generate_orders(sequence_df: DataFrame, seed: int = 0) -> DataFrame:
    """Generate one valid, typed order per ``ingest_seq`` in ``sequence_df``, deriving the order id from it."""
    sampler = RandomSampler(seed)
    num_days = (ORDER_DATE_RANGE.end - ORDER_DATE_RANGE.start).days + 1
    order_date = date_add(
        lit(ORDER_DATE_RANGE.start), sampler.below("order_date", num_days).cast("int")
    )
    quantity = (sampler.below("quantity", MAX_QUANTITY) + 1).cast("int")
    price = sampler.amount("price", *PRICE_RANGE)
    orders_df = sequence_df.select("ingest_seq").withColumns(
        {
            "received_at": timestamp_add(
                "SECOND", sampler.below("time", 86400), order_date.cast("timestamp_ntz")
            ),
            "order_id": _format_order_id(col("ingest_seq")),
            "customer_id": sampler.uuid("customer_id"),
            "order_date": order_date,
            "product_category": sampler.choice("product_category", CATEGORIES),
            "product_name": _random_word(sampler),
            "quantity": quantity,
            "price": price,
            "total_amount": line_total(quantity, price),
            "status": sampler.choice("status", STATUSES),
            "region": sampler.choice("region", REGIONS),
        }
    )
    return orders_df.select(*RAW_ORDERS.names)


def _format_order_id(number: Column) -> Column:
    return format_string(ORDER_ID_FORMAT, number)


def _random_word(sampler: RandomSampler) -> Column:
    alphabets = (_CONSONANTS, _VOWELS, _CONSONANTS, _VOWELS, _CONSONANTS)
    return concat(
        *(
            sampler.choice(f"letter {index}", letters)
            for index, letters in enumerate(alphabets)
        )
    )


def inject_defects(
    raw_df: DataFrame, seed: int = 0, rates: Mapping[str, float] = DEFECT_RATES
) -> DataFrame:
    """Corrupt each string column independently at its rate, listing the affected columns in ``defects``."""
    sampler = RandomSampler(seed)
    defect_flags = _build_defect_flags(sampler, rates)
    with_duplicates_df = _inject_duplicate_ids(
        raw_df, defect_flags["order_id"], sampler
    )
    return with_duplicates_df.withColumns(
        _build_corrupted_columns(sampler, defect_flags)
        | {"defects": concat_matching_names(defect_flags)}
    )


def _build_defect_flags(
    sampler: RandomSampler, rates: Mapping[str, float]
) -> dict[str, Column]:
    if unknown_columns := set(rates) - set(ORDER_COLUMNS):
        raise ValueError(f"no defect is defined for {sorted(unknown_columns)}")
    return {
        name: sampler.chance(f"hit {name}", rates.get(name, 0))
        for name in ORDER_COLUMNS
    }


def _build_corrupted_columns(
    sampler: RandomSampler, defect_flags: Mapping[str, Column]
) -> dict[str, Column]:
    bad_values = {
        "customer_id": lit(None),
        "order_date": sampler.choice("bad date", BAD_DATES),
        "product_category": concat("product_category", lit(CATEGORY_TYPO)),
        "product_name": lit(None),
        "quantity": sampler.choice("bad quantity", BAD_QUANTITIES),
        "price": sampler.choice("bad price", BAD_PRICES),
        "total_amount": sampler.amount("bad total", *BAD_TOTAL_RANGE).cast("string"),
        "status": concat("status", lit(STATUS_TYPO)),
        "region": lit(None),
    }
    return {
        name: when(defect_flags[name], value).otherwise(col(name))
        for name, value in bad_values.items()
    }


def _inject_duplicate_ids(
    raw_df: DataFrame, is_flagged: Column, sampler: RandomSampler
) -> DataFrame:
    """Give each flagged row the id of a uniformly sampled row at or before it. Only flagged rows are shuffled in full."""
    ids_df = add_row_numbers(
        raw_df.select("ingest_seq", "order_id"), ["ingest_seq"], "place", start=0
    )
    sampled_positions_df = ids_df.where(is_flagged).select(
        "ingest_seq", sampler.below("donor", col("place") + 1).alias("place")
    )
    duplicate_ids_df = sampled_positions_df.join(
        ids_df.select("place", "order_id"), "place"
    ).drop("place")
    return raw_df.where(~is_flagged).unionByName(
        raw_df.where(is_flagged).drop("order_id").join(duplicate_ids_df, "ingest_seq")
    )


def generate_dirty_batch(
    spark: SparkSession,
    row_count: int = 100_000,
    seed: int = 0,
    rates: Mapping[str, float] = DEFECT_RATES,
) -> DataFrame:
    """Generate ``row_count`` raw orders with defects, ready to load into the landing table.

    Order ids are sequential, so duplicate ids can be computed rather than looked up, which avoids a shuffle.
    """
    sampler = RandomSampler(seed)
    defect_flags = _build_defect_flags(sampler, rates)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    orders_df = cast_to_string(
        generate_orders(
            spark.range(row_count, numPartitions=num_partitions).toDF("ingest_seq"),
            seed,
        )
    )
    duplicate_id = _format_order_id(sampler.below("donor", col("ingest_seq") + 1))
    order_id = when(defect_flags["order_id"], duplicate_id).otherwise(col("order_id"))
    return orders_df.withColumns(
        _build_corrupted_columns(sampler, defect_flags) | {"order_id": order_id}
    )
