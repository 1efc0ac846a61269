"""Jobs that load the landing table, either from a full batch or incrementally from a drop folder."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from ordermill import filesystem
from ordermill.functions.dates import month_of
from ordermill.operators.landing import cast_to_string, exceeds_max_length
from ordermill.operators.lookup import lookup
from ordermill.plans.jobs import job
from ordermill.schemas import DATE, INT, LONG, RAW_ORDERS, TEXT, schema
from ordermill.scratch import materialize
from ordermill.sources import delimited
from ordermill.sources.ledger import KeyedTable
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse

LANDED = "landed"
TOO_LONG = "too_long"
UNREADABLE = "unreadable"
UNDATED_DELIVERY = "undated"

_DELIVERY_NAME_PATTERN = re.compile(rf"[0-9]{{4}}-(0[1-9]|1[0-2])|{UNDATED_DELIVERY}")
_DELIVERY_COLUMNS = {"delivery": TEXT, "delivery_month": DATE, "run_number": INT}


@dataclass(frozen=True)
class LandingReport:
    landed: int
    refused: int


@dataclass(frozen=True)
class DeliveryReport:
    run_number: int
    deliveries: list[str]
    landed: int
    refused: int


@job
def land_batch(
    warehouse: Warehouse, batch: DataFrame, strict: bool = False
) -> LandingReport:
    """Overwrite the landing table with ``batch`` cast to strings, in one pass without a shuffle.

    A row with an oversized value is rejected, never truncated. With ``strict``, it fails the load instead.
    """
    is_within_limit = ~exceeds_max_length()
    if strict:
        message = format_string(
            "the row with ingest_seq %s has an over-long value", "ingest_seq"
        )
        is_within_limit = when(is_within_limit, True).otherwise(raise_error(message))
    landed_count = warehouse.raw.overwrite(
        cast_to_string(batch).where(is_within_limit)
    ).count()
    return LandingReport(landed_count, batch.count() - landed_count)


def _landing_outcome() -> Column:
    is_malformed = isnotnull("record") | isnull("ingest_seq")
    return (
        when(is_malformed, UNREADABLE)
        .when(exceeds_max_length(), TOO_LONG)
        .otherwise(LANDED)
    )


def get_rejected_records_table(warehouse: Warehouse) -> Table:
    """Return the table that stores oversized rows untruncated, and the raw ``record`` text of malformed ones."""
    return warehouse.side_table(
        "refused_records", schema(RAW_ORDERS, file_name=TEXT, record=TEXT, outcome=TEXT)
    )


def _exclude_reloaded_files(quarantined: DataFrame, records: DataFrame) -> DataFrame:
    """Drop the ``quarantined`` rows whose file appears in ``records``.

    ``records`` is not scanned if ``quarantined`` is empty.
    """
    join_key = ["file_name"]
    reloaded_files = lookup(
        records.select(join_key),
        quarantined.select(join_key).distinct(),
        join_key,
        "left_semi",
    ).distinct()
    return lookup(quarantined, reloaded_files, join_key, "left_anti")


@job
def land_files(
    warehouse: Warehouse, folder: str, line_end: str = "\n"
) -> LandingReport:
    """Overwrite the landing table with a folder of CSV files.

    Malformed and oversized records go to ``refused_records``. They replace any records quarantined
    earlier from files with the same names, so retries are idempotent.
    """
    records = delimited.parse_csv(
        warehouse.spark, [folder], RAW_ORDERS, line_end, {"outcome": _landing_outcome()}
    )
    rejected = records.where(col("outcome") != LANDED)
    quarantine = get_rejected_records_table(warehouse)
    quarantine.overwrite(
        _exclude_reloaded_files(quarantine.read(), records).unionByName(
            rejected.drop("folder_name")
        )
    )
    return LandingReport(
        warehouse.raw.overwrite(records.where(col("outcome") == LANDED)).count(),
        rejected.count(),
    )


def get_delivery_receipts_table(warehouse: Warehouse) -> Table:
    """Return the table that maps each landed ``ingest_seq`` to its delivery and run."""
    return warehouse.side_table(
        "delivery_receipts",
        schema(ingest_seq=LONG, **_DELIVERY_COLUMNS),
        "delivery_month",
    )


def get_delivery_quarantine_table(warehouse: Warehouse) -> Table:
    quarantine_schema = schema(
        get_rejected_records_table(warehouse).schema, **_DELIVERY_COLUMNS
    )
    return warehouse.side_table(
        "delivery_quarantine", quarantine_schema, "delivery_month"
    )


@job
def land_deliveries(
    warehouse: Warehouse, folder: str, line_end: str = "\n"
) -> DeliveryReport:
    """Ingest new and changed deliveries from a drop folder. Unchanged deliveries aren't read.

    A delivery is a subfolder of CSV files named ``YYYY-MM`` or ``undated``. A redelivery replaces all of
    that delivery's rows in the landing and quarantine tables; removing the subfolder leaves them in place.
    Receipts are written before the rows and the fingerprint is committed last, so a retry finds and
    replaces anything left by an interrupted run.
    """
    spark = warehouse.spark
    receipts = get_delivery_receipts_table(warehouse)
    metadata = receipts.manifest().notes
    delivery_names = filter(
        _DELIVERY_NAME_PATTERN.fullmatch, filesystem.list_names(spark, folder)
    )
    current_fingerprints = delimited.compute_folder_fingerprints(
        spark, [f"{folder}/{name}" for name in delivery_names]
    )
    stored_fingerprints = metadata.get("fingerprints", {})
    run_number = metadata.get("runs", 0) + 1
    pending = sorted(
        name
        for name, fingerprint in current_fingerprints.items()
        if stored_fingerprints.get(name) != fingerprint
    )
    checkpoint = {
        "fingerprints": stored_fingerprints | current_fingerprints,
        "runs": run_number,
    }
    if not pending:
        receipts.annotate(checkpoint)
        return DeliveryReport(run_number, [], 0, 0)

    months = [
        None if name == UNDATED_DELIVERY else date.fromisoformat(f"{name}-01")
        for name in pending
    ]
    records = delimited.parse_csv(
        spark, [f"{folder}/{name}" for name in pending], RAW_ORDERS, line_end
    )
    records = records.withColumnRenamed("folder_name", "delivery").withColumns(
        {
            "delivery_month": col("delivery").try_cast(DATE),
            "run_number": lit(run_number),
            "outcome": _landing_outcome(),
        }
    )
    accepted = records.where(col("outcome") == LANDED)
    receipts.append(accepted)
    raw_table = KeyedTable(warehouse.raw, "ingest_seq")
    stale_rows = materialize(
        raw_table.rows_of(receipts.read(months).select("ingest_seq").distinct()).select(
            raw_table.key, "folder"
        )
    )
    raw_table.replace(stale_rows, accepted, apart=month_of("received_at"))
    rejected = get_delivery_quarantine_table(warehouse).replace_months(
        months, records.where(col("outcome") != LANDED)
    )
    landed = receipts.replace_months(months, accepted, checkpoint)
    return DeliveryReport(run_number, pending, landed.count(), rejected.count())


def read_delivered_rows(warehouse: Warehouse) -> DataFrame:
    """Read all landed and quarantined rows with their ``delivery``, ``outcome`` and ``run_number``."""
    columns = [*RAW_ORDERS.names, "delivery", "outcome", "run_number"]
    landed = warehouse.raw.read().join(
        get_delivery_receipts_table(warehouse).read(), "ingest_seq"
    )
    landed = landed.withColumn("outcome", lit(LANDED)).select(columns)
    return landed.union(get_delivery_quarantine_table(warehouse).read().select(columns))
