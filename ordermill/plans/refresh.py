"""End-to-end pipelines that cleanse raw orders, load the dimensions and mart, and log data quality checks."""

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from ordermill import filesystem
from ordermill.operators.cleanse import PERIOD_RULES, CleanseRules
from ordermill.period import Period
from ordermill.plans.cleansing import reload_clean_period
from ordermill.plans.dimensions import build_dimensions
from ordermill.plans.jobs import job
from ordermill.plans.landing import land_batch
from ordermill.plans.mart import check_mart, load_mart, reload_mart_period
from ordermill.sources.table import LoadTag
from ordermill.sources.warehouse import Warehouse

RowsWritten = dict[str, int]


@job
def refresh_warehouse(
    warehouse: Warehouse, period: Period, rules: CleanseRules = PERIOD_RULES
) -> RowsWritten:
    """Refresh one period in every layer from the landing table and return the rows written per table.

    Each stage either overwrites data or inserts only missing rows, so an interrupted refresh is safe to rerun.
    Dimensions are built from all clean rows, including those outside the period or with a null date.
    """
    return {
        "clean_orders": reload_clean_period(warehouse, period, rules),
        **build_dimensions(warehouse),
        "order_mart": reload_mart_period(warehouse, period).added,
        "dq_log": check_mart(warehouse, period).count(),
    }


def run_batch_pipeline(
    warehouse: Warehouse,
    batch: DataFrame,
    period: Period,
    run_id: str,
    rules: CleanseRules = PERIOD_RULES,
) -> Iterator[tuple[str, RowsWritten]]:
    """Ingest a batch and append its period to the mart, yielding each stage's name and rows written.

    A stage is checkpointed in ``runs/<run_id>`` when the caller advances the iterator, and a restart skips
    checkpointed stages. A run can fail between a write and its checkpoint, so the mart and checks stages
    tag their appends with the run ID to stay idempotent.
    """
    tag = LoadTag(f"run:{run_id}")

    def log_checks() -> int:
        return (
            0
            if warehouse.dq_log.has_loaded(tag)
            else check_mart(warehouse, period, notes=tag.note).count()
        )

    stages: dict[str, Callable[[], RowsWritten]] = {
        "land": lambda: {"raw_orders": land_batch(warehouse, batch).landed},
        "cleanse": lambda: {
            "clean_orders": reload_clean_period(warehouse, period, rules)
        },
        "dimensions": lambda: build_dimensions(warehouse),
        "mart": lambda: {"order_mart": load_mart(warehouse, period, tag)},
        "checks": lambda: {"dq_log": log_checks()},
    }
    checkpoint_dir = f"{warehouse.root}/runs/{run_id}"
    checkpoint_files = filesystem.list_names(warehouse.spark, checkpoint_dir)
    for name, run_stage in stages.items():
        if f"{name}.json" not in checkpoint_files:
            rows_written = run_stage()
            yield name, rows_written
            filesystem.write_text_atomic(
                warehouse.spark,
                checkpoint_dir,
                f"{name}.json",
                json.dumps(rows_written),
            )
