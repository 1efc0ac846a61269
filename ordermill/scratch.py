"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

They outlive the executors that wrote them. Each application makes a folder of its own there, with a
random name, and that folder goes when the application ends.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill import filesystem
from ordermill.session import get_checkpoint_root

_application_dirs: dict[str, str] = {}
_application_dirs_lock = Lock()
_step_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _get_application_dir(spark: SparkSession) -> str:
    with _application_dirs_lock:
        root = get_checkpoint_root(spark)
        if root not in _application_dirs:
            app_dir = f"{root.rstrip('/')}/ordermill-{uuid4().hex}"
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, app_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_dirs[root] = app_dir
        return _application_dirs[root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    return f"{_step_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and give Spark accurate size statistics."""
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a step's scratch data on exit so that it doesn't accumulate in a long-running stream."""
    step_dir = new_scratch_path(spark, "step")
    token = _step_dir.set(step_dir)
    try:
        yield
    finally:
        _step_dir.reset(token)
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, step_dir)
        fs.delete(hadoop_path, True)
