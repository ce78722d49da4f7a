"""Materialize intermediate tables in the shared folder configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics. Each application creates its own subfolder, which is deleted on exit.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedloom.session import is_local, together
from feedloom.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Use small row groups so that one task's output can be read by many tasks. Size checks start at the first row,
# because a single row can be as large as a row group.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_folders_lock = threading.Lock()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="feedloom-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(f"file://{temp_folder}")
    return context.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    if folder := _scope.get():
        return folder
    with _scratch_folders_lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        key = (spark.sparkContext.applicationId, checkpoint_folder)
        if key not in _scratch_folders:
            _scratch_folders[key] = filesystem.make_application_folder(
                spark, checkpoint_folder
            )
        return _scratch_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits. Results must be saved elsewhere."""
    with filesystem.temporary_folder(spark, _get_scratch_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _write(rows: DataFrame, label: str, partition_by: Sequence[str]) -> str:
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**_ROW_GROUP_OPTIONS, **filesystem.WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return path


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table, so it is computed only once, and return a DataFrame that reads it back."""
    path = _write(rows, label, partition_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result, which must not be read again. No-op for other DataFrames."""
    if path := _table_paths.pop(df, None):
        filesystem.remove(df.sparkSession, path)


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return together(
        spark, *(partial(materialize, rows, label) for label, rows in tables.items())
    )


def materialize_partitions(
    rows: DataFrame, label: str, column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Write ``rows`` once, partitioned by ``column``, and return one table per value with its own size statistics."""
    path = _write(rows, label, [column])
    reader = rows.sparkSession.read.schema(rows.drop(column).schema)

    def read_partition(folder: str) -> DataFrame:
        return (
            reader.parquet(folder)
            if filesystem.exists(rows.sparkSession, folder)
            else reader.parquet()
        )

    return {value: read_partition(f"{path}/{column}={value}") for value in values}


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed during the write, avoiding an extra job."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, n_rows=F.count("*")
    )
    return materialized_df, metrics["n_rows"]
