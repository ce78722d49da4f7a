"""Parquet tables with many small partitions, such as one per feed, on a mounted filesystem.

On such filesystems, Hadoop without its native library spawns a process for every file and folder, which takes far
longer than writing a small feed. Instead, Spark distributes and sorts the rows as it would for ``partitionBy``, and
tasks write them with PyArrow in the same layout. HDFS and object stores have no such overhead and use Spark's writer.
"""

import io
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from feedloom.sources import transfer
from feedloom.sources.tasks import flat_map_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that Spark expects to be percent-encoded in partition folder names.
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_PARQUET_OPTIONS = {"store_schema": False, "write_page_checksum": True}


def write_partitioned(df: DataFrame, path: str, key: str, sort_col: str) -> None:
    """Write ``df`` to ``<path>/<key>=<value>`` partitions. ``key`` values must be non-null, non-empty strings.

    There is no shuffle, and each task holds one batch at a time. Files are written atomically and named after the
    task's partition ID, so a retried task overwrites its own files, provided the input partitioning is deterministic.
    """
    write_df = df.sortWithinPartitions(key, sort_col).mapInArrow(
        partial(_write_files, path, key), "nothing int"
    )
    write_df.write.format("noop").mode("append").save()
    transfer.write_file(io.BytesIO(), f"{path}/_SUCCESS")


def with_row_counts(partitions_df: DataFrame, key: str) -> DataFrame:
    """Replace the ``path`` and ``key`` columns with ``n_rows``, the row count of that partition on any filesystem.

    Tasks list the folders and read only the Parquet footers. A Spark scan would collect the full listing on the driver.
    """
    return flat_map_rows(
        partitions_df, _count_rows, "n_rows bigint", ["path", key], key=key
    )


def _count_rows(row: dict, key: str) -> Iterator[dict]:
    filesystem, path = transfer.locate(_partition_path(row["path"], key, row[key]))
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    files = [
        entry.path for entry in entries if not entry.base_name.startswith((".", "_"))
    ]
    yield {
        "n_rows": sum(
            pq.read_metadata(file, filesystem=filesystem).num_rows for file in files
        )
    }


def _partition_path(path: str, key: str, value: str) -> str:
    escaped = _RESERVED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{path}/{key}={escaped}"


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        key_runs = pc.run_end_encode(batch.column(key))
        data = batch.select([n for n in batch.schema.names if n != key])
        run_ends = key_runs.run_ends.to_pylist()
        for value, start, end in zip(
            key_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield value, data.slice(start, end - start)


def _write_files(
    path: str, key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_name = f"part-{TaskContext.get().partitionId():05d}.snappy.parquet"
    for value, group in groupby(_split_batches_by_key(batches, key), itemgetter(0)):
        _, first_batch = next(group)
        with transfer.whole_file(
            f"{_partition_path(path, key, value)}/{file_name}"
        ) as sink:
            with pq.ParquetWriter(
                sink, first_batch.schema, **_PARQUET_OPTIONS
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in group:
                    writer.write_batch(batch)
    yield from ()
