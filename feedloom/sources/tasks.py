"""Where single rows enter Python: to run the helpers that move, inflate and cut up files, in tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.sources import json_arrays, transfer, unzip

# The helpers travel with each task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(json_arrays)
cloudpickle.register_pickle_by_value(transfer)
cloudpickle.register_pickle_by_value(unzip)

PAYLOAD_COLUMNS = ("content", "path")
ROWS_PER_BATCH = 256


def flat_map_rows(
    rows: DataFrame,
    helper: Callable[..., Iterator[dict]],
    adds: str,
    drops: Sequence[str] = (),
    **options,
) -> DataFrame:
    """One row per dict that ``helper(row, **options)`` yields: the row's columns but ``drops``, plus ``adds``."""
    kept = [field for field in rows.schema if field.name not in drops]
    schema = StructType([*kept, *StructType.fromDDL(adds)])
    arrow_schema = to_arrow_schema(schema)

    def results(row: dict) -> Iterator[dict]:
        # Without the dropped columns, or a batch of results would keep all its archives in memory.
        carried = {field.name: row[field.name] for field in kept}
        return (carried | added for added in helper(row, **options))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in results(row)
        )
        while some := list(islice(pending, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return rows.mapInArrow(apply, schema)
