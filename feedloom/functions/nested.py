"""Serialize arrays, maps and structs to strings for formats that do not support nested types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_NESTED = (ArrayType, MapType, StructType)


def _to_json_with_nulls(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def flatten_value(value: Column, data_type: DataType) -> Column:
    """Join an array's non-null elements with commas, serialize structs and maps as JSON, and leave scalars unchanged."""
    if isinstance(data_type, ArrayType):
        has_nested_elements = isinstance(data_type.elementType, _NESTED)
        return F.array_join(
            (
                F.transform(value, _to_json_with_nulls)
                if has_nested_elements
                else value.cast("array<string>")
            ),
            ",",
        )
    return _to_json_with_nulls(value) if isinstance(data_type, _NESTED) else value
