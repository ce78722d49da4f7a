"""CSV exports that round-trip without loss.

Quotes are escaped by doubling for spreadsheet compatibility, and whitespace is preserved. Null is written as an
unquoted empty field and the empty string as a quoted one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.functions.nested import flatten_value
from feedloom.schemas import STORED_SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as ``nullValue``, then converts every value equal to ``nullValue`` to null. By
# default that includes quoted empty strings, so use two Unicode noncharacters that never occur in real text.
_NULL_SENTINEL = "\ufdd0\ufdd1"

# Maps the published headers of the national transport authority registry to internal column names.
REGISTRY_HEADERS = {
    "N° SIRENAOM": "siren",
    "Nom de l’AOM": "aom_name",
    "Région": "region_name",
    "Code INSEE Region": "region_code",
}


def flatten_nested(df: DataFrame) -> DataFrame:
    """Serialize every array, map and struct column to a string."""
    return df.select(
        [flatten_value(df[f.name], f.dataType).alias(f.name) for f in df.schema]
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files written by ``export_csv``."""
    return spark.read.csv(
        path,
        schema,
        lineSep="\n",
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        **_CSV_OPTIONS
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder of CSV part files and return a DataFrame that reads them back."""
    flat_df = flatten_nested(df)
    flat_df.write.csv(path, lineSep="\n", **_CSV_OPTIONS)
    return read_csv(df.sparkSession, path, flat_df.schema)


def read_registry(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the authority registry from CSV, accepting published or internal column names in any order.

    All columns are read as strings to preserve leading zeros in SIREN numbers and region codes.
    """
    raw_df = spark.read.csv(
        path, multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )
    column_names = StructType.fromDDL(STORED_SCHEMAS["authorities"]).names
    return raw_df.withColumnsRenamed(REGISTRY_HEADERS).select(column_names)
