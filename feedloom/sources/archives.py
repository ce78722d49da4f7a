"""Scan zipped feeds. Each file is parsed using its own header, with all values read as strings."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.basic import evaluate_once
from feedloom.schemas import EXTRA_FIELDS_COL, FEED_ID_COL, FEED_TABLES, LINE_NUMBER_COL
from feedloom.session import repartition_across_cluster
from feedloom.sources import unzip
from feedloom.sources.tasks import PAYLOAD_COLUMNS, flat_map_rows

_SCAN_SCHEMA = """
    error string,
    members array<struct<table_name: string, member_path: string, column_names: array<string>, n_rows: bigint,
                         digest: string, error: string, reading: string>>,
    headers map<string, array<string>>, readings array<string>,
    table_name string, reading string, column_names array<string>, first_line bigint, records array<string>"""
BLOCK_COLUMNS = ["table_name", "reading", "column_names", "first_line", "records"]
_INVENTORY_COLUMNS = ["error", "members", "headers", "readings"]


def split_archives(
    archives_df: DataFrame, member_names: Collection[str] | None = tuple(FEED_TABLES)
) -> DataFrame:
    """Return one row per archive ``path`` and ``split``, repartitioned across the cluster for ``scan_archives``.

    Each large member gets its own split, so it is decompressed in parallel with the rest of its archive. Only paths
    are shuffled: each task reads the ZIP directory and its assigned members from the file.
    """
    options = {"wanted": member_names, "split_bytes": unzip.SPLIT_BYTES}
    splits_df = flat_map_rows(
        repartition_across_cluster(archives_df, "path"),
        unzip.plan_splits,
        "split array<string>",
        **options,
    )
    return repartition_across_cluster(splits_df, "path", "split")


def merge_splits(inventory_df: DataFrame) -> DataFrame:
    """Aggregate per-split inventory rows into one row per archive. An error in any split fails the whole archive."""
    archive_cols = [
        name
        for name in inventory_df.columns
        if name not in (*_INVENTORY_COLUMNS, "split")
    ]
    is_valid = F.isnull(F.min("error"))
    return inventory_df.groupBy(archive_cols).agg(
        F.min("error").alias("error"),
        F.when(is_valid, F.sort_array(F.flatten(F.collect_list("members")))).alias(
            "members"
        ),
        F.when(
            is_valid,
            F.map_from_entries(F.flatten(F.collect_list(F.map_entries("headers")))),
        ).alias("headers"),
        F.flatten(F.collect_list("readings")).alias("readings"),
    )


def scan_archives(
    archives_df: DataFrame,
    tables: Collection[str] = (),
    member_names: Collection[str] | None = tuple(FEED_TABLES),
    retry_unquoted: bool = False,
    digests: bool = False,
) -> DataFrame:
    """Scan each archive from its ``content`` or ``path`` column, passing the other columns through.

    Each archive produces one inventory row with a null ``table_name``. It holds either an ``error``, or the
    ``members`` named ``<name>.txt`` for each of ``member_names`` (any name if None) and the ``headers`` of the
    readable ones. Files listed in ``tables`` also produce blocks of ``records``, numbered from ``first_line``. A block
    is valid only if its ``reading`` matches that of a readable member.

    With ``retry_unquoted``, a file with an unclosed quote is parsed as if it had no quotes. With ``digests``, each
    member includes its SHA-256 digest.
    """
    options = {
        "wanted": member_names,
        "tables": tables,
        "retry_unquoted": retry_unquoted,
        "digests": digests,
    }
    return flat_map_rows(
        archives_df, unzip.unpack, _SCAN_SCHEMA, PAYLOAD_COLUMNS, **options
    )


def parse_records(
    blocks_df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse blocks into one row per CSV record, using each block's ``column_names`` as the header.

    The result contains the record number, ``columns``, and a map of the remaining columns in file order. Missing
    and unquoted empty fields become null, quoted empty fields become empty strings, surplus fields are dropped,
    and all double quotes are stripped from values. ``passthrough_cols`` lists additional block columns to keep.
    """

    def field_value_sql(index_expr: str) -> str:
        return f"""replace(nullif(get(fields, {index_expr}), ''), '"')"""

    def column_index_sql(name_expr: str) -> str:
        return f"int(array_position(column_names, {name_expr})) - 1"

    # Resolve column positions once per block, before the explode.
    name_literals = [f"'{name}'" for name in columns]
    indexed_df = blocks_df.selectExpr(
        "*",
        f"cast(array({', '.join(map(column_index_sql, name_literals))}) AS array<int>) AS places",
        f"array_except(column_names, array({', '.join(name_literals)})) AS others",
    ).selectExpr(
        "*", f"transform(others, name -> {column_index_sql('name')}) AS other_places"
    )
    record = F.col("record")
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({unzip.FIELD_REGEX}),")
    )
    fields = F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))
    extra_fields_sql = f"map_from_arrays(others, transform(other_places, place -> {field_value_sql('place')}))"
    return (
        indexed_df.select("*", F.posexplode("records").alias("offset", "record"))
        .withColumn("fields", evaluate_once(fields))
        .selectExpr(
            FEED_ID_COL,
            *passthrough_cols,
            f"first_line + offset AS {LINE_NUMBER_COL}",
            *(
                f"{field_value_sql(f'places[{index}]')} AS `{name}`"
                for index, name in enumerate(columns)
            ),
            f"if(size(others) = 0, map(), {extra_fields_sql}) AS {EXTRA_FIELDS_COL}",
        )
    )
