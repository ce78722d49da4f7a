"""Small synthetic corpora for the tests."""

import zlib
from contextlib import contextmanager
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.queries import SQL_FOLDER
from feedloom.queries.expected import build_expected_sql
from tests.samples import frame

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = """
    doc key text_hash fingerprint component path identity n_tokens epoch score label words size _salt
    tag block shard group phrase count vector is_anchor rank""".split()


def random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame from the rows, adding columns whose names collide with internal ones or need escaping."""
    df = frame(spark, schema, rows)
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit("k"), F.lit(1))}
    )


def read_stored_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def write_corpus_with_overrides(
    tables_dir: str, folder: Path, **overrides: list[dict]
) -> str:
    """Copy the stored corpus tables to `folder`, replacing the rows of any overridden table, and return its path."""
    for name in ("documents", "labels", "benchmark"):
        stored_table = pq.read_table(f"{tables_dir}/{name}.parquet")
        output_table = (
            pa.Table.from_pylist(overrides[name], stored_table.schema)
            if name in overrides
            else stored_table
        )
        pq.write_table(output_table, folder / f"{name}.parquet")
    return str(folder)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def run_reference_sql(
    tables_dir: str, query_name: str, table_name: str = "documents"
) -> pa.Table:
    """Run the named DuckDB reference query against one stored table."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.register(
            table_name, pq.read_table(f"{tables_dir}/{table_name}.parquet")
        )
        return connection.sql(
            build_expected_sql(query_name, SQL_FOLDER)
        ).to_arrow_table()


@contextmanager
def small_batches(spark, n_rows: int):
    """Temporarily limit Arrow record batches to `n_rows` rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(n_rows))
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
