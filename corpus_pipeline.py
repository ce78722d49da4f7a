"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` is the directory
containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, including any extra ones. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.near_duplicates import drop_near_duplicates
from feedloom.llm.quality import filter_by_quality
from feedloom.llm.queries import (
    train_quality_model,
    standard_mixture,
    table,
    write_and_verify_tokens,
)
from feedloom.session import build_session
from feedloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7. Null and blank texts are dropped."""
    return filter_by_quality(
        docs, train_quality_model(spark, docs, sf_dir), threshold=0.7
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of fingerprints linked by a Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture by actual token count.

    A document sampled in two epochs appears twice. Empty documents are dropped.
    """
    return standard_mixture(docs).select("doc.*")


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each row's location, length and checksum."""
    return write_and_verify_tokens(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory.

    Token files are written to ``folder``, which must be a new directory. If it is omitted, they are temporary and
    last only for the lifetime of the application.
    """
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(last_stage(spark, docs, sf_dir, folder), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    options = parser.parse_args()
    result_df = run(build_session(), options.tables, options.output)
    result_df.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
