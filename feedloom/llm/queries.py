"""Predefined ``(spark, tables_dir)`` queries that apply the corpus operators to entire stored tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.collocations import CollocationConfig, mine_collocations
from feedloom.llm.crf import ChainModel
from feedloom.llm.decontamination import find_contamination
from feedloom.llm.hard_negatives import HardNegativeConfig, mine_hard_negatives
from feedloom.llm.joins import pack_rows
from feedloom.llm.language import fit_language_models, identify_languages
from feedloom.llm.main_text import (
    extract_main_text,
    fit_block_tree,
    standard_labelled_pages,
)
from feedloom.llm.mixing import MixtureLevel, MixtureConfig, sample_mixture
from feedloom.llm.near_duplicates import near_duplicate_classes
from feedloom.llm.ngram_model import fit_ngram_model, score_texts
from feedloom.llm.quality import fit_quality_model, score_quality
from feedloom.llm.secret_formats import BASE_PATTERNS
from feedloom.llm.secrets import (
    fit_grammar,
    label_by_patterns,
    scan_secrets,
    standard_credentials,
)
from feedloom.llm.simhash import to_hex
from feedloom.llm.token_files import read_tokens, write_tokens
from feedloom.llm.tokenizing import count_tokens
from feedloom.session import apply_default_conf
from feedloom.sources.scratch import materialize, new_scratch_path

# Directory of the DuckDB reference SQL that defines the expected output of some of these queries.
SQL_FOLDER = Path(__file__).parent

TOKENIZER_FILENAME = "byte_bpe_50k.json"

# Standard mixture: the sources in each domain (unlisted sources are web text) and the target weights.
DOMAIN_SOURCES = {
    "reference": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "books": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "reference": 0.3, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.15, "es": 0.25, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return apply_default_conf(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> ChainModel:
    """Train the quality model on the stored labels, holding out a quarter of them."""
    return fit_quality_model(
        docs, table(spark, tables_dir, "labels").where(~_in_fold(2, 4))
    )


def standard_mixture_config() -> MixtureConfig:
    """Return the config that samples 80% of the corpus by domain, language and source, for at most two epochs."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    domain = MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS)
    language = MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT)
    return MixtureConfig(
        [domain, language, MixtureLevel("source")], share=0.8, max_epochs=2, seed=1
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def standard_mixture(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``sample_mixture`` with the standard config.

    Token counts match the token files: the tokenizer's ids plus one end-of-text id per document.
    """
    # Materialize the counts because sample_mixture reads its input twice and tokenization is expensive.
    token_counts = materialize(
        pack_rows(
            docs, n_ids=count_tokens("text", _resolve_tokenizer_path(tokenizer_dir))
        ),
        "counted",
    )
    non_empty_docs = token_counts.where("n_ids > 0").select(
        "doc.doc_id", "doc.text", "doc.lang", "doc.source", "n_ids", "doc"
    )
    return sample_mixture(
        non_empty_docs, standard_mixture_config(), tokens=F.col("n_ids") + 1
    ).withColumn("doc", F.col("doc.doc"))


def write_and_verify_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to a scratch folder, and return the decoded result for each document."""
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    write_tokens(docs, folder, _resolve_tokenizer_path(tokenizer_dir), end_id=0)
    return read_tokens(spark, folder, with_ids=False)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's 4-word-shingle fingerprint and the lowest id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 4.
    """
    components = near_duplicate_classes(
        table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, line count and low-quality line count."""
    docs = table(spark, tables_dir, "documents")
    return score_quality(
        docs, train_quality_model(spark, docs, tables_dir), threshold=0.7
    ).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        "predicted",
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return matches between documents and benchmark items, with their position and similarity."""
    return find_contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the standard mixture, with one row per document for each epoch in which it is sampled."""
    sampled = standard_mixture(table(spark, tables_dir, "documents"))
    return sampled.selectExpr(
        "doc.doc_id",
        "path[0] AS domain",
        "doc.lang",
        "doc.source",
        "epoch",
        "draw",
        "n_tokens",
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's position, length and checksum."""
    return write_and_verify_tokens(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = table(spark, tables_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_models(docs.where(~_in_fold(1, 3)))
    )
    return predictions.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "lang_pred", "score", "code_bits"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        table(spark, tables_dir, "pages"),
        fit_block_tree(standard_labelled_pages(spark)),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base pattern matches.

    ``spans`` lists full matches. ``value_spans`` excludes the variable name in assignments, so use it for redaction.
    """
    docs = table(spark, tables_dir, "documents")
    scanned = scan_secrets(
        docs, fit_grammar(standard_credentials(spark).union(label_by_patterns(docs)))
    )
    base_spans = F.filter("spans", lambda span: span["bits"].isNull())

    def format_spans(spans: Column | str, start_field: str = "start") -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    span_cols = format_spans("spans").alias("spans"), format_spans(
        "spans", "value_start"
    ).alias("value_spans")
    return scanned.select(
        "doc_id", *map(count_matches, BASE_PATTERNS), digest, *span_cols
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a trigram model of the corpus, holding out a seventh of it from training."""
    docs = table(spark, tables_dir, "documents")
    model = fit_ngram_model(docs.where(~_in_fold(2, 7)))
    held_out = _in_fold(2, 7).alias("held_out")
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    score_cols = ["base_score", "score", "perplexity"]
    return score_texts(docs, model).select("doc_id", held_out, *count_cols, *score_cols)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language that have two to four words and occur at least 30 times."""
    config = CollocationConfig(min_count=30, max_words=4, absorbed_percent=80, top=2000)
    return mine_collocations(table(spark, tables_dir, "documents"), config)


def standard_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For every hundredth id, mine five positives, each with the top ten negatives at 30% to 90% of its score."""
    config = HardNegativeConfig(
        scale=256, n_positives=5, n_negatives=10, low_percent=30, high_percent=90
    )
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0, config)
