"""Secret scanning: fixed base patterns find common credentials, and inferred grammars add those with no marker."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.arrays import map_texts
from feedloom.llm.credential_examples import generate_example_credentials
from feedloom.llm.secret_formats import (
    MIN_LENGTH,
    Grammar,
    Span,
    infer_grammar,
    scan_texts,
    filter_uncovered_spans,
)

MIN_BITS = 16.0
_SPAN_ARROW_TYPE = pa.struct(
    zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()])
)
_SPANS_SPARK_TYPE = "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint, bits: double>>"
_EXAMPLE_ARROW_TYPE = pa.struct({"kind": pa.string(), "value": pa.string()})


def standard_credentials(spark: SparkSession) -> DataFrame:
    """Return the synthetic strings from ``credential_examples`` as training data for ``fit_grammar``."""
    return spark.createDataFrame(
        pa.table(list(zip(*generate_example_credentials())), names=["kind", "value"])
    )


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Extract (``kind``, ``value``) examples from a corpus: base pattern matches, and other candidates as ordinary.

    A format that often appears in password assignments can then be detected on its own, as ``like_assign``.
    """

    def label_spans(text: str, base_spans: list[Span], runs: list[Span]) -> list[tuple]:
        labelled_spans = [
            *(span._replace(kind=f"like_{span.kind}") for span in base_spans),
            *runs,
        ]
        return [
            (span.kind, text[span.value_start : span.end]) for span in labelled_spans
        ]

    def extract_examples(texts: pa.Array) -> pa.Array:
        return pa.array(
            [label_spans(*scan_result) for scan_result in scan_texts(texts)],
            pa.list_(_EXAMPLE_ARROW_TYPE),
        )

    examples_col = map_texts(
        "text", extract_examples, "array<struct<kind: string, value: string>>"
    )
    return docs.select(examples_col.alias("found")).select(F.inline("found"))


def fit_grammar(
    labelled: DataFrame,
    max_examples: int = 1000,
    min_examples: int = 20,
    max_length: int = 1000,
) -> Grammar:
    """Infer an automaton for each ``kind`` of ``value``. The kind ``ordinary`` labels non-secret strings.

    For each kind, samples at most ``max_examples`` distinct values of up to ``max_length`` characters.
    Kinds with fewer than ``min_examples`` values are skipped, and rows containing nulls are ignored.
    """
    eligible = (
        labelled.select("kind", "value").dropna().where(F.length("value") <= max_length)
    )
    # Keep one value per hash bucket. Partial aggregation runs before the shuffle, so no task collects an entire kind.
    buckets = eligible.groupBy("kind", F.pmod(F.xxhash64("value"), F.lit(max_examples)))
    sample = buckets.agg(F.min_by("value", F.xxhash64("value")).alias("value")).select(
        "kind", "value"
    )
    examples = defaultdict(list)
    for kind, value in sorted(sample.collect()):
        examples[kind].append(value)
    return infer_grammar(examples, min_examples)


def secret_spans(
    text: Column | str,
    grammar: Grammar,
    min_bits: float = MIN_BITS,
    min_length: int = MIN_LENGTH,
) -> Column:
    """Return all secrets in a text as ``Span`` structs with code point offsets, ordered by start.

    Base pattern matches are always included, with null ``bits``. Every other run of at least ``min_length`` key
    characters is a candidate, with no maximum length, as is every such separator-delimited segment of a run (e.g. in a
    path). A candidate is included if it is at least 2^``min_bits`` times more likely under some format than under the
    background model. For equal starts, base patterns come first, in definition order. A null text has no secrets.
    """

    def detect_secrets(
        text: str, base_spans: list[Span], runs: list[Span]
    ) -> list[Span]:
        grammar_spans = (
            span
            for run in runs
            for span in grammar.secrets_in(text, run, min_bits, min_length)
        )
        return sorted(
            [
                *base_spans,
                *filter_uncovered_spans(
                    sorted(grammar_spans, key=by_start), base_spans
                ),
            ],
            key=by_start,
        )

    def by_start(span: Span) -> int:
        return span.start

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                detect_secrets(*scan_result)
                for scan_result in scan_texts(texts, min_length)
            ],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return map_texts(text, scan_batch, _SPANS_SPARK_TYPE)


def scan_secrets(
    docs: DataFrame,
    grammar: Grammar,
    min_bits: float = MIN_BITS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``secret_spans`` for every row, including duplicates, without a shuffle.

    Long texts are scanned in full, in time linear in their length. Empty input returns no rows.
    """
    return docs.select(
        "doc_id", secret_spans("text", grammar, min_bits, min_length).alias("spans")
    )
