"""Language identification: assign each text to the language whose PPM model encodes it in the fewest bits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import map_texts, sanitize_text
from feedloom.llm.ppm import (
    MAX_ORDER,
    ContextTreeLevel,
    code_lengths,
    build_context_tree,
    iter_text_grams,
)
from feedloom.llm.sampling import sample_per_label

UNDETERMINED_LANGUAGE = "und"
_LETTER_PATTERN = r"\p{L}"

LanguageModels = dict[str, list[ContextTreeLevel]]


def fit_language_models(
    examples: DataFrame,
    order: int = 4,
    bytes_per_language: int = 4 << 20,
    total_bytes: int = 64 << 20,
) -> LanguageModels:
    """Fit a context tree with contexts of up to ``order`` bytes for each ``lang`` in the (``lang``, ``text``) rows.

    Each tree is trained on a sample of distinct, untruncated texts, capped at ``bytes_per_language`` and at an equal
    share of ``total_bytes``. This bounds the size of the models, which are sent to every task, for any number of
    languages. Rows with no language or no letters are ignored, as are texts that exceed the sample size limit.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for grams, _ in iter_text_grams(
                    batch["text"].filter(pc.equal(batch["label"], label)), order
                ):
                    unique_grams, gram_counts = np.unique(grams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(gram_counts)),
                            "gram": unique_grams,
                            "n": gram_counts,
                        }
                    )

    labelled = examples.select(F.col("lang").alias("label"), "text").where(
        sanitize_text("text").rlike(_LETTER_PATTERN)
    )
    n_languages = examples.select("lang").dropna().distinct().count()
    sample = sample_per_label(
        labelled, min(bytes_per_language, total_bytes // max(n_languages, 1))
    )
    partial_counts = sample.mapInArrow(
        count_ngrams, "label string, gram bigint, n bigint"
    )
    counts = (
        partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    counts_by_lang = {
        lang: counts.filter(pc.field("label") == lang)
        for lang in sorted(counts["label"].unique().to_pylist())
    }
    return {
        lang: build_context_tree(table["gram"].to_numpy(), table["n"].to_numpy(), order)
        for lang, table in counts_by_lang.items()
    }


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``code_bits`` per (``doc_id``, ``text``) row, keeping duplicates.

    ``code_bits`` is the code length of the full text under the predicted language's model, and ``score`` is that
    language's posterior probability under a uniform prior. Ties are broken alphabetically. If the text is null or has
    no letters, or there are no models, the result is ``und`` with score 0 and null ``code_bits``. Long texts are
    encoded in chunks without truncation, and empty input returns no rows.
    """
    languages = sorted(models)
    trees = [models[lang] for lang in languages]
    result_schema = "struct<lang_pred: string, score: double, code_bits: double>"

    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = code_lengths(trees, texts)
        min_bits = bits.min(axis=1)
        scores = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        predicted_langs = pa.array(languages, texts.type).take(bits.argmin(axis=1))
        has_no_letters = pc.invert(pc.match_substring_regex(texts, _LETTER_PATTERN))
        fields = {"lang_pred": predicted_langs, "score": scores, "code_bits": min_bits}
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=has_no_letters
        )

    prediction = (
        map_texts("text", predict_batch, result_schema)
        if models
        else F.lit(None).cast(result_schema)
    )
    return docs.select("doc_id", prediction.alias("best")).select(
        "doc_id",
        F.coalesce("best.lang_pred", F.lit(UNDETERMINED_LANGUAGE)).alias("lang_pred"),
        F.zeroifnull("best.score").alias("score"),
        "best.code_bits",
    )
