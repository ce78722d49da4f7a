import hashlib
from random import Random

from pyspark.sql import functions as F

from feedloom.llm.revisions import compare_edits, with_next_text
from tests.compare import assert_rows_equal
from tests.llm.samples import documents, random_text
from tests.llm.test_fingerprints import plain_fingerprint


def test_compares_each_document_with_its_edit_and_next_document(spark):
    rng = Random(1)
    texts = [random_text(rng, rng.randrange(80)) for _ in range(60)]
    docs = [
        (None, "no id"),
        (-1, None),
        (0, texts[0]),
        *enumerate(texts),
        (2**62, "long text " * 50_000),
    ]
    input_df = with_next_text(documents(spark, docs[::-1])).withColumn(
        "edited", F.concat("text", F.lit(" and more"))
    )

    fingerprints = [
        plain_fingerprint((text or "").split()) % (1 << 64) for _, text in docs
    ]
    expected = []
    for (doc_id, text), original_fp, next_fp in zip(
        docs, fingerprints, fingerprints[1:] + fingerprints[:1]
    ):
        edited_text = f"{text or ''} and more"
        edited_fp = plain_fingerprint(edited_text.split()) % (1 << 64)
        similarities = [
            1 - (original_fp ^ other_fp).bit_count() / 64
            for other_fp in (edited_fp, next_fp)
        ]
        n_links = (
            sum((original_fp ^ other_fp).bit_count() <= 3 for other_fp in fingerprints)
            - 1
        )
        digest = hashlib.sha256(edited_text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text or ""),
                digest,
                f"{original_fp:016x}",
                f"{edited_fp:016x}",
                *similarities,
                n_links,
            )
        )
    assert_rows_equal(compare_edits(input_df).drop("class_id"), expected)
