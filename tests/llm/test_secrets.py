"""Tests for secret detection. All credentials in this module are synthetic."""

import hashlib
import re
import string
import time
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.automata import infer_automaton
from feedloom.llm.credential_examples import ORDINARY_KIND, generate_example_credentials
from feedloom.llm.queries import document_secrets
from feedloom.llm.secret_formats import scan_texts
from feedloom.llm.secrets import (
    MIN_BITS,
    fit_grammar,
    label_by_patterns,
    scan_secrets,
    standard_credentials,
)
from tests.compare import assert_rows_equal, tuples
from tests.llm.samples import documents, read_stored_rows
from tests.samples import frame

SECRET_KINDS = ["assign", "access", "hex"]
TEXT_FRAGMENTS = [
    "ToKen",
    "api_key",
    "apikey",
    "paſſwd",
    "Key",
    "AKIA",
    "ABCD1234",
    "0123456789abcdef",
    *" =:\"'.é😀\n",
]
NON_SECRET_SAMPLES = """Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    /usr/local/lib/python3.13/site-packages
    www.example.org/news/2026/06/article-12345.html 123e4567-e89b-12d3-a456-426614174000 4111111111111111
    MAXIMUM_CONNECTION_TIMEOUT_SECONDS getElementsByTagNameNS 2026-06-01T07.30.00Z IMG_20260601_073000.jpg
    RINDFLEISCHETIKETTIERUNGSUEBERWACHUNG state-of-the-art-in-2026"""


def reference_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(), m.start(2))
        for m in re.finditer(f"(?ai){assign_pattern}", text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span(), m.start())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span(), m.start())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def detect_kinds_and_values(spark, grammar, text: str) -> list[tuple]:
    ((_, spans),) = tuples(scan_secrets(documents(spark, [(1, text)]), grammar))
    return [(span["kind"], text[span["value_start"] : span["end"]]) for span in spans]


@pytest.fixture(scope="module")
def grammar(spark):
    return fit_grammar(standard_credentials(spark))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_fixed_patterns_match_reference(text):
    ((_, pattern_spans, _),) = scan_texts(pa.array([text]))
    assert [span[:4] for span in pattern_spans] == reference_spans(text)


def test_stored_documents_match_reference(spark, tables_dir):
    expected = []
    for row in read_stored_rows(tables_dir, "documents"):
        spans = reference_spans(row["text"])
        match_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        value_spans = ",".join(f"{kind}:{start}:{end}" for kind, _, end, start in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(match_spans.encode()).hexdigest(),
                match_spans,
                value_spans,
            )
        )
    assert_rows_equal(document_secrets(spark, tables_dir), expected)


def test_state_merging_recovers_generating_automaton():
    rng = Random(1)

    def generate_example() -> str:
        return "ab" + (generate_example() if rng.random() < 0.6 else "c")

    automaton = infer_automaton(generate_example() for _ in range(2000))
    assert len(automaton.moves) == 4
    assert 2 ** -automaton.bits("ababc") == pytest.approx(0.6 * 0.4, abs=0.02)
    assert automaton.bits("ab" * 80 + "c") < automaton.bits("aab") == float("inf")
    total_probability = sum(
        2 ** -automaton.bits(word)
        for n in range(8)
        for word in product("abc", repeat=n)
    )
    assert total_probability == pytest.approx(1 - 0.6**3, abs=0.02)


def test_detects_held_out_credentials(grammar):
    predictions = [
        (kind, grammar.best_format(value)[0] >= MIN_BITS)
        for kind, value in generate_example_credentials(100, seed=1)
    ]
    for kind in dict(predictions):
        flags = [
            is_flagged
            for example_kind, is_flagged in predictions
            if example_kind == kind
        ]
        assert sum(flags) == 0 if kind == ORDINARY_KIND else sum(flags) >= 80, kind


def test_learned_formats_extend_fixed_patterns_without_false_positives(spark, grammar):
    token = dict(generate_example_credentials(1, seed=2))["github_token"]
    text = (
        f"😀 {NON_SECRET_SAMPLES} use {token}. Then secret = {token} and {'ab12' * 8}"
    )
    assert detect_kinds_and_values(spark, grammar, text) == [
        ("github_token", token),
        ("assign", token),
        ("hex", "ab12" * 8),
    ]


def added(grammar, text: str) -> list[str]:
    ((_, _, runs),) = scan_texts(pa.array([text]))
    return [
        text[span.start : span.end]
        for run in runs
        for span in grammar.secrets_in(text, run, MIN_BITS)
    ]


def random_key(rng: Random, length: int, extra_chars: str = "") -> str:
    return "".join(
        rng.choices(string.ascii_letters + string.digits + extra_chars, k=length)
    )


@pytest.mark.parametrize(
    "length, least", [(20, 40), (89, 100), (128, 100), (5000, 100)]
)
def test_detects_keys_of_unseen_lengths(grammar, length, least):
    keys = [random_key(Random(seed), length) for seed in range(100)]
    assert sum(added(grammar, f"use {key} here") == [key] for key in keys) >= least


def test_detects_long_jwts(grammar):
    for rng in map(Random, range(50)):
        token = "eyJ{}.eyJ{}.{}".format(
            *(random_key(rng, length, "-_") for length in (33, 700, 342))
        )
        assert added(grammar, f"Bearer {token}") == [token]


@pytest.mark.parametrize(
    "around",
    [
        "https://example.org/api/v2/{}/user/list",
        "Use {}.Then go on",
        "first/{0}/or/{0}",
    ],
)
def test_detects_tokens_inside_longer_runs(grammar, around):
    tokens = [f"ghp_{random_key(Random(seed), 36)}" for seed in range(100)]
    assert (
        sum(added(grammar, around.format(t)) == [t] * around.count("{") for t in tokens)
        >= 95
    )


def test_best_candidate_matches_brute_force_search(grammar):
    examples = [value for _, value in generate_example_credentials(12, seed=3)]
    n_matches = 0
    runs = [f"data/{value}/index.json" for value in examples]
    for run in runs:
        boundaries = [
            -1,
            *(pos for pos, character in enumerate(run) if character in "+/_.-"),
            len(run),
        ]
        candidate_spans = [
            (a + 1, b) for a in boundaries for b in boundaries if b - a > 16
        ]
        scores = [
            (
                grammar.best_format(run[a:b])[0] - 8 * ((a > 0) + (b < len(run))),
                run[a:b],
            )
            for a, b in candidate_spans
        ]
        n_matches += added(grammar, run)[:1] == [
            text for bits, text in [max(scores)] if bits >= MIN_BITS
        ]
    assert n_matches >= 0.95 * len(runs)


def test_fixed_prefix_is_learned_as_state_chain(grammar):
    transitions = grammar.formats["github_token"].moves
    assert transitions[:4] == [
        {character: (0, state)} for state, character in enumerate("ghp_", 1)
    ]


def test_run_with_many_separators_is_scanned_in_linear_time(grammar):
    blob = "A" + random_key(Random(1), 100_000, "+/") + "z"
    start_time = time.process_time()
    assert added(grammar, f"{blob} {'a/' * 50_000}") == [blob]
    assert time.process_time() - start_time < 10


def test_format_learned_from_corpus_assignments_detects_standalone_keys(spark):
    rng = Random(3)
    *training_keys, unseen_key = (
        f"acme-{rng.randrange(10**6):06}-{rng.randrange(10**8):08}" for _ in range(61)
    )
    labelled_df = label_by_patterns(
        documents(
            spark, [(1, f"api_key: {key}") for key in training_keys] + [(2, None)]
        )
    )
    grammar = fit_grammar(standard_credentials(spark).union(labelled_df))
    assert [
        value
        for _, value in detect_kinds_and_values(
            spark, grammar, f"{NON_SECRET_SAMPLES} {unseen_key}"
        )
    ] == [unseen_key]


def test_edge_case_rows(spark, grammar):
    long_text = "word " * 500_000 + "passwd=" + "x" * 100_000
    result_df = scan_secrets(
        documents(spark, [(1, None), (1, None), (None, ""), (2, long_text)]), grammar
    )
    span = {
        "kind": "assign",
        "start": 2_500_000,
        "end": len(long_text),
        "value_start": len(long_text) - 100_000,
        "bits": None,
    }
    assert_rows_equal(result_df, [(1, []), (1, []), (None, []), (2, [span])])
    assert scan_secrets(documents(spark, []), grammar).count() == 0


def test_only_fixed_patterns_apply_without_training_data(spark):
    grammar = fit_grammar(
        frame(
            spark,
            "kind string, value string",
            [(None, "x"), ("rare", None), ("rare", "x" * 20)],
        )
    )
    assert detect_kinds_and_values(spark, grammar, f"{'x' * 20} token=12345678") == [
        ("assign", "12345678")
    ]
