"""Secret detection within a single text: three fixed base patterns, plus candidates scored by learned formats."""

import os.path
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from math import inf
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.automata import (
    END,
    Automaton,
    infer_automaton,
    infer_suffix_context_automaton,
)
from feedloom.llm.credential_examples import ORDINARY_KIND

# Maps each kind to (regex, minimum secret length). The secret value is the last capture group of the regex.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# A candidate is a run of key characters, or any segment of a run delimited by these separators.
_SEPARATORS = "+/_.-"
_SEPARATOR = re.compile(f"[{_SEPARATORS}]")
MIN_LENGTH = 16

# Formats are learned over these character classes. Any other character is a literal symbol, as is each character in
# the common prefix of a kind's examples.
_CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CLASS_BY_CHARACTER = {
    character: members for members in _CHARACTER_CLASSES for character in members
}
# Cost of a transition not seen in any non-secret example. Kept low so that a string is not flagged just for being rare.
_UNSEEN_PENALTY_BITS = 4.0
# Penalty for starting or ending inside a run, so that keys containing separators are not truncated.
_CUT_PENALTY_BITS = 8.0


class Span(NamedTuple):
    """A match over code points [``start``, ``end``). ``bits`` is the log-likelihood ratio score of a learned format.

    The secret value begins at ``value_start``: after the name in ``password = ...``, and otherwise at ``start``.
    """

    kind: str
    start: int
    end: int
    value_start: int
    bits: float | None = None


class Grammar(NamedTuple):
    """One automaton per secret kind, plus background automata for non-secret strings, of which the best fit is used.

    An automaton fully describes its format: a fixed prefix is a chain of states, and the length distribution follows
    from the states' termination probabilities.
    """

    formats: dict[str, Automaton]
    ordinary: list[Automaton]

    def best_format(self, candidate: str) -> tuple[float, str]:
        """Return the log2 likelihood ratio of the best-fitting format to the background, and that format's kind."""
        best_cost, kind = min(
            (
                (automaton.bits(candidate), kind)
                for kind, automaton in self.formats.items()
            ),
            default=(inf, ORDINARY_KIND),
        )
        if best_cost == inf:
            return -inf, ORDINARY_KIND
        return (
            min(automaton.bits(candidate) for automaton in self.ordinary) - best_cost,
            kind,
        )

    def secrets_in(
        self, text: str, run: Span, min_bits: float, min_length: int = MIN_LENGTH
    ) -> Iterator[Span]:
        """Yield a run's candidates that score at least ``min_bits``, best first, skipping overlaps with earlier ones.

        If the full run qualifies as the same kind as its best segment, only the full run is reported.
        """
        run_text = text[run.start : run.end]
        segments = {(0, len(run_text))}
        if _SEPARATOR.search(run_text):
            background_costs = list(self.ordinary[-1].costs(run_text))
            segments.update(
                *(
                    _find_best_segments(automaton, run_text, background_costs)
                    for automaton in self.formats.values()
                )
            )
        scored = []
        for start, end in (
            segment for segment in segments if segment[1] - segment[0] >= min_length
        ):
            bits, kind = self.best_format(run_text[start:end])
            scored.append(
                (
                    bits - _CUT_PENALTY_BITS * ((start > 0) + (end < len(run_text))),
                    start,
                    end,
                    kind,
                )
            )
        scored = sorted(
            (candidate for candidate in scored if candidate[0] >= min_bits),
            reverse=True,
        )
        full_matches = [
            candidate
            for candidate in scored
            if candidate[1:] == (0, len(run_text), scored[0][3])
        ]
        covered = bytearray(len(run_text))
        for bits, start, end, kind in full_matches or scored:
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                yield Span(
                    kind, run.start + start, run.start + end, run.start + start, bits
                )


def _find_best_segments(
    automaton: Automaton, run: str, background_costs: list[float]
) -> list[tuple[int, int]]:
    """Find the separator-delimited (start, end) segments where a format gains most over ``background_costs``.

    Uses the Viterbi algorithm: only the best start is kept for each state, so all segments of a run are scored in
    time linear in its length.
    """
    paths, best_by_start = {0: (0.0, 0)}, {}
    for pos, character in enumerate((*run, END)):
        next_paths = (
            {0: (-_CUT_PENALTY_BITS, pos + 1)} if character in _SEPARATORS else {}
        )
        for state, (score, start) in paths.items():
            transitions = automaton.moves[state]
            if (
                character in _SEPARATORS and END in transitions
            ):  # END is the empty string, so it also passes this check.
                best_by_start[start] = max(
                    (
                        score
                        - transitions[END][0]
                        - _CUT_PENALTY_BITS * (pos < len(run)),
                        pos,
                    ),
                    best_by_start.get(start, (0.0, 0)),
                )
            if character in transitions:
                cost, next_state = transitions[character]
                next_paths[next_state] = max(
                    (score + background_costs[pos] - cost, start),
                    next_paths.get(next_state, (-inf, 0)),
                )
        paths = next_paths
    return [(start, end) for start, (score, end) in best_by_start.items() if score > 0]


def infer_grammar(examples: Mapping[str, list[str]], min_examples: int) -> Grammar:
    """Infer a format for each kind with at least ``min_examples`` values, plus two background automata.

    Non-secret strings vary so much that an unseen one can reach the wrong state of the inferred automaton and never
    recover. The second automaton avoids this by conditioning only on the last two characters.
    """

    def to_symbols(values: list[str]) -> list[list[str]]:
        """Map each character to a symbol, represented as the string of all characters it matches."""
        prefix_length = (
            len(os.path.commonprefix(values)) if len(values) >= min_examples else 0
        )
        return [
            [
                *value[:prefix_length],
                *(_CLASS_BY_CHARACTER.get(c, c) for c in value[prefix_length:]),
            ]
            for value in values
        ]

    formats = {
        kind: infer_automaton(to_symbols(values)).spelled_out(list)
        for kind, values in sorted(examples.items())
        if kind != ORDINARY_KIND and len(values) >= min_examples
    }
    background_sequences = to_symbols(examples.get(ORDINARY_KIND, []))
    background_automata = [
        infer_automaton(background_sequences),
        infer_suffix_context_automaton(background_sequences, memory=2),
    ]
    alphabet = [*_CHARACTER_CLASSES, *_SEPARATORS]
    return Grammar(
        formats,
        [
            automaton.completed(alphabet, _UNSEEN_PENALTY_BITS).spelled_out(list)
            for automaton in background_automata
        ],
    )


def scan_texts(
    texts: pa.Array, min_length: int = MIN_LENGTH
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its base pattern spans and the runs of key characters that no base span covers."""
    run_pattern = (
        rf"[A-Za-z0-9][A-Za-z0-9+/_.-]{{{max(min_length - 2, 0)},}}[A-Za-z0-9+/_-]"
    )
    # Prefilter with Arrow: it cannot return all match positions, but it rules out non-matching texts much faster.
    patterns = [pattern for pattern, _ in BASE_PATTERNS.values()] + [run_pattern]
    has_match = {
        pattern: pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in patterns
    }
    for row, text in enumerate(texts.to_pylist()):
        matches = {
            pattern: (
                re.finditer(pattern, text, re.ASCII) if has_match[pattern][row] else ()
            )
            for pattern in patterns
        }
        base_spans = [
            Span(kind, *match.span(), match.start(1))
            for kind, (pattern, min_value_length) in BASE_PATTERNS.items()
            for match in matches[pattern]
            if match.end(1) - match.start(1) >= min_value_length
        ]
        base_spans.sort(key=lambda span: span.start)
        runs = (
            Span(ORDINARY_KIND, *match.span(), match.start())
            for match in matches[run_pattern]
        )
        yield text, base_spans, list(filter_uncovered_spans(runs, base_spans))


def filter_uncovered_spans(
    candidates: Iterable[Span], base_spans: list[Span]
) -> Iterator[Span]:
    """Yield the candidates that are not contained in any base span. Both inputs must be sorted by start."""
    base_index, covered_end = 0, 0
    for candidate in candidates:
        while (
            base_index < len(base_spans)
            and base_spans[base_index].start <= candidate.start
        ):
            covered_end = max(covered_end, base_spans[base_index].end)
            base_index += 1
        if candidate.end > covered_end:
            yield candidate
