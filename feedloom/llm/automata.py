"""Inference of probabilistic automata from examples using ALERGIA (Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree with frequency counts. States are visited from the root down, and each is
merged into the first earlier state with a statistically equivalent suffix distribution under the Hoeffding bound. The
result is a compact automaton that assigns a probability to every string.
"""

from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from math import inf, log, log2, sqrt
from typing import NamedTuple

END = ""


class _State:
    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


class Automaton(NamedTuple):
    """A transition table where ``moves[state][symbol]`` is (cost in bits, next state). State 0 is the initial state."""

    moves: list[dict[str, tuple[float, int]]]

    def costs(self, symbols: Iterable[str]) -> Iterator[float]:
        """Yield the cost in bits of each symbol and of ``END``. A missing transition yields infinity and stops."""
        state = 0
        for symbol in (*symbols, END):
            cost, state = self.moves[state].get(symbol, (inf, None))
            yield cost
            if state is None:
                return

    def bits(self, symbols: Iterable[str]) -> float:
        """Return the negative log2 probability of the string."""
        return sum(self.costs(symbols))

    def completed(self, alphabet: Iterable[str], unseen_bits: float) -> "Automaton":
        """Return a copy with each missing transition added as a self-loop that costs ``unseen_bits``."""
        symbols = (*alphabet, END)
        return Automaton(
            [
                dict.fromkeys(symbols, (unseen_bits, state)) | transitions
                for state, transitions in enumerate(self.moves)
            ]
        )

    def spelled_out(self, get_members: Callable[[str], Sequence[str]]) -> "Automaton":
        """Return a copy with each symbol expanded into its members, splitting its probability equally among them."""

        def expand_transitions(
            transitions: dict[str, tuple[float, int]],
        ) -> Iterator[tuple[str, tuple[float, int]]]:
            for symbol, (cost, state) in transitions.items():
                members = [END] if symbol == END else get_members(symbol)
                yield from (
                    (member, (cost + log2(len(members)), state)) for member in members
                )

        return Automaton(
            [dict(expand_transitions(transitions)) for transitions in self.moves]
        )


def infer_automaton(
    examples: Iterable[Sequence[str]], alpha: float = 0.001
) -> Automaton:
    """Infer an automaton from symbol sequences. A lower ``alpha`` merges states more aggressively."""
    root = _build_prefix_tree(examples)
    tolerance = sqrt(log(2 / alpha) / 2)
    state_ids = {root: 0}
    while frontier := [
        (s, symbol)
        for s in state_ids
        for symbol, child in sorted(s.next.items())
        if child not in state_ids
    ]:
        # Process the state with the most observations first, so that early merges are the most reliable.
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.next[symbol]
        if merge_target := next(
            (
                candidate
                for candidate in state_ids
                if _are_states_compatible(candidate, state, tolerance)
            ),
            None,
        ):
            parent.next[symbol] = merge_target
            _merge_subtree(merge_target, state)
        else:
            state_ids[state] = len(state_ids)
    return Automaton(
        [
            {
                x: (log2(s.counts.total() / n), state_ids[s.next.get(x, s)])
                for x, n in s.counts.items()
            }
            for s in state_ids
        ]
    )


def infer_suffix_context_automaton(
    examples: Iterable[Sequence[str]], memory: int
) -> Automaton:
    """Infer an n-gram automaton by merging all prefixes that end in the same ``memory`` symbols."""
    context_counts: dict[tuple, Counter] = {(): Counter()}
    for example in examples:
        for i, symbol in enumerate((*example, END)):
            context_counts.setdefault(
                tuple(example[max(i - memory, 0) : i]), Counter()
            )[symbol] += 1
    state_ids = {context: state_id for state_id, context in enumerate(context_counts)}

    def build_transitions(context: tuple, counts: Counter) -> dict:
        return {
            x: (log2(counts.total() / n), state_ids.get((*context, x)[-memory:], 0))
            for x, n in counts.items()
        }

    return Automaton(
        [
            build_transitions(context, counts)
            for context, counts in context_counts.items()
        ]
    )


def _build_prefix_tree(examples: Iterable[Sequence[str]]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.next:
                state.next[symbol] = _State()
            state = state.next[symbol]
        state.counts[END] += 1
    return root


def _are_states_compatible(target: _State, subtree: _State, tolerance: float) -> bool:
    """Check that no symbol frequency differs significantly between two states or their corresponding descendants."""
    queue = deque([(target, subtree)])
    while queue:
        left, right = queue.popleft()
        n, m = left.counts.total(), right.counts.total()
        bound = tolerance * (1 / sqrt(n) + 1 / sqrt(m))
        if any(
            abs(left.counts[x] / n - right.counts[x] / m) > bound
            for x in left.counts.keys() | right.counts.keys()
        ):
            return False
        if m > tolerance**2:
            queue.extend(
                (left.next[x], child)
                for x, child in right.next.items()
                if x in left.next
            )
    return True


def _merge_subtree(target: _State, subtree: _State) -> None:
    """Merge a subtree's counts and transitions into the corresponding states reachable from ``target``."""
    stack = [(target, subtree)]
    while stack:
        target_state, source_state = stack.pop()
        target_state.counts.update(source_state.counts)
        for symbol, child in source_state.next.items():
            if symbol in target_state.next:
                stack.append((target_state.next[symbol], child))
            else:
                target_state.next[symbol] = child
