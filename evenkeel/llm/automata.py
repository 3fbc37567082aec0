"""Probabilistic automata learned by state merging (ALERGIA; Carrasco and Oncina, 1994).

The examples start as a prefix tree. Two states are merged when a Hoeffding test cannot distinguish
their suffix distributions, so fixed prefixes remain chains and random segments become loops.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

_END = ""

# Per-character frequencies differ too little in random strings, so compare character classes too.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)


@dataclass(frozen=True)
class Automaton:
    """Transitions from a state and character to (next state, log probability). Starts in state 0."""

    moves: list[dict[str, tuple[int, float]]]
    final: frozenset[int]
    lengths: range

    def log_likelihood(self, value: str) -> float:
        """Return the log-likelihood of ``value`` given its length, or ``-inf`` if it is rejected.

        Loops do not constrain length, so the examples' length range is checked separately.
        """
        if len(value) not in self.lengths:
            return -math.inf
        state, total = 0, 0.0
        for character in value:
            if character not in self.moves[state]:
                return -math.inf
            state, log_probability = self.moves[state][character]
            total += log_probability
        return total if state in self.final else -math.inf


@dataclass(eq=False, slots=True)
class _State:
    n_visits: int = 0
    counts: Counter = field(default_factory=Counter)
    targets: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Sequence[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton from one or more examples. A lower ``significance`` merges more states."""
    states = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (parent, character, child)
        for parent in states
        for character, child in parent.targets.items()
        if child not in states
    ]:
        parent, character, child = max(frontier, key=lambda edge: edge[2].n_visits)
        candidates = (
            state
            for state in [parent, *states]
            if _are_states_compatible(state, child, significance)
        )
        if merge_target := next(candidates, None):
            parent.targets[character] = merge_target
            _merge_states(merge_target, child)
        else:
            states.append(child)
    transitions = [
        {
            character: (
                states.index(target),
                math.log(state.counts[character] / n_outgoing),
            )
            for character, target in state.targets.items()
        }
        for state, n_outgoing in (
            (state, state.n_visits - state.counts[_END]) for state in states
        )
    ]
    final_states = frozenset(
        index for index, state in enumerate(states) if state.counts[_END]
    )
    return Automaton(
        transitions,
        final_states,
        range(min(map(len, examples)), max(map(len, examples)) + 1),
    )


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for character in [*example, _END]:
            state.n_visits += 1
            state.counts[character] += 1
            if character != _END:
                state = state.targets.setdefault(character, _State())
    return root


def _are_states_compatible(
    state: _State, candidate: _State, significance: float
) -> bool:
    margin = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(state, candidate)]
    while pairs:
        left, right = pairs.pop()
        bound = margin * (left.n_visits**-0.5 + right.n_visits**-0.5)
        if bound >= 1:
            continue
        diffs = {
            symbol: left.counts[symbol] / left.n_visits
            - right.counts[symbol] / right.n_visits
            for symbol in left.counts | right.counts
        }
        class_diffs = (
            sum(diffs.get(symbol, 0) for symbol in chars) for chars in _CHAR_CLASSES
        )
        if max(map(abs, [*diffs.values(), *class_diffs])) > bound:
            return False
        pairs += [
            (left.targets[c], right.targets[c])
            for c in right.targets
            if c in left.targets
        ]
    return True


def _merge_states(dest_root: _State, source_root: _State) -> None:
    pairs = [(dest_root, source_root)]
    while pairs:
        dest, source = pairs.pop()
        dest.n_visits += source.n_visits
        dest.counts.update(source.counts)
        for character, target in source.targets.items():
            if dest.targets.setdefault(character, target) is not target:
                pairs.append((dest.targets[character], target))
