"""Probabilistic automata that model string formats, inferred with ALERGIA (Carrasco and Oncina, 1994).

Each state assigns a probability to each character and to end-of-string; the next state depends only on the character
class. This keeps the prefix tree of random strings narrow while fixed prefixes stay identifiable by their characters.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Marks the start and end of a string. Any other character outside the classes below forms its own class.
BOUNDARY_CHAR = "\n"
_CHAR_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# Additive smoothing, applied to every character of each class observed in a state.
_PSEUDO_COUNT = 0.5

# Prior probabilities that an ordinary string ends or stays in the same character class, and the prior's weight.
_PRIOR_END = 0.05
_PRIOR_STAY = 0.85
_PRIOR_WEIGHT = 200


def _get_char_class(char: str) -> str:
    return _CHAR_TO_CLASS.get(char, char)


@dataclass(frozen=True)
class Automaton:
    """Transition tables, one per state: character -> (log2 probability, next state). State 0 is the initial state."""

    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, value: str) -> float:
        """Return the value's log2 probability, or negative infinity if the automaton cannot generate it."""
        log_prob, state = 0.0, 0
        for char in value + BOUNDARY_CHAR:
            if (transition := self.states[state].get(char)) is None:
                return -math.inf
            log_prob = log_prob + transition[0]
            state = transition[1]
        return log_prob


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)

    def shares(self) -> Counter:
        """Return the relative frequency of each character and each character class."""
        total, freqs = self.counts.total(), Counter()
        for char, count in self.counts.items():
            for outcome in {char, _get_char_class(char)}:
                freqs[outcome] += count / total
        return freqs


def _build_prefix_tree(values: Iterable[str]) -> _State:
    root = _State()
    for value in values:
        state = root
        for char in value:
            state.counts[char] += 1
            if (char_class := _get_char_class(char)) not in state.children:
                state.children[char_class] = _State()
            state = state.children[char_class]
        state.counts[BOUNDARY_CHAR] += 1
    return root


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check whether the frequencies of two states, and of their successors, agree within the Hoeffding bound."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(target, subtree)]
    while pairs:
        left, right = pairs.pop()
        tolerance = scale * (left.counts.total() ** -0.5 + right.counts.total() ** -0.5)
        if tolerance < 1:
            left_freqs, right_freqs = left.shares(), right.shares()
            if any(
                abs(left_freqs[outcome] - right_freqs[outcome]) > tolerance
                for outcome in left_freqs | right_freqs
            ):
                return False
            pairs += [
                (left.children[key], child)
                for key, child in right.children.items()
                if key in left.children
            ]
    return True


def _merge_states(target: _State, subtree: _State) -> None:
    pairs = [(target, subtree)]
    while pairs:
        dest, source = pairs.pop()
        dest.counts.update(source.counts)
        for char_class, child in source.children.items():
            if (dest_child := dest.children.setdefault(char_class, child)) is not child:
                pairs.append((dest_child, child))


def _build_transitions(
    state: _State, state_ids: Mapping[_State, int]
) -> dict[str, tuple[float, int]]:
    targets = {
        char: state_ids[child]
        for char_class, child in state.children.items()
        for char in char_class
    }
    if state.counts[BOUNDARY_CHAR]:
        targets[BOUNDARY_CHAR] = 0
    total = state.counts.total() + _PSEUDO_COUNT * len(targets)
    return {
        char: (math.log2((state.counts[char] + _PSEUDO_COUNT) / total), target)
        for char, target in targets.items()
    }


def infer_automaton(values: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton by merging compatible states of the values' prefix tree, highest observation count first."""
    state_ids = {_build_prefix_tree(sorted(values)): 0}
    while frontier := [
        (state, key)
        for state in state_ids
        for key, child in state.children.items()
        if child not in state_ids
    ]:
        parent, key = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].counts.total()
        )
        subtree, candidates = parent.children[key], sorted(
            state_ids, key=lambda state: -state.counts.total()
        )
        if merge_target := next(
            (
                state
                for state in candidates
                if _are_compatible(state, subtree, significance)
            ),
            None,
        ):
            parent.children[key] = merge_target
            _merge_states(merge_target, subtree)
        else:
            state_ids[subtree] = len(state_ids)
    return Automaton([_build_transitions(state, state_ids) for state in state_ids])


def compute_length_corrections(
    automaton: Automaton, values: Iterable[str], limit: int
) -> list[float]:
    """Return the log2 ratio of observed to modeled probability for each string length below `limit`.

    Merging states loses length information. For smoothing, the automaton's distribution counts as one extra sample.
    """
    length_counts = Counter(map(len, values))
    state_probs = {0: 1.0}
    corrections = []
    for length in range(limit):
        next_probs = Counter()
        for state, prob in state_probs.items():
            for char, (log_prob, target) in automaton.states[state].items():
                next_probs[BOUNDARY_CHAR if char == BOUNDARY_CHAR else target] += (
                    prob * 2**log_prob
                )
        end_prob = next_probs.pop(BOUNDARY_CHAR, 0.0)
        state_probs = next_probs
        corrections.append(
            math.log2(
                (length_counts[length] / end_prob + 1) / (length_counts.total() + 1)
            )
            if end_prob
            else 0.0
        )
    return corrections


def _prior(prev_char: str, char: str, alphabet: str) -> float:
    if char == BOUNDARY_CHAR:
        return _PRIOR_END
    prev_class = _CHAR_TO_CLASS.get(prev_char, alphabet)
    return (1 - _PRIOR_END - _PRIOR_STAY) / len(alphabet) + _PRIOR_STAY * (
        char in prev_class
    ) / len(prev_class)


def build_bigram_automaton(
    bigram_counts: Mapping[str, int], alphabet: str
) -> Automaton:
    """Build an automaton whose state is the previous character, from bigram counts that include `BOUNDARY_CHAR`."""
    symbols, states = BOUNDARY_CHAR + alphabet, []
    for prev_char in symbols:
        weights = [
            bigram_counts.get(prev_char + char, 0)
            + _PRIOR_WEIGHT * _prior(prev_char, char, alphabet)
            for char in symbols
        ]
        total = sum(weights)
        states.append(
            {
                symbols[state]: (math.log2(weight / total), state)
                for state, weight in enumerate(weights)
            }
        )
    return Automaton(states)
