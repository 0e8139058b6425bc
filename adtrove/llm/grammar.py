"""A weighted finite-state grammar for detecting abusive clauses, composed of five small transducers.

Each transducer reads one symbol per token, may rewrite it for the next stage, and scales the clause's weight:

    insult    rewrites INSULT to ABUSE, and increases the weight of clauses with multiple insults
    threat    rewrites VIOLENCE to ABUSE when it closely follows INTENT ("will hurt")
    negation  downgrades ABUSE to MENTION when it closely follows NEGATION ("not an idiot")
    reported  downgrades ABUSE to MENTION after a reporting verb or inside quotes ("they called me an idiot")
    target    accepts clauses with ABUSE or MENTION, and increases the weight if they have a TARGET

They compose into a single deterministic transducer, which costs one table lookup per token.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple

WORD, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, STOP, END = (
    INPUT_SYMBOLS
) = range(10)
ABUSE, MENTION, MATCH = range(10, 13)

# STOP ends a clause. END ends a line and closes any unterminated quotation.
BOUNDARIES = (STOP, END)

# Number of tokens after an intent or negation cue that fall within its scope.
CUE_WINDOW = 3

PILE_WEIGHT = 2.0
THREAT_WEIGHT = 2.0
TARGET_WEIGHT = 2.0
MENTION_WEIGHT = 0.1

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A start state and a transition function from (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]


def _insult_transition(n_seen: int, symbol: int) -> Arc:
    if symbol == INSULT:
        return min(n_seen + 1, 2), ABUSE, PILE_WEIGHT if n_seen == 1 else 1.0
    return 0 if symbol in BOUNDARIES else n_seen, symbol, 1.0


def _advance_cue_window(reach: int, symbol: int, cue: int) -> int:
    if symbol == cue:
        return CUE_WINDOW
    return 0 if symbol in BOUNDARIES else max(reach - 1, 0)


def _threat_transition(reach: int, symbol: int) -> Arc:
    if symbol == VIOLENCE and reach:
        return 0, ABUSE, THREAT_WEIGHT
    return _advance_cue_window(reach, symbol, INTENT), symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> Arc:
    if symbol == ABUSE and reach:
        return reach, MENTION, 1.0
    return _advance_cue_window(reach, symbol, NEGATION), symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    in_quote, in_reported_speech = state
    if symbol == ABUSE and (in_quote or in_reported_speech):
        return state, MENTION, 1.0
    in_quote = symbol != END and in_quote != (symbol == QUOTE)
    in_reported_speech = symbol == REPORT or (
        in_reported_speech and symbol not in BOUNDARIES
    )
    return (in_quote, in_reported_speech), symbol, 1.0


def _target_transition(state: tuple[bool, float], symbol: int) -> Arc:
    has_target, severity = state
    if symbol not in BOUNDARIES:
        severity = max(severity, {ABUSE: 1.0, MENTION: MENTION_WEIGHT}.get(symbol, 0.0))
        return (has_target or symbol == TARGET, severity), symbol, 1.0
    if severity:
        return (False, 0.0), MATCH, severity * (TARGET_WEIGHT if has_target else 1.0)
    return (False, 0.0), symbol, 1.0


CASCADE = (
    Transducer(0, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
    Transducer((False, 0.0), _target_transition),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second` and multiplies their weights."""

    def step(state: tuple[Hashable, Hashable], symbol: int) -> Arc:
        first_state, first_output, first_weight = first.step(state[0], symbol)
        second_state, second_output, second_weight = second.step(state[1], first_output)
        return (first_state, second_state), second_output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def build_transition_table(transducer: Transducer) -> list[list[Arc]]:
    """Return the arcs indexed by state and input symbol. Reachable states are numbered from 0, the start state."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append([])
        for symbol in INPUT_SYMBOLS:
            next_state, output_symbol, weight = transducer.step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append((state_ids[next_state], output_symbol, weight))
    return table


def iter_clause_weights(
    table: list[list[Arc]], symbols: Iterable[int], max_weight: float = 16.0
) -> Iterator[float]:
    """Yield the weight of each clause matched by the transition table. `symbols` must end with a boundary symbol."""
    state, clause_weight = 0, 1.0
    for symbol in symbols:
        state, output_symbol, weight = table[state][symbol]
        clause_weight *= weight
        if output_symbol == MATCH:
            yield min(clause_weight, max_weight)
            clause_weight = 1.0
