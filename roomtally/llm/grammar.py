"""A weighted finite-state grammar for scoring abusive clauses.

The input is a sequence of word classes. Five small transducers each rewrite the sequence and weight
every transition: reported speech and negation down-weight the tokens in their scope, a target turns
an insult into a targeted insult, a harmful verb with a target becomes a threat, and the last
transducer accepts insults and threats. They are composed once into a single transducer whose
weights are the products of the component weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Token classes for words and punctuation. The last three are only emitted by transducers."""

    OTHER, CLAUSE_END, QUOTE, REPORT, NEGATION, TARGET, SPEAKER, HARM, INSULT = range(9)
    AIMED_INSULT, THREAT, MATCH = range(9, 12)


# The closed word classes, in English, German, French and Spanish.
WORD_CLASSES = {
    Symbol.CLAUSE_END: ". ! ? ; but aber sondern mais pero sino",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.REPORT: """said says told wrote shouted yelled claimed called quoted
        sagte sagt schrieb nannte  dit disait écrit traité  dijo dice escribió llamó""",
    Symbol.NEGATION: """not no never nobody don't doesn't didn't isn't aren't wasn't won't wouldn't
        nicht nie niemals kein keine  ne pas jamais  nunca jamás""",
    Symbol.TARGET: """you you're your yourself he she they him her them
        du dich dir euch  tu toi te vous  tú ti eres usted""",
    Symbol.SPEAKER: "i i'll i'm we we'll go  ich wir  je nous  yo voy vamos",
    Symbol.HARM: """kill murder shoot stab strangle hang hurt
        töte erschieße erwürge  tuer égorger  matar estrangular""",
}

REPORTED = 0.3
NEGATED = 0.25
AIMED = 2.0
THREATENING = 3.0
IMPERSONAL = 0.1
# Number of following words in the scope of a negation, a target, a speaker and a harmful verb.
NEGATION_REACH = 3
TARGET_REACH = 5
SPEAKER_REACH = 4
HARM_REACH = 2
# An unclosed quotation ends after this many clauses.
QUOTED_CLAUSES = 3


class Transducer(NamedTuple):
    """A deterministic transducer: `step(state, symbol)` returns (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` to `second` and multiplying weights."""

    def step(states: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
        first_state, intermediate, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _update_scope_countdown(
    left: int, symbol: Symbol, trigger: Symbol, scope_size: int
) -> int:
    """Return how many more words of the clause are in the scope of the latest trigger."""
    if symbol == trigger:
        return scope_size
    return 0 if symbol == Symbol.CLAUSE_END else max(left - 1, 0)


def _reported_speech_step(
    state: tuple[int, bool], symbol: Symbol
) -> tuple[Hashable, Symbol, float]:
    quote_scope, is_reported = state
    weight = REPORTED if quote_scope or is_reported else 1.0
    if symbol == Symbol.QUOTE:
        return (0 if quote_scope else QUOTED_CLAUSES, False), symbol, weight
    if symbol == Symbol.CLAUSE_END:
        return (max(quote_scope - 1, 0), False), symbol, weight
    return (quote_scope, is_reported or symbol == Symbol.REPORT), symbol, weight


def _negation_step(left: int, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    # A negated harmful verb extends the negation scope to its object.
    trigger = Symbol.HARM if left and symbol == Symbol.HARM else Symbol.NEGATION
    return (
        _update_scope_countdown(left, symbol, trigger, NEGATION_REACH),
        symbol,
        NEGATED if left else 1.0,
    )


def _target_step(left: int, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    output = Symbol.AIMED_INSULT if left and symbol == Symbol.INSULT else symbol
    return (
        _update_scope_countdown(left, symbol, Symbol.TARGET, TARGET_REACH),
        output,
        1.0,
    )


def _threat_step(
    state: tuple[int, int, bool], symbol: Symbol
) -> tuple[Hashable, Symbol, float]:
    speaker_scope, harm_scope, after_target = state
    # The target follows the verb, as in English, or immediately precedes it, as in French.
    if (harm_scope and symbol == Symbol.TARGET) or (
        after_target and symbol == Symbol.HARM
    ):
        return (0, 0, False), Symbol.THREAT, 1.0 if speaker_scope else IMPERSONAL
    trigger = Symbol.HARM if speaker_scope and symbol == Symbol.HARM else Symbol.SPEAKER
    speaker_scope = _update_scope_countdown(
        speaker_scope, symbol, trigger, SPEAKER_REACH
    )
    harm_scope = _update_scope_countdown(harm_scope, symbol, Symbol.HARM, HARM_REACH)
    return (speaker_scope, harm_scope, symbol == Symbol.TARGET), symbol, 1.0


def _insult_step(state: None, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
    weights = {
        Symbol.INSULT: 1.0,
        Symbol.AIMED_INSULT: AIMED,
        Symbol.THREAT: THREATENING,
    }
    return (
        (state, Symbol.MATCH, weights[symbol])
        if symbol in weights
        else (state, symbol, 0.0)
    )


class Grammar:
    """The five composed transducers, compiled to a transition table over their reachable states."""

    def __init__(self) -> None:
        transducers = [
            Transducer((0, False), _reported_speech_step),
            Transducer(0, _negation_step),
            Transducer(0, _target_step),
            Transducer((0, 0, False), _threat_step),
            Transducer(None, _insult_step),
        ]
        composed = reduce(compose, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self.arcs: list[list[tuple[int, float]]] = []
        for state in states:
            transitions = [composed.step(state, symbol) for symbol in Symbol]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self.arcs.append(
                [
                    (state_ids[next_state], weight)
                    for next_state, _, weight in transitions
                ]
            )

    def clause_scores(
        self, symbols: Iterable[int], strengths: Iterable[float]
    ) -> Iterator[float]:
        """Yield a score for each clause with a match: the sum of weight * strength over matches."""
        arcs = self.arcs
        clause_end = int(Symbol.CLAUSE_END)
        state = 0
        score = 0.0
        for symbol, strength in zip(symbols, strengths, strict=True):
            state, weight = arcs[state][symbol]
            if weight:
                score += weight * strength
            elif score and symbol == clause_end:
                yield score
                score = 0.0
        if score:
            yield score
