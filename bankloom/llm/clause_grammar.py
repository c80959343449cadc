"""A weighted finite-state grammar for detecting abusive clauses, composed from five small transducers.

A clause is represented as a sequence of word classes. Weights are multiplied along the arcs that a word passes
through, and a clause's weight is the sum over its matches.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Symbol(IntEnum):
    """The input word classes, followed by the output symbols that the transducers emit for matches."""

    OTHER = 0
    INSULT = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORTING = auto()
    QUOTE = auto()
    PAUSE = auto()
    ABUSE = auto()
    MENACE = auto()


# Cue words for each class, in English, German, French and Spanish.
CUE_WORDS = {
    Symbol.INSULT: """asshole assholes bastard bastards bitch cretin dimwit dumbass halfwit idiot idiots imbecile jerk
        moron morons scumbag arschloch dummkopf trottel vollidiot abruti connard crétin salaud cabrón gilipollas
        idiota imbécil""",
    Symbol.INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    Symbol.VIOLENCE: """kill murder stab shoot strangle hurt punch töten umbringen erschießen tuer frapper égorger
        matar matarte golpear""",
    Symbol.TARGET: "you you're your yourself u du dich dir euch tu toi te vous tú eres usted",
    Symbol.NEGATION: """not no never nobody isn't aren't wasn't weren't don't doesn't won't wouldn't nicht kein keine
        nie pas jamais nunca""",
    Symbol.REPORTING: """said says wrote called shouted claimed quoted reported sagte schrieb nannte dit écrit traité
        dijo escribió llamó""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber mais pero",
}

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``step(state, symbol)`` returns the next state, the output symbol and a weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def step(state: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(state[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def table(self) -> list[list[tuple[int, float]]]:
        """Build the transition table, indexed by reachable state (starting at 0) and input symbol.

        Each entry holds the next state and the arc's weight, or 0 if the arc does not complete a match.
        """
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            table.append([])
            for symbol in Symbol:
                next_state, output, weight = self.step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                table[-1].append(
                    (state_ids[next_state], weight if output == Symbol.ABUSE else 0.0)
                )
        return table


def insults() -> Transducer:
    """Build a transducer that marks every insult as a match."""
    return Transducer(
        0,
        lambda state, symbol: (
            0,
            Symbol.ABUSE if symbol == Symbol.INSULT else symbol,
            1.0,
        ),
    )


def _update_cue_scope(
    remaining: int, symbol: Symbol, cue: Symbol, scope_size: int
) -> int:
    """Return the number of words left in the cue's scope after ``symbol``. A ``PAUSE`` ends the scope."""
    return (
        scope_size
        if symbol == cue
        else 0 if symbol == Symbol.PAUSE else max(remaining - 1, 0)
    )


def threat_transducer(scope_size: int = 3) -> Transducer:
    """Build a transducer that marks a violent verb within the scope of an intent cue as a threat (``MENACE``).

    A threat becomes a match only if it has a target.
    """

    def step(remaining: int, symbol: Symbol) -> Arc:
        output = Symbol.MENACE if remaining and symbol == Symbol.VIOLENCE else symbol
        return (
            _update_cue_scope(remaining, symbol, Symbol.INTENT, scope_size),
            output,
            1.0,
        )

    return Transducer(0, step)


def target_transducer(weight: float, scope_size: int = 4) -> Transducer:
    """Build a transducer that upweights abuse or threats shortly after a target, and threats directly before one."""

    def step(state: tuple[int, bool], symbol: Symbol) -> Arc:
        remaining, after_threat = state
        next_remaining = _update_cue_scope(remaining, symbol, Symbol.TARGET, scope_size)
        if (
            remaining
            and symbol in (Symbol.ABUSE, Symbol.MENACE)
            or after_threat
            and symbol == Symbol.TARGET
        ):
            return (next_remaining, False), Symbol.ABUSE, weight
        return (next_remaining, symbol == Symbol.MENACE), symbol, 1.0

    return Transducer((0, False), step)


def negation_transducer(weight: float, scope_size: int = 4) -> Transducer:
    """Build a transducer that downweights matches within the scope of a negation."""

    def step(remaining: int, symbol: Symbol) -> Arc:
        return (
            _update_cue_scope(remaining, symbol, Symbol.NEGATION, scope_size),
            symbol,
            weight if remaining else 1.0,
        )

    return Transducer(0, step)


def reported_speech_transducer(weight: float) -> Transducer:
    """Build a transducer that downweights matches inside quotation marks or after a reporting verb."""

    def step(state: tuple[bool, bool], symbol: Symbol) -> Arc:
        quoted, reported = state
        if symbol == Symbol.QUOTE:
            return (not quoted, False), symbol, 1.0
        return (
            (quoted, reported or symbol == Symbol.REPORTING),
            symbol,
            weight if quoted or reported else 1.0,
        )

    return Transducer((False, False), step)


class ClauseGrammar:
    """Scores clauses using the five transducers composed into a single transition table."""

    def __init__(
        self,
        target_weight: float = 2.0,
        negation_weight: float = 0.05,
        reported_weight: float = 0.15,
    ):
        cascade = [
            insults(),
            threat_transducer(),
            target_transducer(target_weight),
            negation_transducer(negation_weight),
            reported_speech_transducer(reported_weight),
        ]
        self._table = reduce(Transducer.compose, cascade).table()

    def weigh(self, words: Iterable[tuple[Symbol, float]]) -> float:
        """Compute a clause's weight from the class and lexicon weight of each word."""
        state, total = 0, 0.0
        for symbol, word_weight in words:
            state, weight = self._table[state][symbol]
            total += weight * word_weight
        return total
