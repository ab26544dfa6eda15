"""A weighted finite-state grammar for abusive clauses.

A clause is a sequence of token classes. Five small transducers handle reported speech, negation,
targets, threats and insults. Each rewrites and weights the classes, and they compose into a single
deterministic transducer. A clause's score is the sum of the match weights along its path, so
"you are an idiot" scores higher than "idiot", and "you are not an idiot" scores close to zero.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

# Token classes assigned by the lexicon.
WORD = "word"
INSULT = "insult"
THREAT = "threat"
TARGET = "target"
NEGATOR = "negator"
REPORTER = "reporter"
OPEN_QUOTE = "open quote"
CLOSE_QUOTE = "close quote"
TOKEN_CLASSES = (
    WORD,
    INSULT,
    THREAT,
    TARGET,
    NEGATOR,
    REPORTER,
    OPEN_QUOTE,
    CLOSE_QUOTE,
)

# Additional symbols emitted by the transducers.
AIMED_INSULT, MATCH = "aimed insult", "match"

# Transition for a given state and input symbol: (next state, output symbol, weight).
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer that emits one output symbol per input symbol."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. Weights are multiplied."""

        def step(states: tuple, symbol: str) -> Arc:
            first_state, intermediate_symbol, first_weight = self.step(
                states[0], symbol
            )
            second_state, output_symbol, second_weight = other.step(
                states[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), step)


@dataclass(frozen=True)
class Grammar:
    """Transition table mapping each reachable state and token class to (next state, match weight)."""

    arcs: list[dict[str, tuple[int, float]]]

    @classmethod
    def compose(cls, *transducers: Transducer) -> "Grammar":
        """Compose the transducers into a transition table. Defaults to the five defined below."""
        stages = transducers or (
            reported_speech(),
            negation(),
            targets(),
            threats(),
            insults(),
        )
        composed = reduce(Transducer.then, stages)
        states = [composed.start]
        state_ids = {composed.start: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in TOKEN_CLASSES:
                next_state, output_symbol, weight = composed.step(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], (
                    weight if output_symbol == MATCH else 0.0
                )
        return cls(arcs)

    def score(self, clause: Iterable[tuple[str, float]]) -> float:
        """Return the total match weight of a clause of (token class, lexical weight) pairs."""
        state, total = 0, 0.0
        for symbol, lexical_weight in clause:
            state, weight = self.arcs[state][symbol]
            total += weight * lexical_weight
        return total


def reported_speech(weight: float = 0.15) -> Transducer:
    """Downweight quoted text and the rest of a clause after a reporting verb."""

    def step(state: str, symbol: str) -> Arc:
        if symbol in (REPORTER, OPEN_QUOTE):
            return "reported", WORD, 1.0
        if symbol == CLOSE_QUOTE:
            return "direct", WORD, 1.0
        return state, symbol, weight if state == "reported" else 1.0

    return Transducer("direct", step)


def negation(reach: int = 3, weight: float = 0.1) -> Transducer:
    """Downweight insults and cancel threats within ``reach`` words after a negator."""

    def step(words_left: int, symbol: str) -> Arc:
        if symbol == NEGATOR:
            return reach, WORD, 1.0
        if words_left and symbol == INSULT:
            return words_left, INSULT, weight
        return (
            max(words_left - 1, 0),
            WORD if words_left and symbol == THREAT else symbol,
            1.0,
        )

    return Transducer(0, step)


def targets(reach: int = 4) -> Transducer:
    """Rewrite an insult as ``AIMED_INSULT`` if it occurs within ``reach`` words after a target."""

    def step(words_left: int, symbol: str) -> Arc:
        if symbol == TARGET:
            return reach, TARGET, 1.0
        if words_left and symbol == INSULT:
            return words_left, AIMED_INSULT, 1.0
        return max(words_left - 1, 0), symbol, 1.0

    return Transducer(0, step)


def threats(reach: int = 3, weight: float = 3.0) -> Transducer:
    """Match a violent verb only if a target follows within ``reach`` words."""

    def step(words_left: int, symbol: str) -> Arc:
        if symbol == THREAT:
            return reach, WORD, 1.0
        if words_left and symbol == TARGET:
            return 0, MATCH, weight
        return max(words_left - 1, 0), symbol, 1.0

    return Transducer(0, step)


def insults(aimed_weight: float = 2.0) -> Transducer:
    """Match every insult, weighting targeted insults by ``aimed_weight``."""

    def step(state: None, symbol: str) -> Arc:
        output_symbol = MATCH if symbol in (INSULT, AIMED_INSULT) else symbol
        return state, output_symbol, aimed_weight if symbol == AIMED_INSULT else 1.0

    return Transducer(None, step)
