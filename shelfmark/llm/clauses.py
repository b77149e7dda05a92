"""A weighted finite-state grammar of attacks in a clause.

Words are read as symbols: an insult, a threat, someone addressed, a negation or reported
speech. Small transducers each follow one aspect of the clause and put a
factor on the insults and threats they let through; composed, they form one
transducer that walks a clause once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

OTHER, TARGET, NEGATION, REPORT, INSULT, THREAT = range(6)
SYMBOLS = 6

# Words of the languages at hand that steer how an attack is meant.
TARGETS = "you your yourself u he she they them those these people him her du ihr dich euch sie tu vous toi ils elle usted ustedes ellos".split()
NEGATIONS = "not no never neither nor isn aren wasn weren don doesn didn without nicht kein keine nie pas jamais aucun nunca tampoco".split()
REPORTS = "said says say wrote writes called calls claims claimed quoted quote reported sagte schrieb nannte dit disait dijo escribió".split()
THREATS = "kill hurt destroy murder strangle stab töten umbringen tuer frapper matar".split()


@dataclass(frozen=True)
class Transducer:
    """``goes[state, symbol]`` is the next state, ``gives[state, symbol]`` the factor on what passes; state 0 begins a clause."""

    goes: np.ndarray
    gives: np.ndarray

    def then(self, other: Transducer) -> Transducer:
        """Both transducers side by side as one: states are pairs, factors multiply."""
        n, m = len(self.goes), len(other.goes)
        goes, gives = np.zeros((n * m, SYMBOLS), dtype=np.int64), np.ones((n * m, SYMBOLS))
        for a, b, symbol in product(range(n), range(m), range(SYMBOLS)):
            goes[a * m + b, symbol] = self.goes[a, symbol] * m + other.goes[b, symbol]
            gives[a * m + b, symbol] = self.gives[a, symbol] * other.gives[b, symbol]
        return Transducer(goes, gives)


def _after(trigger: int, reach: int | None, factor: float) -> Transducer:
    """Puts ``factor`` on attacks after the trigger, to the clause's end or for the next ``reach`` words."""
    states = (reach or 1) + 1
    goes, gives = np.zeros((states, SYMBOLS), dtype=np.int64), np.ones((states, SYMBOLS))
    for state in range(states):
        goes[state] = state if reach is None else max(0, state - 1)
        goes[state, trigger] = states - 1
        if state:
            gives[state, [INSULT, THREAT]] = factor
    return Transducer(goes, gives)


def _needs_target() -> Transducer:
    """A threat counts little until the clause has addressed someone."""
    one = _after(TARGET, None, 1.0)
    one.gives[0, THREAT] = 0.2
    return one


NEGATION_REACH = 3
GRAMMAR = (
    _after(NEGATION, NEGATION_REACH, 0.4).then(_after(REPORT, None, 0.6)).then(_after(TARGET, None, 1.25)).then(_needs_target())
)


def clause_score(symbols: list[int], places: list[int], weights: list[float], grammar: Transducer = GRAMMAR) -> float:
    """Weight of the attacks in one clause; ``places`` are word positions, the words between count as OTHER."""
    state, last, score = 0, places[0] - 1 if places else 0, 0.0
    for symbol, place, weight in zip(symbols, places, weights, strict=True):
        for _ in range(min(place - last - 1, NEGATION_REACH)):  # more plain words change nothing further
            state = grammar.goes[state, OTHER]
        score += weight * grammar.gives[state, symbol]
        state, last = grammar.goes[state, symbol], place
    return score
