"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each handle one feature: insults, threats, targeting, negation and reported
speech. Each maps a clause's symbols one-to-one along weighted arcs; composition feeds the output
of one into the next and multiplies the weights. A clause's score is the sum, over arcs that emit
``HIT``, of the arc weight times the strength of the most recent abusive word.
See Mohri, "Weighted Automata Algorithms" (2009).
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(11)
OTHER, FILLER, BOOSTER, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, HIT = (
    SYMBOLS
)

# English seed words for each symbol. Additional insults are learned, in any language.
SEED_WORDS = {
    FILLER: "a all am an are at be being is just think to was were",
    BOOSTER: "absolute complete really so such total totally utter very",
    INSULT: "asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid worthless",
    HARM: "choke destroy hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll shall we'll will",
    TARGET: "you you're your yourself yourselves",
    NEGATION: "ain't aren't don't isn't never not wasn't weren't won't wouldn't",
    REPORT: "alleged called claimed quoted reported said says shouted testified wrote yelled",
    QUOTE: '"',
}

_EMPHASIS_WEIGHT = 1.25
_TARGETED_WEIGHT = 1.5
_NEGATION_WEIGHT = 0.05
_REPORTED_SPEECH_WEIGHT = 0.1
_TARGET_WINDOW_WORDS = 4

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` holds (next state, output, weight). The initial state is 0."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def of(
        cls, initial_state: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that applies ``second`` to this transducer's output."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_state, first_output, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][first_output]
            return (first_state, second_state), output, first_weight * second_weight

        return self.of((0, 0), transition)

    def score(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Sum the weighted hits in one clause. Only abusive words have a non-zero strength."""
        state, last_strength, total = 0, 0.0, 0.0
        for symbol, word_strength in zip(symbols, strengths):
            state, output, weight = self.arcs[state][symbol]
            last_strength = word_strength or last_strength
            if output == HIT:
                total += weight * last_strength
        return total


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    cascade = [
        Transducer.of(False, _insult_transition),
        Transducer.of("idle", _threat_transition),
        Transducer.of(0, _target_transition),
        Transducer.of(False, _negation_transition),
        Transducer.of("own", _reported_speech_transition),
    ]
    return reduce(Transducer.compose, cascade)


def _insult_transition(emphatic: bool, symbol: int) -> Arc:
    """Emit a hit for an insult, weighted higher after a booster or another insult."""
    if symbol == INSULT:
        return True, HIT, _EMPHASIS_WEIGHT if emphatic else 1.0
    return symbol == BOOSTER or (emphatic and symbol == FILLER), symbol, 1.0


def _threat_transition(state: str, symbol: int) -> Arc:
    """Emit a hit for a harm verb aimed at the addressee, weighted higher after stated intent."""
    if symbol == TARGET and state in ("harm", "announced harm"):
        return "idle", HIT, 1.0 if state == "harm" else _TARGETED_WEIGHT
    if symbol == HARM:
        return "announced harm" if state == "intent" else "harm", symbol, 1.0
    has_intent = symbol == INTENT or (state == "intent" and symbol in (FILLER, BOOSTER))
    return "intent" if has_intent else "idle", symbol, 1.0


def _target_transition(reach: int, symbol: int) -> Arc:
    """Upweight hits within ``_TARGET_WINDOW_WORDS`` words after a mention of the addressee."""
    weight = _TARGETED_WEIGHT if symbol == HIT and reach else 1.0
    return (
        _TARGET_WINDOW_WORDS if symbol == TARGET else max(reach - 1, 0),
        symbol,
        weight,
    )


def _negation_transition(negated: bool, symbol: int) -> Arc:
    """Downweight hits after a negation, until the next ``OTHER`` word or a second negation."""
    weight = _NEGATION_WEIGHT if symbol == HIT and negated else 1.0
    return (
        not negated if symbol == NEGATION else negated and symbol != OTHER,
        symbol,
        weight,
    )


def _reported_speech_transition(voice: str, symbol: int) -> Arc:
    """Downweight hits inside quotation marks or after a reporting verb."""
    weight = _REPORTED_SPEECH_WEIGHT if symbol == HIT and voice != "own" else 1.0
    if symbol == QUOTE:
        return "own" if voice == "quoted" else "quoted", symbol, weight
    return "reported" if symbol == REPORT and voice == "own" else voice, symbol, weight
