"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

Each maps an input token class to an output class and a weight. The insult and threat transducers emit
ABUSE on a complete match. The target, negation and reported-speech transducers then reweight the match
based on its preceding context. Weights multiply along a path (Mohri, Computational Linguistics 1997).
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class TokenClass(IntEnum):
    """Token classes for words and punctuation."""

    OTHER = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    HARM = 4
    TARGET = 5
    LINK = 6
    NEGATOR = 7
    REPORT = 8
    QUOTE = 9
    CLAUSE_END = 10
    SENTENCE_END = 11
    LINE_END = 12
    ABUSE = 13


# Tokens for each class in English, German, French and Spanish. The tokenizer splits on apostrophes, so
# "isn't", "you're" and "I'll" end in "t", "re" and "ll". Additional insults are learned from labels.
LEXICON = {
    TokenClass.INSULT: """
        idiot idiots moron morons imbecile scumbag asshole bastard bitch dumbass
        dummkopf vollidiot arschloch crétin connard abruti imbécile idiota imbécil gilipollas""".split(),
    TokenClass.INTENSIFIER: "very such total complete absolute utter fucking damn so sehr très muy".split(),
    TokenClass.INTENT: "will ll gonna going shall should must werde werden vais allons voy vamos".split(),
    TokenClass.HARM: "kill murder stab strangle shoot hurt töten umbringen tuer frapper matar golpear".split(),
    TokenClass.TARGET: "you your yourself u dich dir bist tu toi te vous usted eres".split(),
    TokenClass.LINK: "a an is are re am be being to look like ein eine ist es êtes un une una".split(),
    TokenClass.NEGATOR: "not t no never nobody nicht kein keine nie pas jamais nunca".split(),
    TokenClass.REPORT: "said says wrote claimed called quoted told sagte schrieb nannte dit écrit dijo escribió".split(),
    TokenClass.QUOTE: ['"'],
    TokenClass.CLAUSE_END: [",", ";", ":"],
    TokenClass.SENTENCE_END: [".", "!", "?"],
    TokenClass.LINE_END: ["\n"],
}
PUNCTUATION = '",;:.!?\n'

INTENSIFIED = 1.5
THREATENED = 3.0
AIMED = 2.0
NEGATED = 0.05
REPORTED = 0.1

_BOUNDARY_CLASSES = (
    TokenClass.CLAUSE_END,
    TokenClass.SENTENCE_END,
    TokenClass.LINE_END,
)

# (next state, output class, weight)
Arc = tuple[Hashable, TokenClass, float]


class Transducer(NamedTuple):
    """A deterministic transducer in which every state is accepting."""

    start: Hashable
    arc: Callable[[Hashable, TokenClass], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into `other`."""

        def composed_arc(state: tuple[Hashable, Hashable], word: TokenClass) -> Arc:
            first_state, intermediate_class, first_weight = self.arc(state[0], word)
            second_state, output_class, second_weight = other.arc(
                state[1], intermediate_class
            )
            return (
                (first_state, second_state),
                output_class,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), composed_arc)

    def table(self) -> list[list[tuple[int, TokenClass, float]]]:
        """Build the transition table of reachable states, indexed by state and input class. State 0 is the start."""
        states, rows = [self.start], []
        for state in states:
            arcs = [self.arc(state, word) for word in TokenClass]
            states += [
                next_state
                for next_state in dict.fromkeys(arc[0] for arc in arcs)
                if next_state not in states
            ]
            rows.append(
                [
                    (states.index(next_state), output_class, weight)
                    for next_state, output_class, weight in arcs
                ]
            )
        return rows


def _insult_transition(intensified: bool, word: TokenClass) -> Arc:
    """Match an insult, boosting its weight after an intensifier or another insult, as in "total idiot"."""
    if word == TokenClass.INSULT:
        return True, TokenClass.ABUSE, INTENSIFIED if intensified else 1.0
    return (
        word == TokenClass.INTENSIFIER or (intensified and word == TokenClass.LINK),
        word,
        1.0,
    )


def _threat_transition(seen: frozenset[TokenClass], word: TokenClass) -> Arc:
    """Match intent followed by harm and a target in either order: "going to kill you", "werde dich töten".

    Only linking words, negators and intensifiers may appear in between.
    """
    if word == TokenClass.INTENT:
        return frozenset({word}), word, 1.0
    if seen and word in (TokenClass.HARM, TokenClass.TARGET):
        is_complete = seen | {word} == {
            TokenClass.INTENT,
            TokenClass.HARM,
            TokenClass.TARGET,
        }
        # The threat weight already includes the target, so emit LINK for partial matches to avoid double counting.
        return (
            (frozenset(), TokenClass.ABUSE, THREATENED)
            if is_complete
            else (seen | {word}, TokenClass.LINK, 1.0)
        )
    return (
        (
            seen
            if word in (TokenClass.LINK, TokenClass.NEGATOR, TokenClass.INTENSIFIER)
            else frozenset()
        ),
        word,
        1.0,
    )


def _build_scope_transducer(
    trigger_class: TokenClass,
    passthrough_classes: tuple[TokenClass, ...],
    weight: float,
) -> Transducer:
    """Build a transducer that weights matches after a trigger. Only matches and `passthrough_classes` extend its scope."""

    def scope_arc(in_scope: bool, word: TokenClass) -> Arc:
        stays_in_scope = in_scope and word in (*passthrough_classes, TokenClass.ABUSE)
        return (
            word == trigger_class or stays_in_scope,
            word,
            weight if in_scope and word == TokenClass.ABUSE else 1.0,
        )

    return Transducer(False, scope_arc)


def _reported_speech_transition(state: str, word: TokenClass) -> Arc:
    """Downweight matches after a reporting verb, until the end of the sentence or of a quotation that starts in it."""
    weight = REPORTED if state != "own words" and word == TokenClass.ABUSE else 1.0
    match state, word:
        case (
            (_, TokenClass.LINE_END)
            | ("reporting", TokenClass.SENTENCE_END)
            | ("quoting", TokenClass.QUOTE)
        ):
            state = "own words"
        case "own words", TokenClass.REPORT:
            state = "reporting"
        case "reporting", TokenClass.QUOTE:
            state = "quoting"
    return state, word, weight


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(frozenset(), _threat_transition),
    _build_scope_transducer(
        TokenClass.TARGET, (TokenClass.LINK, TokenClass.INTENSIFIER), AIMED
    ),
    _build_scope_transducer(
        TokenClass.NEGATOR,
        (TokenClass.LINK, TokenClass.INTENSIFIER, TokenClass.INTENT),
        NEGATED,
    ),
    Transducer("own words", _reported_speech_transition),
)


@cache
def composed_grammar() -> list[list[tuple[int, TokenClass, float]]]:
    """Compile the cascade into a single transition table, so each token needs only one lookup."""
    return reduce(Transducer.then, CASCADE).table()


def score_clauses(
    token_classes: Iterable[int], strengths: Iterable[float]
) -> Iterator[float]:
    """Yield the highest match score (weight times token strength) for each clause that contains a match."""
    transitions = composed_grammar()
    abuse_class = TokenClass.ABUSE
    state = 0
    max_score = 0.0
    for word, strength in zip(token_classes, strengths, strict=True):
        state, output_class, weight = transitions[state][word]
        if output_class is abuse_class:
            max_score = max(max_score, weight * strength)
        elif max_score and output_class in _BOUNDARY_CLASSES:
            yield max_score
            max_score = 0.0
    if max_score:
        yield max_score
