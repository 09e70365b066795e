"""A weighted grammar for scoring abusive clauses, composed of five small transducers.

The first two may tag a word as a match. The third accepts paths with exactly one match and weights
it by whether it has a target. The last two discount it for negation and reported speech. A clause's
score is thus the sum of its matches, each weighted by context: "you are an idiot" scores above
"idiot", which scores above "she called him an idiot" and "you are not an idiot".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from stationlake.llm.transducers import Acceptor, Arc, Transducer

# The input word classes, followed by the two match tags that the transducers emit.
(
    OTHER,
    CLAUSE_END,
    COMMA,
    QUOTE,
    FILLER,
    SPEAKER,
    TARGET,
    NEGATION,
    REPORT,
    INTENT,
    VIOLENCE,
    MILD_INSULT,
    INSULT,
    GRAVE_INSULT,
    INSULT_MATCH,
    THREAT_MATCH,
) = range(16)

INSULT_WEIGHTS = {MILD_INSULT: 0.5, INSULT: 1.0, GRAVE_INSULT: 2.0}
THREAT_WEIGHT = 2.0

# Multipliers for targeted, untargeted, negated and reported matches.
TARGETED_WEIGHT = 3.0
UNTARGETED_WEIGHTS = {INSULT_MATCH: 1.0, THREAT_MATCH: 0.05}
NEGATED_WEIGHT = 0.02
REPORTED_SPEECH_WEIGHT = 0.05

# Punctuation tokens, each mapped to the characters it represents.
PUNCTUATION_MARKS = {".": ".!?;\n", ",": ",:", '"': '"'}

# The lexicon for each class: English, then some German, French and Spanish. Words are split at
# apostrophes, which yields "t" from "don't", "re" from "you're" and "ll" from "I'll".
WORDS_BY_CLASS = {
    CLAUSE_END: ". although because but however aber mais pero",
    COMMA: ",",
    QUOTE: '"',
    FILLER: """a absolute all am an are aren be bunch complete do does doesn don ever is isn just m
        of piece re really s so such to total utter very was were bist ein eine êtes un une eres""",
    SPEAKER: "i we ich wir je yo",
    TARGET: "he her him she them they you your yourself dich dir toi tu vous tú usted",
    NEGATION: "hardly never no nobody not t kein keine nicht jamais pas nunca",
    REPORT: """called calling calls claimed claims said saying says shouted threatened told wrote
        nannte sagte dit dijo llamó""",
    INTENT: "deserve deserves going gonna ll must shall should will won would werde vais voy",
    VIOLENCE: "beat burn die hang hurt kill murder punch shoot stab strangle töten tuer matar",
    MILD_INSULT: "clown dumb fool garbage trash ugly useless",
    INSULT: """disgusting idiot idiots imbecile jerk loser losers moron morons pathetic stupid
        worthless dummkopf trottel abruti crétin imbécile estúpido idiota imbécil""",
    GRAVE_INSULT: "asshole bastard scum scumbag vermin abschaum connard escoria",
}


def word_classes() -> dict[str, int]:
    """Return the built-in mapping from word to class, before any training."""
    return {
        word: symbol
        for symbol, words in WORDS_BY_CLASS.items()
        for word in words.split()
    }


def clause_grammar() -> Acceptor:
    """Compose the five transducers and compile them into an acceptor over the word classes."""
    transducers = [
        Transducer(None, _insult_arcs),
        Transducer(False, _threat_arcs),
        Transducer((None, False), _target_arcs, _target_final_weight),
        Transducer(False, _negation_arcs),
        Transducer((False, False, False), _reported_speech_arcs),
    ]
    return reduce(Transducer.then, transducers).acceptor(range(INSULT_MATCH))


def _insult_arcs(state: None, symbol: int) -> Iterator[Arc]:
    """Optionally tag an insult as the match."""
    yield symbol, 1.0, state
    if symbol in INSULT_WEIGHTS:
        yield INSULT_MATCH, INSULT_WEIGHTS[symbol], state


def _threat_arcs(intends: bool, symbol: int) -> Iterator[Arc]:
    """Optionally tag a violent verb as the match if it is in the scope of an intent word."""
    intent_in_scope = intends and symbol in (FILLER, NEGATION, TARGET)
    yield symbol, 1.0, symbol == INTENT or intent_in_scope
    if intends and symbol == VIOLENCE:
        yield THREAT_MATCH, THREAT_WEIGHT, False


def _target_arcs(state: tuple[int | None, bool], symbol: int) -> Iterator[Arc]:
    """Allow one match, weighted as targeted if a target is in scope or immediately follows it.

    Before the match, the flag means a target is in scope; after it, that the weight was applied.
    """
    match, flag = state
    if symbol in UNTARGETED_WEIGHTS:
        if match is None:
            yield symbol, TARGETED_WEIGHT if flag else 1.0, (symbol, flag)
    elif match is None:
        target_in_scope = flag and symbol in (FILLER, NEGATION, INTENT, *INSULT_WEIGHTS)
        yield symbol, 1.0, (None, symbol == TARGET or target_in_scope)
    else:
        yield symbol, (
            1.0
            if flag
            else TARGETED_WEIGHT if symbol == TARGET else UNTARGETED_WEIGHTS[match]
        ), (match, True)


def _target_final_weight(state: tuple[int | None, bool]) -> float:
    match, weight_applied = state
    return (
        0.0 if match is None else 1.0 if weight_applied else UNTARGETED_WEIGHTS[match]
    )


def _negation_arcs(denies: bool, symbol: int) -> Iterator[Arc]:
    """Discount a negated match.

    Negation scope extends over filler, intent and insult words. A double negation cancels out.
    """
    if symbol in UNTARGETED_WEIGHTS:
        yield symbol, NEGATED_WEIGHT if denies else 1.0, False
    elif symbol == NEGATION:
        yield symbol, 1.0, not denies
    else:
        yield symbol, 1.0, denies and symbol in (FILLER, INTENT, *INSULT_WEIGHTS)


def _reported_speech_arcs(state: tuple[bool, bool, bool], symbol: int) -> Iterator[Arc]:
    """Discount a match in quotes or after a reporting verb, except first-person ones ("I said")."""
    after_speaker, is_reported, in_quotes = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if symbol in UNTARGETED_WEIGHTS and (is_reported or in_quotes)
        else 1.0
    )
    is_reported = is_reported or (symbol == REPORT and not after_speaker)
    yield symbol, weight, (
        symbol == SPEAKER,
        is_reported,
        in_quotes != (symbol == QUOTE),
    )
