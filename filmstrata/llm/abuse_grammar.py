"""Weighted pattern grammar for scoring abusive language in a clause.

A clause is represented as a sequence of word roles. The insult and threat transducers each select one match, and the
target, negation and reported-speech transducers weight that match by its context. The clause score is the sum over
all matches: "you idiot" scores 3, "idiot" 1, "she said you idiot" 0.6 and "you are no idiot" 0.3.
"""

from __future__ import annotations

from collections.abc import Iterator

from filmstrata.llm.transducers import Arc, Transducer

ROLES = OTHER, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE = (
    "other",
    "insult",
    "harm",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
    "pause",
)
MATCHES = INSULTING, THREATENING = "insulting", "threatening"

# English words and punctuation for each role. Insults in a corpus's own languages are learned from its labels.
WORDS_BY_ROLE = {
    INSULT: "asshole bastard bitch cretin dickhead dumbass fuckwit halfwit idiot idiots imbecile jackass loser losers"
    " moron morons pathetic scum scumbag slut stupid twat wanker whore worthless",
    HARM: "beat burn choke destroy hurt kill murder punch rape shoot stab strangle",
    INTENT: "going gonna ll must shall should wanna want will would",
    TARGET: "he her him she them they u ya you your yourself yourselves",
    NEGATION: "ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody not wasn't won't wouldn't",
    REPORT: "called calls claimed claims posted quoted reported said says shouted told tweeted wrote yelled",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but however",
}

SCOPE_WORDS = 4
THREAT_WEIGHT = 2.0
TARGETED_WEIGHT = 3.0
UNTARGETED_THREAT_WEIGHT = 0.05
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.2


def build_clause_grammar() -> Transducer:
    """Compose the union of the insult and threat transducers with target, negation and reported speech."""
    alphabet = (*ROLES, *MATCHES)
    insult = Transducer.of(
        alphabet, "seeking", _insult_arcs, lambda state: state == "matched"
    )
    threat = Transducer.of(alphabet, 0, _threat_arcs, lambda state: state == "matched")
    target = Transducer.of(
        alphabet, (None, 0), _target_arcs, lambda state: _untargeted_weight(state[0])
    )
    negation = Transducer.of(alphabet, 0, _negation_arcs)
    reported_speech = Transducer.of(alphabet, "own", _reported_speech_arcs)
    return insult.union(threat).then(target).then(negation).then(reported_speech)


def _insult_arcs(state: str, role: str) -> Iterator[Arc]:
    """Match a single insult word."""
    yield state, role, 1.0
    if state == "seeking" and role == INSULT:
        yield "matched", INSULTING, 1.0


def _threat_arcs(scope_left: int | str, role: str) -> Iterator[Arc]:
    """Match a single harm word within the scope of an intent word, e.g. "will ... hurt"."""
    if scope_left == "matched":
        yield scope_left, role, 1.0
        return
    yield SCOPE_WORDS if role == INTENT else max(scope_left - 1, 0), role, 1.0
    if scope_left and role == HARM:
        yield "matched", THREATENING, THREAT_WEIGHT


def _target_arcs(state: tuple[str | None, int], role: str) -> Iterator[Arc]:
    """Upweight an insult with a target on either side, or a threat followed by a target.

    The state holds the most recent target or match and the number of words left in its scope.
    """
    recent_role, scope_left = state
    if (recent_role, role) in (
        (TARGET, INSULTING),
        (INSULTING, TARGET),
        (THREATENING, TARGET),
    ):
        yield (None, 0), role, TARGETED_WEIGHT
    elif role == TARGET or role in MATCHES:
        yield (role, SCOPE_WORDS), role, 1.0
    elif scope_left > 1:
        yield (recent_role, scope_left - 1), role, 1.0
    else:
        yield (None, 0), role, _untargeted_weight(recent_role)


def _untargeted_weight(match: str | None) -> float:
    return UNTARGETED_THREAT_WEIGHT if match == THREATENING else 1.0


def _negation_arcs(scope_left: int, role: str) -> Iterator[Arc]:
    """Downweight a match within the scope of a negation. A pause ends the scope."""
    next_state = (
        SCOPE_WORDS
        if role == NEGATION
        else 0 if role == PAUSE else max(scope_left - 1, 0)
    )
    yield next_state, role, NEGATED_WEIGHT if scope_left and role in MATCHES else 1.0


def _reported_speech_arcs(speech_mode: str, role: str) -> Iterator[Arc]:
    """Downweight a match inside quotation marks or after a reporting verb."""
    if role == QUOTE:
        speech_mode = "own" if speech_mode == "quoted" else "quoted"
    elif role == REPORT and speech_mode == "own":
        speech_mode = "reported"
    yield speech_mode, role, (
        REPORTED_WEIGHT if speech_mode != "own" and role in MATCHES else 1.0
    )
