"""Pattern grammar for detecting hostile clauses, composed of five weighted transducers over word classes.

The insult and threat transducers tag words as candidate heads of an attack. The negation and reported-speech
transducers downweight heads that are negated or attributed to someone else. The target transducer accepts clauses with
exactly one head and weights them according to whether they have a target.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, reduce

import regex

from zonetrail.llm.batches import MEMO_ENTRIES
from zonetrail.llm.transducers import Arc, Transducer

ALPHABET = (
    WORD,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    ABUSE,
    MENACE,
) = 'wihvtnr",AM'
STOP, NEW_LINE = ".", "\n"
TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}]++(?:['’](?:t|ll)\b)?|[.!?;,\n\"“”„«»]")

# Built-in word classes. Non-English insults and additional English insults are learned from labels.
WORD_CLASSES = {
    INSULT: "asshole bastard cretin dimwit dumb dumbass fool fools halfwit idiot idiotic idiots imbecile jerk loser "
    "losers moron moronic morons pathetic scum scumbag stupid worthless",
    HARM: "beat destroy hurt kill murder punch shoot stab strangle töten umbringen tuer frapper matar golpear",
    INTENT: "going gonna shall should will werde werden allons vais vamos voy",
    TARGET: "you your yours yourself yourselves her him them dich dir du euch toi tu vous tú usted ustedes",
    NEGATION: "cannot neither never no nobody nor not kein keine nicht nie jamais pas jamás nunca",
    REPORT: "alleged called claimed claims quoted reported said says shouted told wrote "
    "nannte sagt sagte schrieb dit écrit dice dijo escribió",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but aber mais pero",
    STOP: ". ! ? ;",
}
DEFAULT_LEXICON = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
} | {"\n": NEW_LINE}
STEM_LENGTHS = range(3, 11)

_SCOPE_WORDS = 3
_PILED_INSULTS = 1.5
_ANNOUNCED_HARM = 1.5
_BARE_HARM = 0.25
_DENIED = 0.1
_REPORTED = 0.2
_HEAD_TARGET_WEIGHTS = {
    (ABUSE, True): 2.0,
    (ABUSE, False): 1.0,
    (MENACE, True): 2.0,
    (MENACE, False): 0.1,
}


@dataclass(frozen=True)
class Grammar:
    """Hostility grammar extended with additional insults: ``words`` match exactly and ``stems`` match as prefixes."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()

    def match(self, text: str) -> tuple[list[tuple[str, float]], int]:
        """Return the tokens and weight of each accepted clause, along with the text's total token count."""
        tokens = TOKEN_PATTERN.findall(text.lower())
        symbols = "".join(map(self._symbol_of, tokens))
        matches = []
        for start, clause, is_quoted in _clauses_with_heads(symbols):
            if weight := self._cascade.best_weight(QUOTE * is_quoted + clause):
                matches.append((" ".join(tokens[start : start + len(clause)]), weight))
        return matches, len(tokens)

    @cached_property
    def _symbol_of(self):
        lexicon = dict.fromkeys(self.words, INSULT) | DEFAULT_LEXICON
        stems = self.stems
        stem_prefixes = {stem[: STEM_LENGTHS[0]] for stem in stems}

        @lru_cache(MEMO_ENTRIES // 4)
        def classify_token(token: str) -> str:
            if token in lexicon:
                return lexicon[token]
            if "'" in token or "’" in token:
                return NEGATION if token.endswith("t") else INTENT
            has_stem = token[: STEM_LENGTHS[0]] in stem_prefixes and any(
                token[:length] in stems for length in STEM_LENGTHS
            )
            return INSULT if has_stem else WORD

        return classify_token

    @cached_property
    def _cascade(self) -> Transducer:
        return reduce(Transducer.compose, build_transducers())


def build_transducers() -> list[Transducer]:
    """Build the insult, threat, negation, reported-speech and target transducers."""
    return [
        Transducer.from_rule(ALPHABET, 0, _insult_arcs),
        Transducer.from_rule(ALPHABET, 0, _threat_arcs),
        Transducer.from_rule(ALPHABET, 0, _negation_arcs),
        Transducer.from_rule(ALPHABET, (False, False), _reported_speech_arcs),
        Transducer.from_rule(
            ALPHABET,
            (None, False),
            _target_arcs,
            lambda state: _HEAD_TARGET_WEIGHTS.get(state, 0.0),
        ),
    ]


def _clauses_with_heads(symbols: str) -> Iterator[tuple[int, str, bool]]:
    """Yield the offset, symbols and open-quote flag of each clause with a candidate head. Quotes reset on each line."""
    start = 0
    for line in symbols.split(NEW_LINE):
        quote_count = 0
        for clause in line.split(STOP):
            if INSULT in clause or HARM in clause:
                yield start, clause, quote_count % 2 == 1
            start = start + len(clause) + 1
            quote_count = quote_count + clause.count(QUOTE)


def _insult_arcs(taken: int, symbol: str) -> Iterator[Arc]:
    """Tag each insult as a candidate head, boosting the weight once if another insult follows."""
    if symbol != INSULT:
        yield symbol, taken, 1.0
    elif taken:
        yield WORD, 2, _PILED_INSULTS if taken == 1 else 1.0
    else:
        yield from [(ABUSE, 1, 1.0), (WORD, 0, 1.0)]


def _threat_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    """Tag each harm verb as a candidate head, with a higher weight within the scope of an intent word."""
    if symbol == HARM:
        yield MENACE, 0, _ANNOUNCED_HARM if scope else _BARE_HARM
    yield symbol, (
        _SCOPE_WORDS if symbol == INTENT else _decrement_scope(scope, symbol)
    ), 1.0


def _negation_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    """Downweight heads within the scope of a negation, unless a second negation cancels it."""
    if symbol == NEGATION:
        yield symbol, 0 if scope else _SCOPE_WORDS, 1.0
    else:
        yield symbol, _decrement_scope(scope, symbol), (
            _DENIED if scope and symbol in (ABUSE, MENACE) else 1.0
        )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Downweight heads inside quotation marks, or after a reporting verb until a quotation ends."""
    is_reported, is_quoted = state
    if symbol == QUOTE:
        yield symbol, (False, not is_quoted), 1.0
    else:
        weight = _REPORTED if any(state) and symbol in (ABUSE, MENACE) else 1.0
        yield symbol, (is_reported or symbol == REPORT, is_quoted), weight


def _target_arcs(state: tuple[str | None, bool], symbol: str) -> Iterator[Arc]:
    """Track the clause's single head and whether a target appears before or after it."""
    head, has_target = state
    if symbol not in (ABUSE, MENACE):
        yield symbol, (head, has_target or symbol == TARGET), 1.0
    elif head is None:
        yield symbol, (symbol, has_target), 1.0


def _decrement_scope(scope: int, symbol: str) -> int:
    return 0 if symbol == PAUSE else max(scope - 1, 0)
