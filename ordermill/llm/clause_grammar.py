"""A weighted finite-state grammar for detecting toxic clauses.

A lexicon maps tokens to symbols. Five small transducers are composed into one machine over those symbols: two
tag insults and threats, and three weight each clause by its target, negation and reported speech.
For example, "you are an idiot" scores 2, "you are not an idiot" 0.2 and "she said you are an idiot" 0.4.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import STORE_LENGTH, Automaton

from ordermill.llm.transducers import Arc, Transducer, compose, build_transition_table

WORD = "word"
ABUSE = "abuse"
INTENT = "intent"
VIOLENCE = "violence"
PERSON = "person"
NOT = "not"
SAY = "say"
QUOTE = "quote"
COMMA = "comma"
STOP = "stop"
LINE = "line"
INSULT, THREAT = "insult", "threat"

ALPHABET = (WORD, ABUSE, INTENT, VIOLENCE, PERSON, NOT, SAY, QUOTE, COMMA, STOP, LINE)
ATTACK_KINDS = (INSULT, THREAT)
CLAUSE_TERMINATORS = (STOP, LINE)

# Keywords and punctuation that define clause structure, in English, German, French and Spanish.
KEYWORDS_BY_SYMBOL = {
    INTENT: "will i'll we'll shall gonna going should werde werden vais allons voy vamos".split(),
    VIOLENCE: "kill murder shoot stab strangle hurt punch töte töten umbringen tuer frapper matar golpear".split(),
    PERSON: "you you're your yourself him her them dich dir euch toi vous tú eres usted".split(),
    NOT: "not no never nobody isn't aren't wasn't don't won't wouldn't nicht kein nie pas jamais nunca".split(),
    SAY: "said says wrote called calls claimed shouted told sagte schrieb nannte dit écrit dijo escribió".split(),
    QUOTE: list('"“”„«»'),
    COMMA: [","],
    STOP: [*".!?;", "but", "aber", "mais", "pero"],
    LINE: ["\n"],
}
# Seed lexicon of common abusive terms. Labeled data adds corpus-specific terms and removes those used harmlessly.
DEFAULT_ABUSE_LEXICON = frozenset(
    "asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons pathetic "
    "scum scumbag stupid worthless arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas "
    "idiota imbécil".split()
)
SYMBOL_BY_WORD = {
    word: symbol for symbol, words in KEYWORDS_BY_SYMBOL.items() for word in words
}

WORD_REGEX = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN_REGEX = re.compile(rf'{WORD_REGEX.pattern}|["“”„«»,.!?;\n]')
_PREFIX_LENGTHS = range(3, 11)
_INTENT_WINDOW = 3
_VICTIM_WINDOW = 2
_NEGATION_WINDOW = 4


def _insult_transition(seen: int, symbol: str) -> Arc:
    """Tag abusive terms as insults. The second one in a clause doubles the weight."""
    if symbol == ABUSE:
        return Arc(min(seen + 1, 2), INSULT, 2.0 if seen == 1 else 1.0)
    return Arc(0 if symbol in CLAUSE_TERMINATORS else seen, symbol)


def _threat_transition(state: tuple[str, int], symbol: str) -> Arc:
    """Tag a violent verb followed by a person as a threat, with a higher weight after an intent keyword."""
    phase, tokens_left = state
    if symbol == PERSON and phase in ("violence", "intended violence"):
        return Arc(("", 0), THREAT, 2.0 if phase == "intended violence" else 0.5)
    if symbol == VIOLENCE:
        return Arc(
            ("intended violence" if phase == "intent" else "violence", _VICTIM_WINDOW),
            WORD,
        )
    if symbol == INTENT:
        return Arc(("intent", _INTENT_WINDOW), WORD)
    return Arc(
        (
            (phase, tokens_left - 1)
            if tokens_left > 1 and symbol not in (COMMA, *CLAUSE_TERMINATORS)
            else ("", 0)
        ),
        symbol,
    )


def _target_transition(aimed: bool, symbol: str) -> Arc:
    """Double the weight of a clause that targets a person."""
    if symbol in CLAUSE_TERMINATORS:
        return Arc(False, symbol, 2.0 if aimed else 1.0)
    return Arc(aimed or symbol in (PERSON, THREAT), symbol)


def _negation_transition(state: tuple[int, bool], symbol: str) -> Arc:
    """Down-weight a clause if every attack in it falls within a negation window."""
    tokens_left, has_unnegated_attack = state
    if symbol in CLAUSE_TERMINATORS:
        return Arc((0, False), symbol, 1.0 if has_unnegated_attack else 0.1)
    has_unnegated_attack = has_unnegated_attack or (
        symbol in ATTACK_KINDS and not tokens_left
    )
    return Arc(
        (
            {NOT: _NEGATION_WINDOW, COMMA: 0}.get(symbol, max(tokens_left - 1, 0)),
            has_unnegated_attack,
        ),
        symbol,
    )


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: str) -> Arc:
    """Down-weight a clause if every attack in it is quoted or follows a reporting verb."""
    in_quote, is_reported, has_direct_attack = state
    if symbol in CLAUSE_TERMINATORS:
        return Arc(
            (in_quote and symbol != LINE, False, False),
            symbol,
            1.0 if has_direct_attack else 0.2,
        )
    has_direct_attack = has_direct_attack or (
        symbol in ATTACK_KINDS and not in_quote and not is_reported
    )
    return Arc(
        (
            in_quote != (symbol == QUOTE),
            is_reported or symbol == SAY,
            has_direct_attack,
        ),
        symbol,
    )


CASCADE = (
    Transducer(0, _insult_transition),
    Transducer(("", 0), _threat_transition),
    Transducer(False, _target_transition),
    Transducer((0, False), _negation_transition),
    Transducer((False, False, False), _reported_speech_transition),
)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and normalize apostrophes, mapping code points one-to-one to preserve offsets."""
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")


def stems(word: str) -> list[str]:
    """Return the lexicon entries that would match a word: the word itself and its ``prefix*`` wildcards."""
    return [
        word,
        *(f"{word[:length]}*" for length in _PREFIX_LENGTHS if length < len(word)),
    ]


@dataclass(frozen=True)
class ClauseMatcher:
    """Matches toxic clauses using the compiled grammar and an abuse lexicon."""

    abuse: frozenset[str]
    arcs: list[dict[str, tuple[int, str, float]]]
    # Prefilter: the grammar only emits an attack if one of these words occurs, so other texts can be skipped.
    triggers: Automaton

    def clauses(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's matched clauses as dicts with ``start``, ``end``, ``kind`` and ``weight``."""
        get_symbol = cache(self._symbol)
        return [
            list(self._walk(text, get_symbol)) if any(self.triggers.iter(text)) else []
            for text in normalize_texts(texts).to_pylist()
        ]

    def _symbol(self, token: str) -> str:
        return SYMBOL_BY_WORD.get(token) or (
            WORD if self.abuse.isdisjoint(stems(token)) else ABUSE
        )

    def _walk(self, text: str, get_symbol: Callable[[str], str]) -> Iterator[dict]:
        state, start, kind, weight = 0, None, None, 1.0
        for token in _TOKEN_REGEX.finditer(text + "\n"):
            state, output, arc_weight = self.arcs[state][get_symbol(token[0])]
            weight *= arc_weight
            if start is None:
                start = token.start()
            if output in ATTACK_KINDS and kind != THREAT:
                kind = output
            elif output in CLAUSE_TERMINATORS:
                if kind:
                    yield {
                        "start": start,
                        "end": token.start(),
                        "kind": kind,
                        "weight": weight,
                    }
                start, kind, weight = None, None, 1.0


def build_clause_matcher(
    abuse_lexicon: frozenset[str] = DEFAULT_ABUSE_LEXICON,
) -> ClauseMatcher:
    """Build a matcher for a lexicon of any size. Entries that are not words or word prefixes never match."""
    triggers = Automaton(STORE_LENGTH)
    for entry in (*abuse_lexicon, *KEYWORDS_BY_SYMBOL[VIOLENCE]):
        triggers.add_word(entry.rstrip("*"))
    triggers.make_automaton()
    return ClauseMatcher(abuse_lexicon, _compile_grammar(), triggers)


@cache
def _compile_grammar() -> list[dict[str, tuple[int, str, float]]]:
    return build_transition_table(reduce(compose, CASCADE), ALPHABET)
