"""Cheap, noisy labeling functions for toxicity: lexicons and patterns over normalized text."""

import re
import zlib
from collections.abc import Iterable

import ahocorasick

STEM_LENGTHS = (5, 7)

# Common abusive English terms by category. A term is a word, a phrase, or a stem followed by "*",
# which matches only longer words.
SEED_LEXICONS = {
    "name_calling": "cretin, dumbass, halfwit, idiot, idiot*, imbecile, jerk, loser, moron, moron*",
    "contempt": "despicable, disgusting, dumb, pathetic, repulsive, stupid, vile, worthless",
    "dehumanizing": "filth, garbage, lowlife, scum, scumbag, subhuman, trash, vermin",
    "profanity": "asshole, bastard, bitch, bitch*, bullshit, fuck, fucker, fucking, shit, wanker",
    "hostility": "drop dead, get lost, go to hell, hate you, kill yourself, piss off, shut up",
}

# Phrase patterns, matched against lowercased text with punctuation removed.
PATTERNS = {
    "accusation": r" you (?:are |re |such |so |an? |just )*(?:fool|freak|idiot|liar|ugly|useless) ",
    "threat": r" i (?:will|ll|am going to|m going to|m gonna) (?:beat|destroy|hurt|kill) you ",
    "exclusion": r" no(?:body| one) (?:likes|loves|needs|wants) you ",
    "masked_swearing": r" f (?:u c k|ck|cking|cker) ",
}

_NUM_MINED_LEXICONS = 6
_DENSITY_THRESHOLD = 0.01

SEED_TERMS = {
    term: name for name, terms in SEED_LEXICONS.items() for term in terms.split(", ")
}
VOTERS = (
    *SEED_LEXICONS,
    *(f"mined_{i}" for i in range(_NUM_MINED_LEXICONS)),
    *PATTERNS,
    "two_words",
    "three_words",
    "dense",
)


def extract_terms(normalized_text: str) -> list[str]:
    """Return a text's distinct words, plus each stem once per distinct word that extends it."""
    words = set(normalized_text.split())
    stems = (
        f"{word[:length]}*"
        for length in STEM_LENGTHS
        for word in words
        if len(word) > length
    )
    return [*words, *stems]


def match_patterns(normalized_text: str) -> list[str]:
    """Return the names of the patterns that match the text."""
    return [
        name
        for name, pattern in PATTERNS.items()
        if re.search(pattern, normalized_text)
    ]


class TermFinder:
    """Finds any number of terms in one pass over a text using Aho-Corasick."""

    def __init__(self, terms: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            padded_term = f" {term[:-1]}" if term.endswith("*") else f" {term} "
            self._automaton.add_word(padded_term, (term, len(padded_term)))
        self._automaton.make_automaton()

    def __call__(self, normalized_text: str) -> dict[str, str]:
        """Map each distinct matched word or phrase to its most specific term."""
        matches = {}
        for match_end, (term, length) in self._automaton.iter(normalized_text):
            word_end = normalized_text.find(" ", match_end)
            if word_end != match_end + 1:
                matches[normalized_text[match_end - length + 2 : word_end]] = term
        return matches


class LabelingFunctions:
    """Applies the seed lexicons and patterns, plus mined terms hashed into additional lexicons."""

    def __init__(self, mined_terms: Iterable[str]):
        mined_lexicon_by_term = {
            term: f"mined_{zlib.crc32(term.encode()) % _NUM_MINED_LEXICONS}"
            for term in mined_terms
        }
        self._lexicon_of = mined_lexicon_by_term | SEED_TERMS
        self._find = TermFinder(self._lexicon_of)

    def __call__(self, normalized_text: str) -> int:
        """Return the votes on a text as a bitmask, with one bit per entry in ``VOTERS``."""
        matches = self._find(normalized_text)
        count_votes = {
            "two_words": len(matches) >= 2,
            "three_words": len(matches) >= 3,
            "dense": len(matches) >= _DENSITY_THRESHOLD * normalized_text.count(" "),
        }
        triggered = {self._lexicon_of[term] for term in matches.values()}
        triggered.update(
            match_patterns(normalized_text), filter(count_votes.get, count_votes)
        )
        return sum(1 << VOTERS.index(name) for name in triggered)
