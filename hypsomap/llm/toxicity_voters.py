"""Voters (labelling functions) for toxic and clean text, based on lexicons, regex patterns and hit density."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A term is either a whole word or a stem: a prefix of this length plus "*", matching any word with that prefix.
STEM_LENGTH = 5

_N_LEARNED_LEXICONS = 3

_LEXICONS = {
    "insults": """
        idiot idiots idiotic moron morons moronic imbecile cretin stupid dumb dumbass fool fools loser losers
        clown clowns jerk jerks halfwit dimwit nitwit buffoon
    """,
    "contempt": """
        pathetic worthless disgusting trash garbage scum scumbag filth vermin vile despicable repulsive revolting
        subhuman degenerate lowlife
    """,
    "profanity": """
        fuck fucking fucked fucker shit shitty bullshit asshole assholes bastard bastards bitch bitches dickhead
        wanker prick
    """,
    "german_abuse": "dummkopf vollidiot trottel depp abschaum arschloch versager mistkerl erbärmlich widerlich",
    "french_abuse": "connard connasse abruti crétin imbécile ordure salaud minable débile pourriture",
    "spanish_abuse": "idiota imbécil estúpido estúpida gilipollas pendejo escoria cabrón asqueroso patético",
}
ABUSIVE_WORDS = " ".join(_LEXICONS.values()).split()
_POLITE_WORDS = (
    "please thanks thank grateful appreciate kindly bitte danke merci gracias"
)

# (prefilter keywords, regex) pairs. The regex runs on a text's space-joined words and needs a keyword to match.
_PATTERNS = {
    "name_calling": (
        "you",
        r"\byou (?:are |re )?(?:such |just |only )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|clown|disgrace)\b",
    ),
    "dismissal": (
        "shut lost hell cares",
        r"\b(?:shut (?:up|your mouth)|get lost|go to hell|nobody cares about you)\b",
    ),
    "threat": (
        "you yourself",
        r"\b(?:(?:i|we) (?:will|ll|am going to|m gonna) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
}


class Voter(NamedTuple):
    """A condition on the output of ``with_lexicon_hits`` and the class it votes for when true (1 is toxic)."""

    name: str
    vote: int
    fires: Column


def tokenize_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def with_lexicon_hits(texts: DataFrame, learned_terms: Sequence[str]) -> DataFrame:
    """Add ``words`` (the tokenized ``text``) and ``hits`` (the words that match any abusive lexicon)."""
    terms = [*ABUSIVE_WORDS, *learned_terms]
    return texts.withColumn("words", tokenize_words(F.col("text"))).withColumn(
        "hits", F.filter("words", lambda word: _matches_terms(word, terms))
    )


def hit_density() -> Column:
    return F.size("hits") / F.greatest(F.size("words"), F.lit(1))


def build_voters(learned_terms: Sequence[str]) -> list[Voter]:
    """Build all voters. Learned terms are split round-robin across several so that their agreement is informative."""
    lexicons = {name: words.split() for name, words in _LEXICONS.items()}
    lexicons |= {
        f"learned_{i}": learned_terms[i::_N_LEARNED_LEXICONS]
        for i in range(_N_LEARNED_LEXICONS)
    }
    text = F.coalesce("text", F.lit(""))
    joined = F.array_join("words", " ")
    return [
        *(
            Voter(name, 1, _contains_any_term("hits", terms))
            for name, terms in lexicons.items()
        ),
        *(
            Voter(name, 1, _contains_any_word(keywords) & joined.rlike(regex))
            for name, (keywords, regex) in _PATTERNS.items()
        ),
        Voter(
            "masked_profanity",
            1,
            text.contains("*")
            & text.rlike(r"(?i)\b(?:f\*+c?k|sh\*+t|b\*+t?ch|a\*+hole)"),
        ),
        Voter(
            "shouting", 1, text.contains("!!") & text.rlike(r"\p{Lu}{3} \p{Lu}{3,20}!!")
        ),
        Voter("repeated_abuse", 1, F.size("hits") >= 2),
        Voter("dense_abuse", 1, hit_density() >= 0.01),
        Voter("little_abuse", 0, hit_density() < 0.003),
        Voter("courtesy", 0, _contains_any_word(_POLITE_WORDS)),
    ]


def _matches_terms(word: Column, terms: Sequence[str]) -> Column:
    stems = [term.removesuffix("*") for term in terms if term.endswith("*")]
    return word.isin([term for term in terms if not term.endswith("*")]) | word.substr(
        1, STEM_LENGTH
    ).isin(stems)


def _contains_any_term(column: str, terms: Sequence[str]) -> Column:
    return F.exists(column, lambda word: _matches_terms(word, terms))


def _contains_any_word(words: str) -> Column:
    return F.arrays_overlap("words", F.lit(words.split()))
