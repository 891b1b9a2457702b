"""Rule-based English part-of-speech (POS) tagging from neighbouring tokens."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    ifnull,
    lit,
    regexp_replace,
    transform,
    when,
)

from tonemill.functions.arrays import bind, dictionary
from tonemill.functions.text import BREAK, tokens_with_breaks

# OPEN means the context does not determine a tag. LEADING marks a clause-initial word followed by
# another content word, a position typical of verbs and adjectives.
OPEN, LEADING, NOUN, VERB, ADJECTIVE = ROLES = range(5)

# Clause delimiters, as a regex character class fragment. Tagging context never crosses them.
_CLAUSE_MARKS = r".!?,;:…\-"
_QUOTATION_MARK_OR_ENTITY = r"'(?:(?<!\w')|(?!\w))|&[a-z]{2,6};"

# Content words are classified by suffix, and function words by word class.
_PLAIN, _ENDS_S, _ENDS_ED, _ENDS_ING = _CONTENT = range(4)
_BREAK, _ARTICLE, _POINTER, _PREPOSITION, _BEFORE_VERB, _DEGREE, _COPULA, _OTHER = (
    range(4, 12)
)
_SUFFIX_CLASSES = {"ed": _ENDS_ED, "ing": _ENDS_ING, "ss": _PLAIN, "s": _ENDS_S}

# Closed word classes, grouped by what they imply about the next word. A _POINTER word can be a
# determiner that introduces a noun, or a pronoun that is the subject of a verb.
_WORDS_BY_CLASS = {
    _BREAK: BREAK,
    _ARTICLE: "a an the my your his her its our their every no",
    _POINTER: "this that these those each some any both which what",
    _PREPOSITION: "of in on at for from with without by about near into since after before",
    _BEFORE_VERB: """
        i we you they he she it who people to just never already always still finally
        keep keeps kept stop stops stopped start starts started
        will would can could should must can't couldn't won't don't doesn't didn't
        i've we've you've they've i'm we're you're they're""",
    _DEGREE: """
        so very too quite pretty rather super kinda fairly extremely totally more most less
        feel feels look looks seem seems got gets""",
    _COPULA: "is are was were be been not it's that's",
    _OTHER: """
        and or but if when while how why again has have had do does did there's
        all well now here there next me him us them nothing something really""",
}

TokenClassLookup = Callable[[int], Column]


def clause_tokens(text: Column) -> Column:
    """Strip quotation marks and tokenize the text, appending ``BREAK`` after each clause."""
    unquoted = regexp_replace(coalesce(text, lit("")), _QUOTATION_MARK_OR_ENTITY, " ")
    return tokens_with_breaks(unquoted, _CLAUSE_MARKS)


def pos_tags(tokens: Column) -> Column:
    """Tag the output of ``clause_tokens``, treating the word after an article as a noun."""
    return _apply_tagging_rule(tokens, _infer_pos_tag)


def head_pos_tags(tokens: Column) -> Column:
    """Like ``pos_tags``, but tag only the head of a noun phrase as a noun."""
    return _apply_tagging_rule(tokens, _infer_head_pos_tag)


def _apply_tagging_rule(
    tokens: Column, rule: Callable[[TokenClassLookup], Column]
) -> Column:
    """Apply ``rule`` to each token, passing it a lookup of token classes by relative offset."""
    lookup_class = dictionary(
        {word: cue for cue, text in _WORDS_BY_CLASS.items() for word in text.split()},
        "int",
    )

    def classify_token(token: Column) -> Column:
        fallback = when(token.endswith("'s") | token.between("0", ":"), _POINTER)
        for suffix, cue in _SUFFIX_CLASSES.items():
            fallback = fallback.when(token.endswith(suffix), cue)
        return coalesce(lookup_class(token), fallback.otherwise(_PLAIN))

    def apply_rule(classes: Column) -> Column:
        return transform(
            classes,
            lambda _, i: rule(
                lambda offset: ifnull(get(classes, i + offset), lit(_BREAK))
            ),
        )

    return bind(transform(tokens, classify_token), apply_rule)


def _is_content_word(cue: Column) -> Column:
    return cue < _BREAK


def _infer_pos_tag(cue: TokenClassLookup) -> Column:
    current, before, after = cue(0), cue(-1), cue(1)
    # Matches 'meeting' in 'at the team meeting.'
    ends_noun_phrase = (
        (after == _BREAK)
        & _is_content_word(before)
        & (cue(-2) == _ARTICLE)
        & (cue(-3) == _PREPOSITION)
    )
    # Rule out a subject pronoun: it cannot follow a preposition, and its verb cannot end in -ing.
    implies_determiner = (cue(-2) == _PREPOSITION) | (current == _ENDS_ING)
    return (
        when(
            current.isin(_BREAK, _ARTICLE, _POINTER, _PREPOSITION, _COPULA, _OTHER),
            OPEN,
        )
        .when(before == _ARTICLE, NOUN)
        .when((before == _BEFORE_VERB) | (after == _ARTICLE), VERB)
        .when(before == _DEGREE, ADJECTIVE)
        .when((before == _POINTER) & implies_determiner, NOUN)
        .when((before == _PREPOSITION) & (current == _ENDS_ING), VERB)
        .when(
            (current == _ENDS_ED) & ((before == _POINTER) | _is_content_word(before)),
            VERB,
        )
        .when((before == _PREPOSITION) | ends_noun_phrase, NOUN)
        .when((before == _BREAK) & _is_content_word(after), LEADING)
        .otherwise(OPEN)
    )


def _infer_head_pos_tag(cue: TokenClassLookup) -> Column:
    current, before, after = cue(0), cue(-1), cue(1)
    starts_phrase = before.isin(_ARTICLE, _POINTER, _PREPOSITION)
    # Matches 'battery' in 'the new battery', but not 'dies' in 'the battery dies'.
    ends_phrase = (
        _is_content_word(before)
        & cue(-2).isin(_ARTICLE, _POINTER)
        & (current == _PLAIN)
    )
    return (
        when(~_is_content_word(current), OPEN)
        .when((current == _ENDS_ED) | (before == _BEFORE_VERB), VERB)
        .when(before.isin(_DEGREE, _COPULA), ADJECTIVE)
        .when(~starts_phrase & ((current == _ENDS_ING) | (after == _ARTICLE)), VERB)
        .when(after.isin(_ENDS_ED, _COPULA), NOUN)
        .when(~_is_content_word(after) & (starts_phrase | ends_phrase), NOUN)
        .when(
            (current == _PLAIN)
            & after.isin(_PLAIN, _ENDS_S)
            & ~_is_content_word(cue(2)),
            ADJECTIVE,
        )
        .otherwise(OPEN)
    )
