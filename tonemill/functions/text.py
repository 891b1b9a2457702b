"""Text cleaning and tokenization."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    btrim,
    call_function,
    collate,
    concat,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from tonemill.functions.arrays import dictionary

BLANKS = " \t\r\n"

# Patterns removed from lower-cased text during cleaning, in this order. Word boundaries use
# lookarounds because Java's \b treats accented letters as word characters.
EMAIL = r"[\w.+-]{1,64}+@(?:[a-z0-9-]{1,63}+\.){1,8}[a-z]{2,24}"
LINK = (
    r"https?://\S+"
    r"|(?:(?<!\w)[a-z0-9]|-(?<=\w-))[a-z0-9-]{0,62}+\.(?:[a-z0-9-]{1,63}+\.){0,7}"
    r"[a-z]{2,6}(?!\w)(?:/\S*)?"
)
PUNCTUATION = r"[#@()\-,_.:;]+"

# Tokenization patterns. TOKEN includes apostrophes; WORD splits on them.
TOKEN = r"[\w']+"
WORD = r"\w+"
TAG = r"(?<!\w)[#@]\w+"
SENTENCE_MARKS = ".!?"

# Sentinel token for sentence boundaries. It cannot collide with a token from the input text.
BREAK = "¶"

# Spark plans each item of an IN list as a separate expression, which is slow for large lists.
_LONGEST_SQL_LIST = 2_000


def lower(text: Column) -> Column:
    """Lower-case by Unicode rules. Spark's default ``lower`` depends on each machine's locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def trim(text: Column, trim_chars: str = BLANKS) -> Column:
    """Remove the given characters from both ends."""
    return btrim(text, lit(trim_chars))


def is_non_empty(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def normalize(text: Column, trim_chars: str = BLANKS) -> Column:
    """Trim and lower-case."""
    return lower(trim(text, trim_chars))


def strip_emails(lowercased: Column) -> Column:
    """Remove email addresses from lower-cased text."""
    return regexp_replace(lowercased, EMAIL, "")


def strip_links(lowercased: Column) -> Column:
    """Remove URLs and bare hostnames from lower-cased text."""
    return regexp_replace(lowercased, LINK, "")


def strip_punctuation(text: Column) -> Column:
    """Remove punctuation without inserting spaces, so hashtags and mentions keep their words."""
    return regexp_replace(text, PUNCTUATION, "")


def _clean_text(text: Column) -> Column:
    lowercased = lower(text)
    # Most posts have no email or URL, and this pre-check is much cheaper than the full patterns.
    may_have_address = text.contains("://") | text.rlike(r"\.\p{L}{2}")
    # Strip emails first: the link pattern would remove the domain and leave the local part.
    return strip_punctuation(
        when(~may_have_address, lowercased)
        .when(~text.contains("@"), strip_links(lowercased))
        .otherwise(strip_links(strip_emails(lowercased)))
    )


def clean(text: Column) -> Column:
    """Lower-case, remove emails, URLs and punctuation, and trim. Empty results become null."""
    # Unlike nullif, this evaluates the patterns only once.
    return get(array_remove(array(trim(_clean_text(text))), ""), 0)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches in order of appearance."""
    return regexp_extract_all(text, lit(pattern), 0)


def tokens(text: Column) -> Column:
    """Clean and tokenize the text."""
    return extract_matches(_clean_text(text), TOKEN)


def remove_stop_words(words: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates among the remaining words."""
    if not stop_words:
        return words
    if len(stop_words) > _LONGEST_SQL_LIST:
        lookup_stop_word = dictionary(dict.fromkeys(stop_words, True), "boolean")
        return F.filter(
            words, lambda word: word.isNotNull() & lookup_stop_word(word).isNull()
        )
    # A SQL string sends the whole list to Spark in one call instead of several per word.
    sql_list = ", ".join(map(_quote_sql_string, stop_words))
    return call_function("filter", words, expr(f"word -> word NOT IN ({sql_list})"))


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sentences(text: Column, marks: str = SENTENCE_MARKS) -> Column:
    """Split into sentences at line breaks and after any of ``marks`` followed by a space or tab.

    A sentence that ends at a line break or at the end of the text keeps its trailing whitespace.
    """
    return extract_matches(
        text, rf"(?=[^ \t\r\n])(?:[^{marks}\r\n]++|[{marks}](?![ \t]))*+[{marks}]?"
    )


def tokens_with_breaks(text: Column, marks: str = SENTENCE_MARKS) -> Column:
    """Tokenize the text, appending ``BREAK`` after each sentence."""
    segments = sentences(text, marks)
    return flatten(
        transform(segments, lambda segment: array_append(tokens(segment), BREAK))
    )


def extract_tags(text: Column) -> Column:
    """Return the distinct lower-cased hashtags and mentions, including their # or @ prefix."""
    return array_distinct(extract_matches(lower(text), TAG))


def count_words(phrase: Column) -> Column:
    """Count the words in a phrase delimited by single spaces."""
    return length(phrase) - length(replace(phrase, lit(" "))) + 1


def folder_name(value: Column) -> Column:
    """Return a filesystem-safe name. Unsafe values are sanitized and given an MD5 suffix."""
    sanitized = left(regexp_replace(value, r"\W+", "_"), lit(64))
    return when(value.rlike(r"\A[a-z0-9_]{1,64}\z"), value).otherwise(
        concat(sanitized, lit("-"), md5(value))
    )
