"""DuckDB SQL reference queries for ``plans.text``."""

from tonemill.plans import sql_parts as sql

NORMALIZE_TEXT = (
    f"SELECT post_id, lower(trim(text, {sql.WHITESPACE})) AS text FROM posts"
)

STRIP_EMAILS = f"SELECT post_id, {sql.strip_emails('lower(text)')} AS text FROM posts"

STRIP_URLS = f"SELECT post_id, {sql.strip_urls('lower(text)')} AS text FROM posts"

STRIP_PUNCTUATION = (
    f"SELECT post_id, {sql.strip_punctuation('text')} AS text FROM posts"
)

CLEAN_TEXT = f"""
    SELECT post_id, nullif(trim({sql.cleaned("text")}, {sql.WHITESPACE}), '') AS cleaned FROM posts"""

TOKENIZE = f"""
    SELECT post_id, {sql.tokens("text")} AS tokens,
           regexp_extract_all({sql.cleaned("text")}, '[a-z0-9]+') AS words
    FROM {sql.NONEMPTY_POSTS}"""

_SPLIT_POSTS = sql.terms_cte("split", sql.NONEMPTY_POSTS)

REMOVE_STOP_WORDS = sql.query(
    _SPLIT_POSTS, "SELECT post_id, words AS tokens FROM split"
)

EXTRACT_TERMS = sql.query(_SPLIT_POSTS, "SELECT post_id, terms FROM split")

NGRAMS = sql.query(
    _SPLIT_POSTS,
    f"SELECT post_id, {sql.grams(3)} AS grams, {sql.grams(3, 3)} AS leading_grams FROM split",
)

SPLIT_SENTENCES = f"SELECT * FROM {sql.split_sentences('documents', 'doc_id')}"

LEMMATIZE = sql.query(sql.ARCHIVE_PHRASES, "SELECT post_id, lemmas FROM archive")
