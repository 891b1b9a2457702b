"""Building blocks for the DuckDB SQL reference queries.

The SQL favors clarity over performance and shares no code with the Spark implementation.
Functions that take a ``cte_name`` return common table expressions (CTEs).
"""

_EMAIL_PATTERN = r"[\w.+-]{1,64}@([a-z0-9-]{1,63}\.){1,8}[a-z]{2,24}"
_URL_PATTERN = r"https?://\S+|\b([a-z0-9-]{1,63}\.){1,8}[a-z]{2,6}\b(/\S*)?"
_STOP_LIST = "stop_list AS (SELECT coalesce(list(word), []) AS stops FROM stop_words)"

WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"
PROBABILITIES = "p_negative, p_positive, p_neutral"
ROUNDED_PROBABILITIES = ", ".join(
    f"round({p}, 2) AS {p}" for p in PROBABILITIES.split(", ")
)
NET = "(n_positive - n_negative) / (n_negative + n_positive + n_neutral) AS net"
PHRASE_RANK_ORDER = "n_words DESC, n DESC, phrase"


def query(*parts: str) -> str:
    """Build a query from CTEs and a final SELECT."""
    return "WITH " + ",\n".join([_STOP_LIST, *parts[:-1]]) + "\n" + parts[-1]


def strip_emails(text: str) -> str:
    return f"regexp_replace({text}, '{_EMAIL_PATTERN}', '', 'g')"


def strip_urls(text: str) -> str:
    return f"regexp_replace({text}, '{_URL_PATTERN}', '', 'g')"


def strip_punctuation(text: str) -> str:
    return f"translate({text}, '#@()-,_.:;', '')"


def cleaned(text: str) -> str:
    return strip_punctuation(strip_urls(strip_emails(f"lower({text})")))


def tokens(text: str) -> str:
    return f"coalesce(regexp_extract_all({cleaned(text)}, '[a-z0-9'']+'), [])"


def grams(order: int, last_start: int | None = None) -> str:
    """Return SQL for ``words`` followed by its longer n-grams, ordered by position and length."""
    start_condition = "true" if last_start is None else f"i <= {last_start}"
    return f"""words || flatten([
        [array_to_string(words[i + 1 : i + k], ' ')
         FOR k IN range(2, {order + 1}) IF i + k <= len(words) AND {start_condition}]
        FOR i IN range(len(words))])"""


def name(label: str) -> str:
    return f"['negative', 'positive', 'neutral'][{label} + 1]"


def polarity_heading(label: str) -> str:
    return f"['Negative', 'Positive', 'Neutral'][{label} + 1]"


def counts_by(label: str) -> str:
    aliases = ("n_negative", "n_positive", "n_neutral")
    return ", ".join(
        f"count(*) FILTER ({label} = {i}) AS {alias}" for i, alias in enumerate(aliases)
    )


def format_coordinate(degrees: str) -> str:
    """Format a coordinate like Spark, using scientific notation (9.8E-4) for magnitudes < 0.001."""
    scientific = (
        rf"regexp_replace(printf('%.14e', {degrees}), '(\.\d+?)0*e-0*', '\1E-')"
    )
    return f"if({degrees} <> 0 AND abs({degrees}) < 0.001, {scientific}, {degrees}::VARCHAR)"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def examples(source: str) -> str:
    return f"""(SELECT * REPLACE (if(label = 4, 1, label) AS label) FROM {source}
                WHERE text <> '' AND label IN (0, 1, 2, 4))"""


def filter_topic_mentions(source: str) -> str:
    """Filter to rows that mention a tracked topic and add a ``topics`` column."""
    return f"""(SELECT * EXCLUDE (raw_words, entries), list_sort(list_distinct(
                    [e.topic FOR e IN entries IF list_contains(raw_words, e.word)])) AS topics
                FROM (SELECT *, regexp_extract_all(lower(text), '[a-z0-9_]+') AS raw_words
                    FROM {source}),
                     (SELECT list({{'word': lower(trim(keyword, ' ')), 'topic': topic}}) AS entries
                      FROM tracked_keywords)
                WHERE len(topics) > 0)"""


def by_topic(source: str) -> str:
    return f"(SELECT * EXCLUDE (topics), unnest(topics) AS topic FROM {source})"


def split_sentences(source: str, key: str) -> str:
    lines = r"regexp_replace(text, '([.!?])[ \t]', '\1' || chr(10), 'g')"
    sentences = rf"regexp_split_to_array({lines}, '[\r\n]')"
    return f"""(SELECT {key}, generate_subscripts(pieces, 1)::INT AS sentence_no,
                       unnest(pieces) AS sentence
                FROM (SELECT {key},
                    [trim(p, {WHITESPACE}) FOR p IN {sentences} IF trim(p, {WHITESPACE}) <> ''] AS pieces
                      FROM {source}))"""


def terms_cte(cte_name: str, source: str, text: str = "text", order: int = 2) -> str:
    """Build a CTE that adds ``words`` (tokens minus stop words) and ``terms`` (their n-grams)."""
    return f"""{cte_name} AS MATERIALIZED (
        SELECT *, {grams(order)} AS terms FROM (
            SELECT * EXCLUDE (stops),
                   [w FOR w IN {tokens(text)} IF NOT list_contains(stops, w)] AS words
            FROM {source}, stop_list))"""


def phrases_cte(cte_name: str, source: str, text: str = "text", order: int = 2) -> str:
    """Build a CTE that adds ``lemmas``, their tokens as ``words`` and n-grams as ``terms``."""
    return f"""{cte_name} AS MATERIALIZED (
        SELECT *, {grams(order)} AS terms FROM (
            SELECT *, regexp_extract_all(lemmas, '[a-z0-9_]+') AS words FROM (
                SELECT * EXCLUDE (stops, bases), coalesce(array_to_string(
                    [b FOR b IN [coalesce(bases[w], w) FOR w IN {tokens(text)}]
                     IF b <> '' AND NOT list_contains(stops, b)], ' '), '') AS lemmas
                FROM {source}, stop_list,
                     (SELECT map(list(form), list(lower(lemma))) AS bases FROM lemma_forms))))"""


def phrase_counts(source: str, group_by: str = "") -> str:
    """Count phrases. ``group_by`` must be empty or a column list with a trailing comma."""
    return f"""(SELECT {group_by} phrase, len(string_split(phrase, ' '))::INT AS n_words, count(*) AS n
                FROM (SELECT {group_by} unnest(terms) AS phrase FROM {source}) GROUP BY ALL)"""


def top_phrases(source: str, topic: bool = False) -> str:
    """Select the top 20 phrases, overall or per topic."""
    partition = "PARTITION BY topic" if topic else ""
    return f"""(SELECT (row_number() OVER ({partition} ORDER BY {PHRASE_RANK_ORDER}))::INT AS rank, *
                FROM {phrase_counts(source, "topic," if topic else "")} QUALIFY rank <= 20)"""


def model(
    cte_name: str,
    source: str,
    part: str = "0",
    smoothing: str = "1",
    min_count: str = "1",
) -> str:
    """Build CTEs that fit naive Bayes on ``label`` and ``terms``, one model per ``part`` value.

    ``smoothing`` and ``min_count`` may refer to the column ``part``.
    """
    return f"""{cte_name}_uses AS MATERIALIZED (
        SELECT * FROM (SELECT {part} AS part, label, unnest(terms) AS term FROM {source})
        QUALIFY count(*) OVER (PARTITION BY part, term) >= {min_count}),
    {cte_name}_classes AS MATERIALIZED (
        SELECT *, ln((n_examples + {smoothing})
                     / sum(n_examples + {smoothing}) OVER (PARTITION BY part)) AS log_prior
        FROM (SELECT {part} AS part, label, count(*) AS n_examples FROM {source} GROUP BY ALL)),
    {cte_name} AS MATERIALIZED (
        SELECT *, sum(n + {smoothing}) OVER (PARTITION BY part, label) AS total,
               ln((n + {smoothing}) / total) AS log_weight
        FROM (SELECT part, label, term, coalesce(uses, 0) AS n, log_prior
              FROM {cte_name}_classes
              JOIN (SELECT DISTINCT part, term FROM {cte_name}_uses) USING (part)
              LEFT JOIN (SELECT *, count(*) AS uses FROM {cte_name}_uses GROUP BY ALL)
                  USING (part, label, term)))"""


def scores(
    cte_name: str, source: str, model_cte: str = "model", part: str = "0"
) -> str:
    """Build CTEs that score ``terms``, adding ``prediction``, probabilities and ``confidence``."""
    probability_exprs = ", ".join(
        f"coalesce(sum(exp(gap)) FILTER (label = {label}), 0) / sum(exp(gap)) AS {column}"
        for label, column in enumerate(PROBABILITIES.split(", "))
    )
    return f"""{cte_name}_rows AS MATERIALIZED (
        SELECT *, {part} AS part, row_number() OVER () AS row_no FROM {source}),
    {cte_name}_gaps AS (
        SELECT row_no, c.label, log_prior + coalesce(weight, 0) AS score,
               score - max(score) OVER (PARTITION BY row_no) AS gap
        FROM (SELECT row_no, part FROM {cte_name}_rows) JOIN {model_cte}_classes c USING (part)
        LEFT JOIN (SELECT row_no, label, fsum(log_weight) AS weight
                   FROM (SELECT row_no, part, unnest(terms) AS term FROM {cte_name}_rows)
                   JOIN {model_cte} USING (part, term) GROUP BY ALL) USING (row_no, label)),
    {cte_name} AS MATERIALIZED (
        SELECT * EXCLUDE (row_no), greatest({PROBABILITIES}) AS confidence
        FROM {cte_name}_rows JOIN (
            SELECT row_no, min(label) FILTER (gap >= -1e-9) AS prediction, {probability_exprs}
            FROM {cte_name}_gaps GROUP BY row_no) USING (row_no))"""


ARCHIVE_COLUMNS = f"""post_id, prediction::DOUBLE AS label, text, created_at AS dtm,
    coalesce({format_coordinate("lat")} || ',' || {format_coordinate("lon")}, '') AS loc"""
ACCURACY = "100 * count(*) FILTER (label = prediction) / nullif(count(*), 0)"
OPINION_COLUMNS = f"{polarity_heading('prediction')} AS polarity, string_agg(phrase, ', ' ORDER BY rank) AS phrases"

NONEMPTY_POSTS = "(SELECT * FROM posts WHERE text <> '')"
ENGLISH_POSTS = "(SELECT * FROM posts WHERE lang = 'en' AND text <> '')"
DEDUPLICATED_ENGLISH_POSTS = """(SELECT * FROM (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
    WHERE lang = 'en' AND text <> '')"""
TRACKED_POSTS = filter_topic_mentions(ENGLISH_POSTS)
LABELED_ARCHIVE = """(SELECT * REPLACE (if(label = 4, 1, label)::INT AS label)
    FROM scored_archive WHERE label IN (0, 1, 2, 4))"""

TRAIN = terms_cte("train", examples("train_posts"))
TEST = terms_cte("test", examples("test_posts"))
MODEL = f"{TRAIN}, {model('model', 'train')}"
REFIT = f"{TEST}, {model('refit', '(FROM train UNION ALL FROM test)')}"
HOLDOUT = f"{MODEL}, {TEST}, {scores('scored', 'test')}"
ARCHIVE_PHRASES = phrases_cte("archive", "scored_archive")
TRACKED_SCORES = ", ".join(
    [
        MODEL,
        terms_cte("tracked_terms", TRACKED_POSTS),
        scores("scored", "tracked_terms"),
    ]
)


def scored(source: str, text: str = "text") -> str:
    """Build the ``scored`` CTE by scoring the source with the model fit on the training posts."""
    return f"{MODEL}, {terms_cte('unscored', source, text)}, {scores('scored', 'unscored')}"


def extract_json_bigint(path: str) -> str:
    """Extract a JSON field from ``message`` if it is a 64-bit integer, otherwise null."""
    value = f"TRY_CAST(message ->> '$.{path}' AS BIGINT)"
    return f"CASE WHEN json_type(message, '$.{path}') LIKE '%BIGINT' THEN {value} END"
