"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``plans.opinions``."""

from tonemill.plans import sql_parts as sql

_COUNTS_CTE = f"{sql.ARCHIVE_PHRASES}, counts AS {sql.phrase_counts('archive')}"
_RECURRING_PHRASES = "(SELECT * FROM counts WHERE n >= 2 AND n_words >= 2)"

PHRASE_COUNTS = sql.query(_COUNTS_CTE, "SELECT * FROM counts")

FILTER_PHRASES = sql.query(_COUNTS_CTE, f"SELECT * FROM {_RECURRING_PHRASES}")

PHRASES_BY_COUNT = f"{PHRASE_COUNTS} ORDER BY n DESC, phrase"

PHRASES_BY_LENGTH = f"{PHRASE_COUNTS} ORDER BY {sql.PHRASE_RANK_ORDER}"

PHRASE_RANKING = sql.query(
    _COUNTS_CTE,
    f"""SELECT *, row_number() OVER (ORDER BY n DESC, phrase) AS rank_by_count,
               row_number() OVER (ORDER BY {sql.PHRASE_RANK_ORDER}) AS rank_by_length
        FROM counts""",
)

TOP_PHRASES = sql.query(
    sql.terms_cte("split", sql.ENGLISH_POSTS),
    f"SELECT * FROM {sql.top_phrases('split')}",
)

CLASSIFY_PHRASES = sql.query(
    _COUNTS_CTE,
    sql.scored(_RECURRING_PHRASES, "phrase"),
    f"SELECT phrase, n, {sql.polarity_heading('prediction')} AS polarity, confidence FROM scored",
)

GROUP_OPINIONS = sql.query(
    sql.ARCHIVE_PHRASES,
    sql.scored(sql.top_phrases("archive"), "phrase"),
    f"SELECT {sql.OPINION_COLUMNS}, sum(n)::BIGINT AS n FROM scored GROUP BY polarity",
)

SINK_OPINION_TEXT = (
    f"SELECT unnest([polarity, phrases]) AS line FROM ({GROUP_OPINIONS})"
)

OPINION_SUMMARY_LEMMA_MODEL = sql.query(
    sql.ARCHIVE_PHRASES,
    sql.phrases_cte("train", sql.examples("train_posts")),
    sql.model("model", "train"),
    f"chosen AS (SELECT *, string_split(phrase, ' ') AS words FROM {sql.top_phrases('archive')})",
    sql.scores("scored", f"(SELECT *, {sql.grams(2)} AS terms FROM chosen)"),
    f"SELECT {sql.OPINION_COLUMNS} FROM scored GROUP BY polarity",
)

OPINIONS_BY_TOPIC = sql.query(
    sql.phrases_cte(
        "archive", sql.by_topic(sql.filter_topic_mentions("scored_archive"))
    ),
    sql.scored(sql.top_phrases("archive", topic=True), "phrase"),
    f"SELECT topic, {sql.OPINION_COLUMNS}, sum(n)::BIGINT AS n FROM scored GROUP BY topic, polarity",
)

PHRASES_BY_STORED_LABEL = sql.query(
    sql.phrases_cte("archive", sql.LABELED_ARCHIVE),
    f"""SELECT {sql.polarity_heading("label")} AS polarity,
               (row_number() OVER (PARTITION BY label ORDER BY n DESC, phrase))::INT AS rank,
               phrase, n, n / sum(n) OVER (PARTITION BY phrase) AS share
        FROM {sql.phrase_counts("archive", "label,")} WHERE n_words = 2 QUALIFY rank <= 20""",
)

PHRASE_EXAMPLE_POSTS = sql.query(
    sql.ARCHIVE_PHRASES,
    f"""users AS (
        SELECT phrase, post_id, max(dtm) AS dtm, min(text) AS text
        FROM {sql.top_phrases("archive")} JOIN archive ON list_contains(terms, phrase) GROUP BY ALL)""",
    """SELECT phrase,
              (row_number() OVER (PARTITION BY phrase
                  ORDER BY dtm DESC NULLS LAST, post_id DESC))::INT AS rank,
              post_id, dtm, text, count(*) OVER (PARTITION BY phrase) AS n_posts
       FROM users QUALIFY rank <= 3""",
)

TRENDING_PHRASES = sql.query(
    sql.phrases_cte(
        "archive", f"(SELECT *, {sql.utc_day('dtm')} AS day FROM scored_archive)"
    ),
    f"daily AS (FROM {sql.phrase_counts('archive', 'day,')} WHERE n_words = 2 AND day IS NOT NULL)",
    """growing AS (
        SELECT d.day, d.phrase, d.n, coalesce(sum(e.n), 0)::BIGINT AS n_before,
               7 * d.n / (n_before + 7) AS growth
        FROM daily d LEFT JOIN daily e ON e.phrase = d.phrase AND d.day - e.day BETWEEN 1 AND 7
        GROUP BY d.day, d.phrase, d.n)""",
    """SELECT day, (row_number() OVER (PARTITION BY day ORDER BY growth DESC, n DESC, phrase))::INT
              AS rank,
              phrase, n, n_before, growth
       FROM growing QUALIFY rank <= 20""",
)

PHRASE_COLLOCATIONS = sql.query(
    _COUNTS_CTE,
    """SELECT phrase, n, (sum(n) OVER (PARTITION BY split_part(phrase, ' ', 1)))::BIGINT AS n_first,
              (sum(n) OVER (PARTITION BY split_part(phrase, ' ', 2)))::BIGINT AS n_second,
              n * sum(n) OVER () / (n_first * n_second) AS lift
       FROM counts WHERE n_words = 2 QUALIFY n >= 5""",
)

GROW_FREQUENT_PHRASES = sql.query(
    sql.phrases_cte("archive", "scored_archive", order=8),
    """frequent AS MATERIALIZED (
        SELECT phrase, len(string_split(phrase, ' '))::INT AS n_words,
               count(DISTINCT post_id) AS n_posts
        FROM (SELECT post_id, unnest(terms) AS phrase FROM archive) WHERE n_words >= 2
            GROUP BY phrase
        HAVING n_posts >= 3 AND 2000 * n_posts >= (SELECT count(DISTINCT post_id) FROM archive))""",
    """SELECT *, NOT EXISTS (
           FROM frequent longer WHERE longer.n_words = f.n_words + 1
           AND (starts_with(longer.phrase, f.phrase || ' ')
               OR ends_with(longer.phrase, ' ' || f.phrase))
       ) AS is_maximal
       FROM frequent f""",
)

SENTENCE_PHRASE_COUNTS = sql.query(
    sql.phrases_cte(
        "split",
        sql.split_sentences("(FROM documents WHERE lang = 'en')", "doc_id"),
        "sentence",
        3,
    ),
    """SELECT phrase, len(string_split(phrase, ' '))::INT AS n_words, count(*) AS n,
              count(DISTINCT doc_id) AS n_docs
       FROM (SELECT doc_id, unnest(terms) AS phrase FROM split)
       WHERE n_words >= 2 GROUP BY phrase HAVING n >= 2""",
)
