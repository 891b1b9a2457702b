"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``plans.scoring``."""

from tonemill.plans import sql_parts as sql


def _select_from_scored_posts(columns: str) -> str:
    return sql.query(sql.scored(sql.NONEMPTY_POSTS), f"SELECT {columns} FROM scored")


SCORE_POSTS = _select_from_scored_posts(f"post_id, prediction, {sql.PROBABILITIES}")

PREDICT_LABEL = _select_from_scored_posts("post_id, text, prediction")

PREDICT_PROBABILITIES = _select_from_scored_posts(
    f"post_id, unnest([0, 1, 2]) AS label, unnest([{sql.PROBABILITIES}]) AS probability"
)

PREDICTION_REPORT = _select_from_scored_posts(
    f"post_id, text, {sql.name('prediction')} AS polarity, {sql.ROUNDED_PROBABILITIES}"
)

PROJECT_SCORED_RECORD = _select_from_scored_posts(sql.ARCHIVE_COLUMNS)

SINK_SCORED_BATCH = _select_from_scored_posts(
    "post_id, prediction::DOUBLE AS label, text"
)

AUTHOR_POLARITY = sql.query(
    sql.scored(sql.DEDUPLICATED_ENGLISH_POSTS),
    f"""SELECT author_id, {sql.counts_by("prediction")},
               last(prediction ORDER BY created_at, post_id) AS last_prediction,
               count(*) FILTER (prediction <> previous) AS n_swings
        FROM (SELECT *, lag(prediction) OVER (
                  PARTITION BY author_id, prediction = 2 ORDER BY created_at, post_id) AS previous
              FROM scored)
        GROUP BY author_id""",
)

SENTENCE_POLARITY = sql.query(
    sql.scored(
        sql.split_sentences(sql.DEDUPLICATED_ENGLISH_POSTS, "post_id"), "sentence"
    ),
    """SELECT post_id, sentence_no, sentence, prediction,
              bool_or(prediction = 0) OVER post AND bool_or(prediction = 1) OVER post AS is_mixed
       FROM scored WINDOW post AS (PARTITION BY post_id)""",
)

UNSEEN_TERMS_BY_DAY = sql.query(
    sql.TRAIN,
    sql.terms_cte(
        "live", f"(SELECT *, row_number() OVER () AS row_no FROM {sql.ENGLISH_POSTS})"
    ),
    """known AS (
        SELECT row_no, count(*) AS n_known FROM (SELECT row_no, unnest(terms) AS term FROM live)
        WHERE term IN (SELECT unnest(terms) FROM train) GROUP BY row_no)""",
    f"""SELECT {sql.utc_day("created_at")} AS day, count(*) AS n_rows,
               sum(len(terms))::BIGINT AS n_terms,
               sum(len(terms) - coalesce(n_known, 0))::BIGINT AS n_unseen,
               n_unseen / nullif(n_terms, 0) AS unseen_share,
               count(*) FILTER (n_known IS NULL) AS n_blind
        FROM live LEFT JOIN known USING (row_no) GROUP BY day""",
)
