"""DuckDB SQL reference queries for the exact results of ``plans.training``."""

from tonemill.plans import sql_parts as sql
from tonemill.plans.selection_sql import UNION_EXAMPLES

_TEST_TEXTS = "(SELECT * FROM test_posts WHERE text <> '')"
_SELECT_PARAMETERS = "SELECT label, term, n, log_weight, log_prior"


def _term_counts(source: str, columns: str) -> str:
    return sql.query(
        sql.terms_cte(
            "split", f"(SELECT *, row_number() OVER () AS row_no FROM {source})"
        ),
        f"""SELECT * EXCLUDE (row_no) FROM (
                SELECT row_no, {columns}, count(*) FILTER (term <> '') AS tf
                FROM (SELECT *, unnest(if(terms = [], [''], terms)) AS term FROM split)
                    GROUP BY ALL)""",
    )


TERM_FREQUENCIES = _term_counts(sql.NONEMPTY_POSTS, "post_id, term")

LABELED_FEATURES = _term_counts(
    f"({UNION_EXAMPLES})", "source, row_id, term, label::DOUBLE AS label"
)

TRAIN_NAIVE_BAYES = sql.query(sql.MODEL, f"{_SELECT_PARAMETERS} FROM model")

MODEL_SAVE = sql.query(
    sql.MODEL,
    """SELECT label, log_prior, count(*) FILTER (n > 0) AS n_terms, sum(n)::BIGINT AS n_occurrences
       FROM model GROUP BY ALL""",
)

MODEL_LOAD = sql.query(
    sql.scored("(SELECT * FROM scored_archive WHERE text <> '')"),
    "SELECT post_id, prediction FROM scored",
)

MODEL_SAVE_LOAD = sql.query(
    sql.terms_cte("train", sql.examples("train_posts"), order=3),
    sql.model("model", "train"),
    sql.terms_cte("test", _TEST_TEXTS, order=3),
    sql.scores("scored", "test"),
    "SELECT row_id, prediction, confidence FROM scored",
)

RETRAIN_GATE = sql.query(
    sql.MODEL,
    sql.REFIT,
    sql.scores("scored", "test"),
    sql.scores("rescored", "test", "refit"),
    f"""SELECT threshold, holdout_accuracy,
               coalesce(holdout_accuracy < threshold, false) AS retrained,
               CASE WHEN retrained THEN (SELECT {sql.ACCURACY} FROM rescored) END AS refit_accuracy,
               (SELECT count(*) FROM train)
                   + if(retrained, (SELECT count(*) FROM test), 0) AS n_examples,
               if(retrained, (SELECT count(DISTINCT term) FROM refit),
                  (SELECT count(DISTINCT term) FROM model)) AS n_terms
        FROM (VALUES (80), (95)) t(threshold),
            (SELECT {sql.ACCURACY} AS holdout_accuracy FROM scored)""",
)

UPDATE_MODEL = sql.query(sql.TRAIN, sql.REFIT, f"{_SELECT_PARAMETERS} FROM refit")

TRAIN_PER_TOPIC = sql.query(
    sql.MODEL,
    sql.TEST,
    f"topic_train AS {sql.by_topic(sql.filter_topic_mentions('train'))}",
    f"topic_test AS {sql.by_topic(sql.filter_topic_mentions('test'))}",
    sql.model("own", "topic_train", part="topic"),
    sql.scores("by_own", "topic_test", "own", part="topic"),
    sql.scores("by_general", "topic_test"),
    """SELECT topic, count(*) AS n_train,
           (SELECT count(*) FROM topic_test s WHERE s.topic = t.topic) AS n_test,
           (SELECT count(DISTINCT term) FROM own WHERE part = t.topic) AS n_terms,
           (SELECT count(*) FROM by_own s WHERE s.topic = t.topic AND s.label = prediction)
               AS topic_correct,
           (SELECT count(*) FROM by_general s WHERE s.topic = t.topic AND s.label = prediction)
               AS general_correct
       FROM topic_train t GROUP BY topic""",
)


def _adaptation_pass(cte_name: str, previous_cte: str) -> str:
    return f"""{sql.scores(f"{cte_name}_scored", "unlabeled", previous_cte)},
    {cte_name}_soft AS MATERIALIZED (
        SELECT terms, label, [{sql.PROBABILITIES}][label + 1] AS p
               FROM {cte_name}_scored, model_classes),
    {cte_name}_classes AS MATERIALIZED (
        SELECT part, label, n_examples + coalesce(added, 0) + 1 AS smoothed,
               ln(smoothed / sum(smoothed) OVER ()) AS log_prior
        FROM model_classes
        LEFT JOIN (SELECT label, sum(p) AS added FROM {cte_name}_soft GROUP BY ALL) USING (label)),
    {cte_name} AS MATERIALIZED (
        SELECT part, label, term, n + coalesce(added, 0) + 1 AS smoothed,
               ln(smoothed / sum(smoothed) OVER (PARTITION BY label)) AS log_weight
        FROM model LEFT JOIN (
            SELECT label, term, sum(p) AS added
            FROM (SELECT label, p, unnest(terms) AS term FROM {cte_name}_soft) GROUP BY ALL
        ) USING (label, term))"""


ADAPT_MODEL_UNLABELED = sql.query(
    sql.MODEL,
    sql.terms_cte("unlabeled", sql.ENGLISH_POSTS),
    *[_adaptation_pass(f"pass{n + 1}", f"pass{n}" if n else "model") for n in range(5)],
    sql.terms_cte("test", _TEST_TEXTS),
    sql.scores("scored", "test", "pass5"),
    f"SELECT row_id, prediction, {sql.PROBABILITIES} FROM scored",
)
