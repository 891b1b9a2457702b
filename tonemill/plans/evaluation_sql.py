"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``plans.evaluation``."""

from tonemill.plans import sql_parts as sql

_NORMALIZED_TEXT = f"lower(trim(text, {sql.WHITESPACE})) AS text"
_ACCURACY_COLUMNS = f"""count(*) AS n, count(*) FILTER (label = prediction) AS n_correct,
    {sql.ACCURACY} AS accuracy"""

SCORE_HOLDOUT = sql.query(
    sql.HOLDOUT,
    f"SELECT row_id, label, prediction, {_NORMALIZED_TEXT}, {sql.PROBABILITIES} FROM scored",
)

SAMPLE_PREDICTIONS = sql.query(
    sql.HOLDOUT,
    f"""SELECT row_id, {_NORMALIZED_TEXT}, {sql.name("label")} AS actual,
               {sql.name("prediction")} AS predicted,
               {sql.ROUNDED_PROBABILITIES}
        FROM scored ORDER BY row_id LIMIT 10""",
)

ACCURACY = sql.query(sql.HOLDOUT, f"SELECT {_ACCURACY_COLUMNS} FROM scored")

ACCURACY_BY_SEARCH_TERM = sql.query(
    sql.HOLDOUT,
    f"""SELECT coalesce(nullif(lower(trim(search_term, ' ')), ''), 'no_query') AS search_term,
               {_ACCURACY_COLUMNS},
               (SELECT {sql.ACCURACY} FROM scored) AS overall_accuracy
        FROM scored GROUP BY 1""",
)

HOLDOUT_CLASS_REPORT = sql.query(
    sql.HOLDOUT,
    """cells AS (
        SELECT class AS label, count(*) FILTER (scored.label = class) AS n_actual,
               count(*) FILTER (scored.label = class AND prediction = 0) AS as_negative,
               count(*) FILTER (scored.label = class AND prediction = 1) AS as_positive,
               count(*) FILTER (scored.label = class AND prediction = 2) AS as_neutral,
               count(*) FILTER (prediction = class) AS n_predicted,
               count(*) FILTER (scored.label = class AND prediction = class) AS hits
        FROM (VALUES (0), (1), (2)) c(class) LEFT JOIN scored ON true GROUP BY class)""",
    """SELECT * EXCLUDE (hits), hits / nullif(n_predicted, 0) AS class_precision,
              hits / nullif(n_actual, 0) AS class_recall,
              2 * hits / nullif(n_actual + n_predicted, 0) AS f1
       FROM cells""",
)

CALIBRATION_BINS = sql.query(
    sql.HOLDOUT,
    f"""bins AS (
        SELECT least(floor(10 * confidence + 1e-9), 9)::INT AS bin, {_ACCURACY_COLUMNS},
               avg(confidence) AS mean_confidence
        FROM scored GROUP BY bin)""",
    """SELECT bin, n, mean_confidence, n_correct / n AS share_correct,
              (sum(n) OVER above)::BIGINT AS n_at_least,
              sum(n_correct) OVER above / n_at_least AS share_correct_at_least
       FROM bins WINDOW above AS (ORDER BY bin DESC)""",
)

ROC_AUC_BY_CLASS = sql.query(
    sql.HOLDOUT,
    "classes(class) AS (VALUES (0), (1), (2))",
    f"""sides AS (
        SELECT class, label = class AS inside, round([{sql.PROBABILITIES}][class + 1], 6) AS p
        FROM scored, classes)""",
    """SELECT class AS label,
              (SELECT count(*) FROM sides s WHERE s.class = c.class AND inside) AS n_in,
              (SELECT count(*) FROM sides s WHERE s.class = c.class AND NOT inside) AS n_out,
              (SELECT avg((sign(a.p - b.p) + 1) / 2) FROM sides a JOIN sides b USING (class)
               WHERE a.class = c.class AND a.inside AND NOT b.inside) AS auc
       FROM classes c""",
)

_FACTORS_CTE = """factors AS (
    SELECT own.label, term, own.n,
           min((own.n + 1) * other.total / (own.total * (other.n + 1))) AS factor
    FROM model own JOIN model other USING (term) WHERE own.label <> other.label GROUP BY ALL)"""

EXPLAIN_PREDICTIONS = sql.query(
    sql.scored("(SELECT row_id, text FROM test_posts WHERE text <> '')"),
    _FACTORS_CTE,
    """SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY factor DESC, term))::INT
              AS rank,
              label AS prediction, term, factor
       FROM (SELECT DISTINCT row_id, prediction AS label, unnest(terms) AS term FROM scored)
       JOIN factors USING (label, term) QUALIFY rank <= 3""",
)

INDICATIVE_TERMS = sql.query(
    sql.MODEL,
    _FACTORS_CTE,
    """SELECT label, (row_number() OVER (PARTITION BY label ORDER BY factor DESC, term))::INT
              AS rank,
              term, n, factor
       FROM factors WHERE n >= 5 QUALIFY rank <= 50""",
)

_N_TERMS = (
    "(SELECT count(DISTINCT term) FROM model WHERE model.part = grid.part) AS n_terms"
)
_PART_ACCURACY = (
    f"(SELECT {sql.ACCURACY} FROM scored WHERE scored.part = grid.part) AS accuracy"
)

CROSS_VALIDATE = sql.query(
    sql.TRAIN,
    "folded AS (SELECT *, ((row_id % 5 + 5) % 5)::INT AS fold FROM train)",
    sql.model(
        "model", "(FROM folded, range(5) r(held) WHERE fold <> held)", part="held"
    ),
    sql.scores("scored", "folded", part="fold"),
    f"""SELECT part AS fold, (SELECT count(*) FROM train) - n_test AS n_train, n_test, {_N_TERMS},
               accuracy
        FROM (SELECT part, count(*) AS n_test, {sql.ACCURACY} AS accuracy FROM scored
            GROUP BY part) grid""",
)


def _cross_join_grid(source: str) -> str:
    return f"""(SELECT label, part AS setting,
                       [t FOR t IN terms IF len(string_split(t, ' ')) <= part.ngram] AS terms
                FROM {source}, grid)"""


TUNE_NGRAM_SMOOTHING = sql.query(
    """grid AS (SELECT {'ngram': ngram, 'smoothing': smoothing::DOUBLE} AS part
                FROM (VALUES (1), (2), (3)) o(ngram), (VALUES (0.25), (1), (4)) s(smoothing))""",
    sql.terms_cte("train", sql.examples("train_posts"), order=3),
    sql.terms_cte("test", sql.examples("test_posts"), order=3),
    sql.model(
        "model", _cross_join_grid("train"), part="setting", smoothing="part.smoothing"
    ),
    sql.scores("scored", _cross_join_grid("test"), part="setting"),
    f"""SELECT *, row_number() OVER (ORDER BY accuracy DESC, ngram, smoothing) = 1 AS is_best
        FROM (SELECT part.ngram, part.smoothing, {_N_TERMS}, {_PART_ACCURACY} FROM grid)""",
)

PRUNE_VOCABULARY = sql.query(
    "grid(part) AS (VALUES (1), (2), (5), (20))",
    sql.TRAIN,
    sql.TEST,
    sql.model(
        "model", "(FROM train, grid g(setting))", part="setting", min_count="part"
    ),
    sql.scores("scored", "(FROM test, grid g(setting))", part="setting"),
    f"SELECT part AS min_count, {_N_TERMS}, {_PART_ACCURACY} FROM grid",
)
