"""DuckDB SQL equivalents of the queries in ``plans.jobs`` whose results do not depend on hashing."""

from tonemill.plans import sql_parts as sql
from tonemill.plans.archive_sql import NEGATIVE_SPIKES
from tonemill.plans.opinions_sql import GROUP_OPINIONS
from tonemill.plans.selection_sql import SCAN_LABELED_CSV
from tonemill.plans.streams_sql import SCAN_FEED_STREAM

JOB_SCORE_AUTHOR = sql.query(
    sql.scored(sql.NONEMPTY_POSTS),
    """SELECT post_id, prediction::DOUBLE AS label, text FROM scored s
       WHERE EXISTS (FROM author_captures c WHERE c.author_id = s.author_id
                     AND started_at <= created_at
                         AND created_at < started_at + INTERVAL 90 SECONDS)""",
)

JOB_SCORE_STREAM = sql.query(
    sql.TRACKED_SCORES, f"SELECT {sql.ARCHIVE_COLUMNS} FROM scored"
)

JOB_OPINION_SUMMARY = f"SELECT polarity, phrases FROM ({GROUP_OPINIONS})"

JOB_TRAIN_SCORE_SUMMARIZE = sql.query(
    sql.terms_cte("corpus", f"(FROM ({SCAN_LABELED_CSV}) WHERE status = 'ok')"),
    sql.model("first_model", "(FROM corpus WHERE file_name <> 'test.csv')"),
    sql.scores("holdout", "(FROM corpus WHERE file_name = 'test.csv')", "first_model"),
    sql.model(
        "model",
        f"(FROM corpus WHERE file_name <> 'test.csv' OR (SELECT {sql.ACCURACY} FROM holdout) < 80)",
    ),
    sql.terms_cte(
        "feed",
        sql.filter_topic_mentions(f"(FROM ({SCAN_FEED_STREAM}) WHERE lang = 'en')"),
    ),
    sql.scores("archived", "feed"),
    sql.phrases_cte("archive", "(SELECT text FROM archived)"),
    sql.terms_cte("chosen", sql.top_phrases("archive"), "phrase"),
    sql.scores("opinions", "chosen"),
    f"""SELECT polarity, coalesce(n_posts, 0) AS n_posts, phrases
        FROM (SELECT {sql.polarity_heading("prediction")} AS polarity, count(*) AS n_posts
              FROM archived GROUP BY polarity)
        FULL JOIN (SELECT {sql.OPINION_COLUMNS} FROM opinions GROUP BY polarity) USING (polarity)""",
)

_COMPLAINTS = sql.by_topic(
    sql.filter_topic_mentions("(FROM scored_archive WHERE label = 0)")
)

JOB_INCIDENT_REPORT = sql.query(
    sql.phrases_cte("complaints", _COMPLAINTS),
    f"spikes AS MATERIALIZED (SELECT topic, hour_start FROM ({NEGATIVE_SPIKES}) WHERE is_spike)",
    "later AS (SELECT topic, hour_start + INTERVAL 1 HOUR AS hour_start FROM spikes)",
    """incidents AS (
        SELECT topic, s.hour_start AS started_at, min(e.hour_start) AS ended_at
        FROM (FROM spikes EXCEPT FROM later) s JOIN (FROM later EXCEPT FROM spikes) e USING (topic)
        WHERE e.hour_start > s.hour_start GROUP BY ALL)""",
    """members AS MATERIALIZED (
        SELECT topic, started_at, ended_at, terms, dtm >= started_at AS during,
               count(*) FILTER (during) OVER incident AS n_negative,
               count(*) FILTER (NOT during) OVER incident AS n_before
        FROM incidents JOIN complaints USING (topic)
        WHERE dtm >= started_at - INTERVAL 24 HOURS AND dtm < ended_at
        WINDOW incident AS (PARTITION BY topic, started_at))""",
    """rated AS (
        SELECT topic, started_at, phrase,
               sum(if(during, greatest(n_before, 1), -n_negative)) AS excess
        FROM (SELECT *, unnest(list_distinct(terms)) AS phrase FROM members)
        WHERE phrase LIKE '% %' GROUP BY ALL)""",
    """SELECT *, (SELECT coalesce(list(phrase ORDER BY excess DESC, phrase)[:5], []) FROM rated r
                  WHERE r.topic = m.topic AND r.started_at = m.started_at AND excess > 0) AS phrases
       FROM (SELECT DISTINCT * EXCLUDE (terms, during) FROM members) m""",
)
