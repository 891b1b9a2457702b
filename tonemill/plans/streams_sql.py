"""DuckDB SQL reference queries for the final results of ``plans.streams``."""

from tonemill.plans import sql_parts as sql

SCAN_POST_STREAM = "SELECT * FROM posts"

SCAN_FEED_STREAM = r"""
    SELECT line_id, TRY_CAST(message ->> '$.id' AS BIGINT) AS post_id,
           TRY_CAST(message ->> '$.user.id' AS BIGINT) AS author_id,
           try_strptime(message ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ')
               AT TIME ZONE 'UTC' AS created_at,
           received_at, message ->> '$.lang' AS lang,
           TRY_CAST(message ->> '$.geo.lat' AS DOUBLE) AS lat,
           TRY_CAST(message ->> '$.geo.lon' AS DOUBLE) AS lon, message ->> '$.text' AS text
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS message FROM feed_lines)
    WHERE json_type(message, '$.id') LIKE '%BIGINT'
        AND json_type(message, '$.user.id') LIKE '%BIGINT'
      AND regexp_full_match(message ->> '$.created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
      AND post_id IS NOT NULL AND author_id IS NOT NULL AND created_at IS NOT NULL"""

DECODED_LINES = rf"""(
    SELECT line.*, post.created_at,
           CASE WHEN post.line_id IS NOT NULL THEN 'post'
                WHEN line IS NULL OR regexp_full_match(line, '\s*') OR list_has_any(
                    json_keys(message), ['delete', 'scrub_geo', 'limit', 'warning']) THEN 'ignored'
                ELSE 'broken' END AS kind
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS message FROM feed_lines) line
    LEFT JOIN ({SCAN_FEED_STREAM}) post ON line.line_id = post.line_id)"""

STREAM_FEED_HEALTH = f"""
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS n_lines,
           count(*) FILTER (kind = 'post') AS n_posts,
           count(*) FILTER (kind = 'broken') AS n_quarantined,
           count(*) FILTER (received_at > created_at + INTERVAL 30 SECONDS) AS n_late,
           count(*) FILTER (kind = 'ignored' AND json_type(message, '$.warning') <> 'NULL')
               AS n_warnings,
           coalesce(sum(missed) FILTER (kind = 'ignored' AND missed BETWEEN 0 AND 2147483647),
                    0)::BIGINT AS n_missed,
           n_posts / nullif(n_posts + n_missed, 0) AS coverage
    FROM (SELECT *, {sql.extract_json_bigint("limit.missed")} AS missed FROM {DECODED_LINES})
    GROUP BY hour_start"""

STREAM_FEATURES = sql.query(
    sql.terms_cte("split", sql.ENGLISH_POSTS),
    """SELECT post_id, created_at, lat, lon, map_keys(tally) AS terms,
              map_values(tally)::INT[] AS counts
       FROM (SELECT *, coalesce(list_histogram(terms), MAP {}) AS tally FROM split)""",
)

STREAM_SCORE = sql.query(
    sql.scored(sql.NONEMPTY_POSTS),
    f"SELECT post_id, created_at, lat, lon, prediction, {sql.PROBABILITIES} FROM scored",
)

SINK_SCORED_STREAM = sql.query(
    sql.scored(sql.NONEMPTY_POSTS), f"SELECT {sql.ARCHIVE_COLUMNS} FROM scored"
)

STREAM_FANOUT = sql.query(
    sql.TRACKED_SCORES,
    f"""SELECT post_id, text, {sql.name("prediction")} AS polarity, {sql.ROUNDED_PROBABILITIES}
        FROM scored""",
)

STREAM_AUTHOR_CAPTURE = sql.query(
    sql.scored(sql.NONEMPTY_POSTS),
    """SELECT * FROM (
           SELECT (SELECT first(capture_id ORDER BY started_at, capture_id) FROM author_captures c
                   WHERE c.author_id = s.author_id AND started_at <= received_at
                     AND received_at < started_at + INTERVAL 90 SECONDS) AS capture_id,
                  post_id, prediction::DOUBLE AS label, text
           FROM scored s)
       WHERE capture_id IS NOT NULL""",
)

STREAM_SCORE_ONCE = sql.query(
    sql.TRACKED_SCORES,
    "SELECT DISTINCT post_id, created_at AS dtm, text, prediction::DOUBLE AS label FROM scored",
)

STREAM_SLIDING_POLARITY = sql.query(
    sql.TRACKED_SCORES,
    f"""SELECT topic, to_timestamp((floor(epoch(created_at) / 900) - back) * 900) AS window_start,
               {sql.counts_by("prediction")}
        FROM {sql.by_topic("scored")}, range(4) r(back) GROUP BY topic, window_start""",
)

STREAM_AUTHOR_SESSIONS = sql.query(
    sql.scored(sql.ENGLISH_POSTS),
    """marked AS (
        SELECT *, created_at > lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at)
                               + INTERVAL 5 MINUTES AS opens
        FROM scored)""",
    f"""SELECT author_id, min(created_at) AS first_at, max(created_at) AS last_at,
               {sql.counts_by("prediction")}
        FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id
            ORDER BY created_at) AS session
              FROM marked)
        GROUP BY author_id, session""",
)

STREAM_OPINION_SUMMARY = sql.query(
    sql.phrases_cte("tracked", sql.TRACKED_POSTS),
    sql.scored(sql.top_phrases("tracked"), "phrase"),
    f"SELECT rank, phrase, n, {sql.polarity_heading('prediction')} AS polarity FROM scored",
)

STREAM_TRAIN = sql.query(
    sql.MODEL, "SELECT label, term, n, log_weight, log_prior FROM model WHERE n > 0"
)
