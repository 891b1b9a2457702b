"""DuckDB SQL equivalents of the queries in ``plans.selection``."""

from tonemill.plans import sql_parts as sql

_CSV_RECORD_PATTERN = "^" + ",".join([r'"((?:[^"\r\n]|"")*)"'] * 6) + "$"

SCAN_LABELED_CSV = f"""
    SELECT line_id, file_name,
           CASE WHEN NOT coalesce(regexp_matches(line, '{_CSV_RECORD_PATTERN}'), false) THEN 'malformed'
                WHEN code NOT IN ('0', '1', '2', '4') THEN 'bad_label'
                WHEN quoted = '' THEN 'empty_text'
                ELSE 'ok' END AS status,
           CASE status WHEN 'ok' THEN if(code = '4', '1', code)::INT END AS label,
           CASE status WHEN 'ok' THEN lower(trim(replace(quoted, '""', '"'), ' ' || chr(9))) END
               AS text
    FROM (SELECT *, trim(regexp_extract(line, '{_CSV_RECORD_PATTERN}', 1), ' ') AS code,
                 regexp_extract(line, '{_CSV_RECORD_PATTERN}', 6) AS quoted
          FROM corpus_lines)"""

SCAN_SCORED_ARCHIVE = "SELECT post_id, text FROM scored_archive"

FILTER_LANGUAGE = "SELECT * FROM posts WHERE lang = 'en'"

FILTER_NONEMPTY = "SELECT * FROM posts WHERE text <> ''"

PROJECT_POST_FIELDS = "SELECT post_id, text, created_at, lat, lon FROM posts"

FILTER_KEYWORDS = (
    f"SELECT post_id, created_at, lat, lon, text, topics FROM {sql.TRACKED_POSTS}"
)

CAPTURE_AUTHOR = """
    SELECT capture_id, c.author_id, count(post_id) AS n_rows, count(DISTINCT post_id) AS n_posts,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM author_captures c LEFT JOIN posts p ON p.author_id = c.author_id
        AND started_at <= created_at AND created_at < started_at + INTERVAL 90 SECONDS
    GROUP BY ALL"""

UNION_EXAMPLES = f"""
    SELECT 'train' AS source, row_id, label, text FROM {sql.examples("train_posts")}
    UNION ALL SELECT 'test', row_id, label, text FROM {sql.examples("test_posts")}"""
