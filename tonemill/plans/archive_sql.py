"""DuckDB SQL reference queries for ``plans.archive``."""

from tonemill.plans import sql_parts as sql
from tonemill.plans.streams_sql import DECODED_LINES

ARCHIVE_UPSERT = sql.query(
    sql.TRACKED_SCORES,
    f"""SELECT {sql.ARCHIVE_COLUMNS},
               if(post_id IN (SELECT post_id FROM scored_archive), 'updated', 'inserted') AS outcome
        FROM scored QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
        UNION ALL
        SELECT *, 'kept' FROM scored_archive WHERE post_id NOT IN (SELECT post_id FROM scored)""",
)

ARCHIVE_RESCORE = sql.query(
    sql.scored("(SELECT DISTINCT text FROM scored_archive WHERE text <> '')"),
    """SELECT label AS old_label, coalesce(prediction, label) AS new_label, count(*) AS n,
              n / sum(n) OVER (PARTITION BY old_label) AS share
       FROM scored_archive LEFT JOIN scored USING (text) GROUP BY old_label, new_label""",
)

ARCHIVE_COMPACT = f"""
    SELECT *, {sql.utc_day("dtm")} AS day FROM scored_archive
    QUALIFY row_number() OVER (PARTITION BY post_id
        ORDER BY dtm NULLS LAST, label, text, loc NULLS LAST) = 1"""

LABEL_NAMES = """
    SELECT post_id, label,
           CASE WHEN label = 0 THEN 'Negative' WHEN label IN (1, 4) THEN 'Positive'
                WHEN label = 2 THEN 'Neutral' END AS polarity
    FROM scored_archive"""

ARCHIVE_APPLY_NOTICES = f"""
    WITH notices AS (
        SELECT kind, author_id, post_id FROM feed_notices
        UNION ALL SELECT 'delete', NULL, {sql.extract_json_bigint("delete.id")}
        FROM {DECODED_LINES} WHERE kind = 'ignored'
        UNION ALL SELECT 'scrub_geo', {sql.extract_json_bigint("scrub_geo.user_id")},
                         {sql.extract_json_bigint("scrub_geo.up_to_id")}
        FROM {DECODED_LINES} WHERE kind = 'ignored')
    SELECT * REPLACE (CASE WHEN loc IS NOT NULL AND post_id IN (
        SELECT w.post_id FROM archive_authors w JOIN notices n USING (author_id)
        WHERE kind = 'scrub_geo' AND w.post_id <= n.post_id) THEN '' ELSE loc END AS loc)
    FROM scored_archive a
    WHERE NOT EXISTS (FROM notices n WHERE kind = 'delete' AND n.post_id = a.post_id)"""

TOPIC_POLARITY_HOURLY = f"""
    SELECT topic, to_timestamp(floor(epoch(dtm) / 3600) * 3600) AS hour_start,
           {sql.counts_by("label")}, {sql.NET}
    FROM {sql.by_topic(sql.filter_topic_mentions(sql.LABELED_ARCHIVE))}
    WHERE dtm IS NOT NULL GROUP BY topic, hour_start"""

NEGATIVE_SPIKES = f"""
    WITH hourly AS MATERIALIZED ({TOPIC_POLARITY_HOURLY})
    SELECT h.topic, h.hour_start, h.n_negative, coalesce(sum(e.n_negative), 0)::BIGINT AS n_before,
           h.n_negative >= 5 AND 8 * h.n_negative > n_before AS is_spike
    FROM hourly h LEFT JOIN hourly e ON e.topic = h.topic
        AND e.hour_start >= h.hour_start - INTERVAL 24 HOURS AND e.hour_start < h.hour_start
    WHERE h.n_negative >= 1 GROUP BY h.topic, h.hour_start, h.n_negative"""

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

POLARITY_BY_PLACE = f"""
    SELECT floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell, {sql.counts_by("label")},
           {sql.NET}
    FROM (SELECT label, TRY_CAST(split_part(loc, ',', 1) AS DOUBLE) AS lat,
                 TRY_CAST(split_part(loc, ',', 2) AS DOUBLE) AS lon
          FROM {sql.LABELED_ARCHIVE} WHERE regexp_full_match(loc, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}'))
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY lat_cell, lon_cell"""

TAG_POLARITY = rf"""
    SELECT tag, {sql.counts_by("label")}
    FROM (SELECT label, unnest(list_distinct(regexp_extract_all(lower(text), '\B[#@]\w+'))) AS tag
          FROM {sql.LABELED_ARCHIVE})
    GROUP BY tag"""
