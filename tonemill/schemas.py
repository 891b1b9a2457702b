"""Input schemas, declared explicitly to avoid an extra Spark pass for schema inference."""

POSTS = (
    "post_id bigint, author_id bigint, created_at timestamp, received_at timestamp, "
    "lang string, lat double, lon double, text string"
)
FEED_LINES_SCHEMA = "line_id bigint, received_at timestamp, line string"
FEED_MESSAGE_SCHEMA = (
    "struct<id: bigint, created_at: string, user: struct<id: bigint>, lang: string, "
    "geo: struct<lat: double, lon: double>, text: string>"
)
CAPTURES_SCHEMA = "capture_id bigint, author_id bigint, started_at timestamp"
LABELED_POSTS_SCHEMA = (
    "row_id bigint, label int, post_id bigint, posted string, search_term string, "
    "author string, text string"
)
CORPUS_LINES_SCHEMA = "line_id bigint, file_name string, line string"
CORPUS_RECORD_SCHEMA = "label string, post_id string, posted string, search_term string, author string, text string"
ARCHIVE_SCHEMA = "post_id bigint, label double, text string, dtm timestamp, loc string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
KEYWORDS_SCHEMA = "keyword string, topic string"
STOP_WORDS_SCHEMA = "word string"
LEMMA_FORMS_SCHEMA = "form string, lemma string"
FEED_NOTICES_SCHEMA = "notice_id bigint, received_at timestamp, kind string, author_id bigint, post_id bigint"
ARCHIVE_AUTHORS_SCHEMA = "post_id bigint, author_id bigint"
