"""Schemas for the movie record and the input tables."""

# Movie fields, in the order used by every CSV file and message.
MOVIE_COLUMNS = (
    "id",
    "name",
    "date",
    "tagline",
    "description",
    "minute",
    "rating",
    "genre",
    "studio",
    "theme",
    "country",
    "actors",
    "poster_filename",
)
ATTRIBUTE_COLUMNS = MOVIE_COLUMNS[1:]
DECIMAL_COLUMNS = ("minute", "rating")
CONTENT_COLUMNS = ("description", "genre", "theme")

RAW_MOVIE_SCHEMA = ", ".join(f"`{column}` string" for column in MOVIE_COLUMNS)
TEXT_FILE_SCHEMA = "file_path string, modified_at timestamp, body string"
BINARY_FILE_SCHEMA = "file_path string, modified_at timestamp, body binary"
MESSAGE_SCHEMA = "seq long, sent_at timestamp, payload binary"
REQUEST_SCHEMA = "request_id long, session_id long, requested_at timestamp"

TABLE_SCHEMAS = {
    "movie_catalog": f"row_no long, {RAW_MOVIE_SCHEMA}",
    "catalog_files": TEXT_FILE_SCHEMA,
    "landed_rows": f"seq long, batch_file string, landed_at timestamp, {RAW_MOVIE_SCHEMA}",
    "batch_files": TEXT_FILE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "poster_files": BINARY_FILE_SCHEMA,
    "bucket_objects": "object_name string, size_bytes long, etag string, modified_at timestamp",
    "search_requests": f"{REQUEST_SCHEMA}, search_text string, page_no int",
    "title_requests": f"{REQUEST_SCHEMA}, title string",
    "stop_words": "word string",
}
