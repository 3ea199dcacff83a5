"""DuckDB reference SQL for the queries on landed data."""

from reelkin.plans.common_sql import (
    BATCH_RECORDS,
    COLUMNS,
    HEADER,
    LANDED,
    MESSAGES,
    MOVIES,
    as_decimal,
    as_id,
    format_each,
    deduplicate_by_id,
    select_typed,
)

_TEXT_COLUMNS = ("name", "description", "genre", "theme")
_CONTENT = f"""struct_pack({format_each("{0} := nullif({0}, '')", _TEXT_COLUMNS)})"""

READ_BATCH_FILES = f"""
WITH {BATCH_RECORDS}
SELECT file_path, record_no, {COLUMNS} FROM {select_typed("records")}"""

VALIDATE_BATCH_FILES = rf"""
WITH {BATCH_RECORDS}
SELECT file_path,
       CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored'
            WHEN file_path NOT IN (SELECT file_path FROM csv_rows) THEN 'empty'
            WHEN file_path NOT IN (SELECT file_path FROM headed) THEN 'bad_header'
            WHEN count(record_no) = 0 THEN 'header_only'
            ELSE 'ok' END AS status,
       try_strptime(regexp_extract(file_path, '(^|/)batch_(\d{{8}}_\d{{6}})\.csv$', 2) || '+00',
                    '%Y%m%d_%H%M%S%z') AS flushed_at,
       count(record_no) AS records,
       count(record_no) FILTER (cell_count <> 13) AS ragged_records,
       count(record_no) FILTER ({as_id("id")} IS NULL) AS bad_ids,
       count(rating) FILTER ({as_decimal("rating")} IS NULL) AS bad_ratings
FROM batch_files LEFT JOIN records USING (file_path) GROUP BY file_path"""

COMPACT_LANDED_ROWS = f"""
WITH {MOVIES},
totals AS (
    SELECT id, count(*) AS copies, min(landed_at) AS first_landed_at,
           max(landed_at) AS last_landed_at
    FROM {LANDED} GROUP BY id)
SELECT {COLUMNS}, seq, copies, first_landed_at, last_landed_at FROM movies JOIN totals USING (id)"""

MERGE_NEW_BATCHES = f"""
WITH {MOVIES}, {BATCH_RECORDS},
changes AS {deduplicate_by_id(select_typed("records"), "file_path DESC, record_no DESC")}
SELECT id, unnest(coalesce(incoming, held)),
       CASE WHEN held IS NULL THEN 'inserted' WHEN incoming IS NULL THEN 'kept'
            WHEN held IS DISTINCT FROM incoming THEN 'updated' ELSE 'same' END AS action
FROM (SELECT id, {_CONTENT} AS held FROM movies)
FULL JOIN (SELECT id, {_CONTENT} AS incoming FROM changes) USING (id)"""

MOVIE_REVISION_HISTORY = f"""
WITH compared AS (SELECT *, ({_CONTENT}, rating) AS content FROM {LANDED} WHERE id IS NOT NULL),
flagged AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY seq) AS starts
    FROM compared),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY seq)::INT AS version FROM flagged),
counted AS (SELECT *, count(*) OVER (PARTITION BY id, version) AS copies FROM numbered)
SELECT id, version, nullif(name, '') AS name, rating, seq AS first_seq, copies,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to
FROM counted WHERE starts"""

_ROW_COUNTS = (
    f"count(*) AS row_count, count(*) - count({as_id('id')}) AS unreadable_ids"
)
COUNT_SOURCE_ROWS = f"""
WITH {BATCH_RECORDS}
SELECT 'movie_catalog' AS source, {_ROW_COUNTS} FROM movie_catalog
UNION ALL SELECT 'landed_rows', {_ROW_COUNTS} FROM landed_rows
UNION ALL SELECT 'batch_files', {_ROW_COUNTS} FROM records"""

LATEST_LANDED_ROWS = f"""
SELECT row_number() OVER (ORDER BY seq)::INT AS position, seq, landed_at, name, genre, rating
FROM (SELECT * FROM {LANDED} ORDER BY seq DESC LIMIT 5)"""

AUDIT_MESSAGE_FIELDS = f"""
WITH {MESSAGES},
listed AS (
    SELECT seq, body, unnest(list_distinct(json_keys(body) || {HEADER})) AS field FROM messages),
valued AS (
    SELECT *, json_extract(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value
    FROM listed),
findings AS (
    SELECT seq, field,
           CASE WHEN NOT list_contains(json_keys(body), field) THEN 'absent'
                WHEN value::VARCHAR = 'NaN' THEN 'nan'
                WHEN coalesce(json_type(value), 'NULL') = 'NULL' THEN 'null'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'other'
                ELSE 'number' END AS kind
    FROM valued
    UNION ALL SELECT seq, '', 'malformed' FROM bodies WHERE body IS NULL)
SELECT field, kind, list_contains({HEADER}, field) AS known, count(*) AS messages,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM findings GROUP BY field, kind"""
