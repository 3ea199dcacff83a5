"""DuckDB reference SQL for the poster queries."""

from reelkin.plans.common_sql import POSTERS, poster_url

UPLOADS = """
uploads AS (
    SELECT 'posters/' || file_path AS object_name, octet_length(body) AS size_bytes,
           md5(body) AS etag
    FROM poster_files WHERE NOT contains(file_path, '/') AND ends_with(file_path, '.jpg'))"""

INGEST_POSTERS = f"""
WITH {UPLOADS}
SELECT object_name, coalesce(u.size_bytes, o.size_bytes) AS size_bytes,
       coalesce(u.etag, o.etag) AS etag,
       CASE WHEN u.etag IS NULL THEN 'kept' WHEN o.etag IS NULL THEN 'added'
            WHEN u.etag = o.etag THEN 'same' ELSE 'replaced' END AS action
FROM bucket_objects o FULL JOIN uploads u USING (object_name)"""

AVAILABLE_POSTERS = f"""
WITH {POSTERS}
SELECT poster_name, count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes,
       bool_or(object_name = 'posters/' || poster_name) AS top_level,
       (SELECT count(*) FROM movie_catalog WHERE poster_filename = poster_name) AS catalog_rows
FROM posters GROUP BY poster_name"""

CATALOG_POSTER_LINKS = f"""
WITH {POSTERS},
linked AS (SELECT *, {poster_url("poster_filename")} AS poster_url FROM movie_catalog)
SELECT row_no, poster_filename, poster_url <> 'placeholder' AS has_poster, poster_url,
       CASE WHEN has_poster AND 'posters/' || poster_filename IN (SELECT object_name FROM posters)
                THEN 'ok'
            WHEN has_poster THEN 'nested_only'
            WHEN coalesce(poster_filename, '') = '' THEN 'unnamed'
            ELSE 'missing' END AS status
FROM linked"""
