"""DuckDB reference SQL for the catalog queries."""

from reelkin.plans.common_sql import (
    CATALOG,
    COLUMNS,
    DECIMAL_PATTERN,
    LANDED,
    MESSAGES,
    as_id,
    csv,
    format_each,
    deduplicate_by_id,
    select_typed,
)
from reelkin.schema import ATTRIBUTE_COLUMNS

LAND_CATALOG = f"""
WITH {csv("catalog_files")}
SELECT file_path, record_no, {COLUMNS} FROM {select_typed("records")}"""

# Excludes ``payload`` because its serialized form depends on the encoder.
PUBLISH_CATALOG_MESSAGES = f"SELECT 13 AS key_count, {COLUMNS} FROM {CATALOG}"

INFER_CATALOG_TYPES = f"""
WITH {csv("catalog_files")},
kinds AS (
    SELECT unnest([file_path, '*']) AS file_path, column_name,
           CASE WHEN cell IS NULL OR cell = 'NaN' THEN 'missing'
                WHEN NOT contains(cell, '.') AND {as_id("cell")} IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(cell, {DECIMAL_PATTERN}) THEN 'decimal'
                ELSE 'text' END AS kind
    FROM records UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({COLUMNS})))
SELECT file_path, column_name,
       count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'integer') AS integers,
       count(*) FILTER (kind = 'decimal') AS decimals,
       count(*) FILTER (kind = 'text') AS texts,
       CASE WHEN texts > 0 THEN 'string' WHEN integers = count(*) THEN 'long' ELSE 'double' END
           AS inferred_type
FROM kinds GROUP BY file_path, column_name"""

_NORMALIZED_COLUMNS = f"""{as_id("id")} AS id, {format_each("nullif({0}, '') AS {0}", ATTRIBUTE_COLUMNS)}"""
_CHANGED_COLUMNS = format_each(
    "if(o.{0} IS DISTINCT FROM n.{0}, '{0}', NULL)", ATTRIBUTE_COLUMNS
)
CATALOG_EXPORT_CHANGES = f"""
WITH {csv("catalog_files")},
stored AS (SELECT row_no, {_NORMALIZED_COLUMNS} FROM movie_catalog),
exported AS (SELECT file_path, record_no, {_NORMALIZED_COLUMNS} FROM records)
SELECT id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
       o.name AS old_name, n.name AS new_name
FROM {deduplicate_by_id("stored", "row_no")} o
FULL JOIN {deduplicate_by_id("exported", "file_path, record_no")} n USING (id)
WHERE changed_columns IS DISTINCT FROM ''"""

RECOMMENDABLE_COVERAGE = f"""
WITH {MESSAGES},
seen AS (
    SELECT id, 'catalog' AS place FROM {CATALOG}
    UNION ALL SELECT id, 'landed' FROM {LANDED}
    UNION ALL SELECT id, 'topic' FROM messages),
counted AS (
    SELECT id, count(*) FILTER (place = 'catalog') AS catalog_rows,
           count(*) FILTER (place = 'landed') AS landed_copies,
           count(*) FILTER (place = 'topic') AS messages
    FROM seen WHERE id IS NOT NULL GROUP BY id)
SELECT *, CASE WHEN catalog_rows > 0 AND landed_copies > 0 THEN 'recommendable'
               WHEN landed_copies > 0 THEN 'landed_only'
               WHEN catalog_rows > 0 AND messages > 0 THEN 'in_transit'
               WHEN catalog_rows > 0 THEN 'search_only'
               ELSE 'topic_only' END AS status
FROM counted"""
