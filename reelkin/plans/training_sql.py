"""The results of the training queries in DuckDB SQL."""

from reelkin.plans.catalog_sql import LAND_CATALOG
from reelkin.plans.common_sql import (
    BATCH_RECORDS,
    MODEL,
    MOVIES,
    NEIGHBORS,
    OLD_MODEL,
    best,
    earlier_model,
    features,
    scores,
    tag_counts,
    typed,
)
from reelkin.plans.posters_sql import UPLOADS

BATCH_MODEL = f"""{BATCH_RECORDS},
items AS (
    SELECT *, row_number() OVER (ORDER BY file_path, record_no) AS item_no FROM {typed("records")}),
{features("items", "item_no")}"""

TRAIN_SIMILARITY_MODEL = f"""
WITH {MODEL}, {NEIGHBORS}
SELECT id, rank, name, key AS neighbor_id, score FROM neighbors JOIN movies ON id = query"""

TRAIN_FROM_BATCH_FILES = f"""
WITH {BATCH_MODEL}
SELECT query AS item_no, rank - 1 AS rank, own.id, own.name, key AS neighbor_no,
       other.id AS neighbor_id, score
FROM {best(scores("keys"), where="true", k=6)}
JOIN items own ON own.item_no = query JOIN items other ON other.item_no = key
WHERE rank > 1"""

SETUP_AND_TRAIN = f"""
WITH {BATCH_MODEL}, {UPLOADS}
SELECT 'catalog' AS artifact, count(*) AS row_count FROM ({LAND_CATALOG})
UNION ALL SELECT 'posters', count(*) FROM uploads
UNION ALL SELECT 'items', count(*) FROM items
UNION ALL SELECT 'vocabulary', count(*) FROM vocabulary
UNION ALL SELECT 'counts', count(*) FROM counts
UNION ALL SELECT 'neighbors', count(*) * least(5, count(*) - 1) FROM items"""

UPDATE_STORED_MODEL = f"""
WITH {OLD_MODEL}, {MOVIES},
keys AS (SELECT id AS key FROM movies),
counts AS (SELECT * FROM {tag_counts("movies")} SEMI JOIN old_vocabulary USING (term)),
stored AS {best(scores("old_keys", "old_counts", "old_keys", "old_counts"))}, {NEIGHBORS}
SELECT query AS id, neighbors.rank, key AS neighbor_id, neighbors.score,
       stored.rank IS NULL AS entered
FROM neighbors LEFT JOIN stored USING (query, key)"""

_VERSIONS = " UNION ALL ".join(
    f"""(
    WITH {earlier_model(4 - version, "")}
    SELECT {version} AS version, '{status}' AS status, (SELECT count(*) FROM movies) AS movies,
           (SELECT count(*) FROM vocabulary) AS terms, (SELECT count(*) FROM counts) AS counts)"""
    for version, status in enumerate(("pinned", "expired", "expired", "current"), 1)
)
# Without ``stored_bytes``, which depends on the files' encoding.
EXPIRE_MODEL_VERSIONS = f"SELECT * FROM ({_VERSIONS}) WHERE movies > 0"
