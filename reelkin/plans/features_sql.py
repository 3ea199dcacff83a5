"""DuckDB reference SQL for the feature queries."""

from reelkin.plans.common_sql import (
    GENRE_TAGS,
    MODEL,
    MOVIES,
    OLD_MODEL,
    STOP_WORDS_SUBQUERY,
    TAGS,
    words,
)

MOVIE_TAGS = f"""
WITH {MOVIES},
tagged AS (
    SELECT id, {TAGS} AS tags, len({words("description")}) AS word_count,
           len({GENRE_TAGS}) AS genre_count
    FROM movies, {STOP_WORDS_SUBQUERY})
SELECT id, position, tag,
       CASE WHEN position <= word_count THEN 'description'
            WHEN position <= word_count + genre_count THEN 'genre' ELSE 'theme' END AS source
FROM (SELECT *, generate_subscripts(tags, 1)::INT AS position, unnest(tags) AS tag FROM tagged)"""

FIT_VOCABULARY = f"WITH {MODEL} SELECT * FROM vocabulary"

COUNT_VECTORS = f"""
WITH {MODEL}
SELECT key AS id, term_index, term, n AS term_count FROM counts JOIN vocabulary USING (term)"""

VECTOR_NORMS = f"""
WITH {MODEL}
SELECT id, name, sum(t.n)::BIGINT AS tags, coalesce(sum(c.n), 0)::BIGINT AS kept_tags,
       count(c.n) AS terms, coalesce(sum(c.n * c.n), 0)::BIGINT AS squared_norm,
       sqrt(squared_norm) AS norm
FROM tags t LEFT JOIN counts c USING (key, term) JOIN movies ON id = key GROUP BY id, name"""

VOCABULARY_DRIFT = f"""
WITH {MODEL}, {OLD_MODEL}
SELECT term,
       CASE WHEN o.term IS NULL THEN 'entered' WHEN n.term IS NULL THEN 'left' ELSE 'stayed' END
           AS change,
       o.term_index AS old_index, n.term_index AS new_index,
       o.occurrences AS old_occurrences, n.occurrences AS new_occurrences
FROM old_vocabulary o FULL JOIN vocabulary n USING (term)"""
