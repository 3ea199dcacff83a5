"""The results of the evaluation queries in DuckDB SQL."""

from reelkin.plans.common_sql import (
    MODEL,
    MOST_REQUESTED,
    NEIGHBORS,
    OLD_MODEL,
    best,
    scores,
)

NEIGHBOR_CHURN = f"""
WITH {MODEL}, {NEIGHBORS}, {OLD_MODEL},
old_neighbors AS {best(scores("old_keys", "old_counts", "old_keys", "old_counts"))}
SELECT id, id NOT IN (SELECT key FROM old_keys) AS is_new,
       (SELECT count(*) FROM neighbors JOIN old_neighbors USING (query, key) WHERE query = id)::INT
           AS kept,
       (SELECT key FROM old_neighbors WHERE query = id AND rank = 1) AS old_top_id,
       (SELECT key FROM neighbors WHERE query = id AND rank = 1) AS new_top_id
FROM movies"""

RECOMMENDATION_EXPOSURE = f"""
WITH {MODEL}, {NEIGHBORS}
SELECT id, name, count(listing.key) AS times_listed,
       count(*) FILTER (listing.rank = 1) AS times_first,
       count(*) FILTER (listing.score = 0) AS times_filler, count(back.key) AS mutual
FROM movies LEFT JOIN neighbors listing ON listing.key = id
LEFT JOIN neighbors back ON back.query = id AND back.key = listing.query
GROUP BY id, name"""

NEIGHBOR_GENRE_AGREEMENT = f"""
WITH {MODEL}, {NEIGHBORS},
labels AS (
    SELECT DISTINCT id, lower(trim(piece, ' ')) AS label
    FROM (SELECT id, unnest(string_split(genre, ',')) AS piece FROM movies) WHERE label <> '')
SELECT own.label, count(DISTINCT own.id) AS movies, count(key) AS pairs,
       count(other.id) AS agreeing, agreeing / nullif(pairs, 0) AS agreement,
       avg(score) AS mean_score
FROM labels own LEFT JOIN neighbors ON query = own.id
LEFT JOIN labels other ON other.id = key AND other.label = own.label
GROUP BY own.label"""

RECOMMENDATION_PAGERANK = f"""
WITH RECURSIVE {MODEL}, {NEIGHBORS},
edges AS MATERIALIZED (
    SELECT id, coalesce(key, id) AS target, 1 / count(*) OVER (PARTITION BY id) AS share
    FROM movies LEFT JOIN neighbors ON query = id
    UNION ALL SELECT id, id, 0 FROM movies),
walk AS (
    SELECT 0 AS step, id, 1 / count(*) OVER () AS weight FROM movies
    UNION ALL
    SELECT step + 1, target, 0.15 / count(*) OVER () + 0.85 * sum(weight * share)
    FROM walk JOIN edges USING (id) WHERE step < 20 GROUP BY step, target)
SELECT id, weight FROM walk WHERE step = 20"""

RECOMMENDATION_REACH = f"""
WITH RECURSIVE {MODEL}, {NEIGHBORS}, {MOST_REQUESTED},
edges AS MATERIALIZED (SELECT query, key FROM neighbors),
walk (id, hops) USING KEY (id) AS (
    SELECT key, 0 FROM most_requested
    UNION ALL
    SELECT DISTINCT key, hops + 1 FROM walk JOIN edges ON query = id
    WHERE key NOT IN (SELECT id FROM recurring.walk))
SELECT id, hops FROM movies LEFT JOIN walk USING (id) WHERE EXISTS (FROM most_requested)"""
