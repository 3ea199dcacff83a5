"""The results of the exact similarity queries in DuckDB SQL."""

from reelkin.plans.common_sql import MODEL, MOST_REQUESTED, best, scores

SIMILAR_PAIRS = f"""
WITH {MODEL}
SELECT query AS id_a, key AS id_b, dot::BIGINT AS dot, score
FROM {scores("keys")} WHERE query < key AND score >= 0.5"""

SIMILAR_MOVIE_GROUPS = f"""
WITH RECURSIVE {MODEL},
links AS MATERIALIZED (SELECT query, key FROM {scores("keys")} WHERE score >= 0.8),
reached AS (
    SELECT id, id AS other FROM movies
    UNION SELECT id, key FROM reached JOIN links ON query = other)
SELECT id, name, min(other) AS group_id, count(*) AS group_size
FROM reached JOIN movies USING (id) GROUP BY id, name"""

SCORE_AGAINST_TITLE = f"""
WITH {MODEL}, {MOST_REQUESTED}
SELECT id, name, query AS query_id, score, row_number() OVER (ORDER BY score DESC, id) AS rank
FROM {scores("most_requested")} JOIN movies ON id = key"""

MEAN_SIMILARITY = f"""
WITH {MODEL}
SELECT id, name, avg(score) FILTER (query <> key) AS mean_score
FROM {scores("keys")} JOIN movies ON id = query GROUP BY id, name"""

IDF_WEIGHTED_NEIGHBORS = f"""
WITH {MODEL},
weights AS (
    SELECT key, term, n * ln(((SELECT count(*) FROM keys) + 1) / (vocabulary.movies + 1)) AS n
    FROM counts JOIN vocabulary USING (term))
SELECT query AS id, rank, key AS neighbor_id, score
FROM {best(scores("keys", "weights", counts="weights"), by="round(score, 9)")}"""
