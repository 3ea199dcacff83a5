"""The results of the recommendation queries in DuckDB SQL."""

from reelkin.plans.common_sql import (
    CATALOG,
    HITS,
    LANDED,
    MODEL,
    MOST_REQUESTED,
    PICKED_NEIGHBORS,
    PICKS,
    POSTERS,
    best,
    features,
    one_per_id,
    poster_url,
    scores,
    tag_counts,
    words,
)

_CARDS = f"""{POSTERS},
listed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no) AS match_no FROM {CATALOG}),
cards AS (
    SELECT query, rank, coalesce(match_no, 0)::INT AS match_no, key AS neighbor_id,
           coalesce(listed.name, movies.name) AS name, score,
           {poster_url("listed.poster_filename")} AS poster_url
    FROM neighbors JOIN movies ON movies.id = key LEFT JOIN listed ON listed.id = key)"""

RECOMMEND_TITLES = f"""
WITH {MODEL}, {PICKED_NEIGHBORS}, {_CARDS}
SELECT request_id, cards.* EXCLUDE (query)
FROM (SELECT DISTINCT request_id, title FROM title_requests)
JOIN picks USING (title) JOIN cards USING (query)"""

RECOMMEND_TOP_TITLE = f"""
WITH {MODEL}, {MOST_REQUESTED}, neighbors AS {best(scores("most_requested"))}, {_CARDS}
SELECT * EXCLUDE (query) FROM cards"""

RECOMMEND_BY_POSITION = f"""
WITH items AS {LANDED}, {features("items", "seq")},
picks AS (
    SELECT name AS title, min(seq) AS key FROM items
    WHERE name IN (SELECT title FROM title_requests) GROUP BY name)
SELECT title, rank - 1 AS rank, seq, id, name, score
FROM {best(scores("picks"), where="true", k=6)} ranked
JOIN picks ON picks.key = query JOIN items ON seq = ranked.key
WHERE rank > 1"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {MODEL}, {PICKED_NEIGHBORS},
products AS (
    SELECT query AS id, neighbors.key AS neighbor_id, a.term, a.n * b.n AS product, dot
    FROM neighbors JOIN counts a ON a.key = query
    JOIN counts b ON b.key = neighbors.key AND b.term = a.term)
SELECT id, neighbor_id,
       row_number() OVER (PARTITION BY id, neighbor_id ORDER BY product DESC, term)::INT
           AS term_rank,
       term, product, product / dot AS share
FROM products QUALIFY term_rank <= 3"""

RECOMMEND_UNTRAINED_TITLES = f"""
WITH {MODEL},
untrained AS (SELECT id AS key, * FROM {one_per_id(CATALOG, "row_no")} ANTI JOIN movies USING (id)),
untrained_counts AS (SELECT * FROM {tag_counts("untrained")} SEMI JOIN vocabulary USING (term))
SELECT id, rank, name, ranked.key AS neighbor_id, score
FROM {best(scores("untrained", "untrained_counts"), where="true")} ranked
JOIN untrained ON id = query"""

SEARCH_THEN_RECOMMEND = f"""
WITH {MODEL}, {HITS},
picks AS (
    SELECT search_text, arg_min(id, row_no) AS query FROM hits SEMI JOIN movies USING (id)
    WHERE search_text <> '' GROUP BY search_text),
picked AS (SELECT DISTINCT query AS key FROM picks)
SELECT search_text, rank, query AS id, key AS neighbor_id, score
FROM picks JOIN {best(scores("picked"))} USING (query)"""

SEARCH_BY_CONTENT = f"""
WITH {MODEL},
texts AS (SELECT DISTINCT search_text AS key FROM search_requests WHERE search_text IS NOT NULL),
text_counts AS (
    SELECT * FROM {tag_counts("texts", "key", words("key"))} SEMI JOIN vocabulary USING (term))
SELECT query AS search_text, rank, id, name, score
FROM {best(scores("texts", "text_counts"), where="score > 0", k=20)} JOIN movies ON id = key"""

RECOMMEND_FOR_SESSION = f"""
WITH {MODEL}, {PICKS},
asked AS (
    SELECT DISTINCT session_id AS query, picks.query AS key
    FROM title_requests JOIN picks USING (title) WHERE session_id IS NOT NULL),
sessions AS (SELECT query AS key, count(*) AS picks FROM asked GROUP BY query),
sums AS (SELECT query AS key, term, sum(n) AS n FROM asked JOIN counts USING (key) GROUP BY 1, 2),
others AS (SELECT * FROM {scores("sessions", "sums")} ANTI JOIN asked USING (query, key))
SELECT query AS session_id, rank, picks, ranked.key AS neighbor_id, score
FROM {best("others", where="true")} ranked JOIN sessions ON sessions.key = query"""

NEIGHBORS_WITH_POSTERS = f"""
WITH {MODEL}, {PICKS}, {POSTERS},
showable AS (
    SELECT id AS key, poster_filename FROM movies
    WHERE poster_filename IN (SELECT poster_name FROM posters))
SELECT query AS id, rank, key AS neighbor_id, poster_filename, score
FROM {best(scores("picked", keys="showable"))} JOIN showable USING (key)"""
