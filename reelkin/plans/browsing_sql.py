"""DuckDB reference SQL for the browsing queries."""

from reelkin.plans.common_sql import CATALOG, SEARCH_HITS, MOVIES, POSTERS, poster_url

_CARD_TEXTS = """
       coalesce(printf('%.1f/5', rating), 'N/A') AS rating_text,
       coalesce(trunc(minute)::HUGEINT::VARCHAR, 'N/A') AS minute_text,
       coalesce(nullif(genre, ''), 'N/A') AS genre_text,
       coalesce(nullif(date, ''), 'N/A') AS date_text"""

_PAGES = f"""{SEARCH_HITS},
totals AS (
    SELECT search_text, texts.valid, count(row_no) AS total_hits,
           greatest((total_hits + 19) // 20, 1) AS total_pages
    FROM texts LEFT JOIN hits USING (search_text) GROUP BY search_text, texts.valid),
pages AS (
    SELECT DISTINCT request_id, totals.*,
           if(page_no BETWEEN 1 AND total_pages, page_no, 1)::BIGINT AS page
    FROM search_requests r JOIN totals ON totals.search_text = coalesce(r.search_text, ''))"""

BROWSE_CATALOG = f"""
WITH {_PAGES}, {POSTERS}
SELECT request_id, position, page, total_hits, row_no, name,
       {poster_url("poster_filename")} AS poster_url, {_CARD_TEXTS}
FROM pages JOIN hits ON hits.search_text = pages.search_text AND (position + 19) // 20 = page"""

BROWSE_TOP_SEARCH = f"""
WITH {_PAGES}, {POSTERS},
most_searched AS (
    SELECT search_text FROM search_requests WHERE search_text <> ''
    GROUP BY search_text ORDER BY count(DISTINCT request_id) DESC, search_text LIMIT 1)
SELECT position, total_pages, total_hits, row_no, nullif(name, '') AS name,
       {poster_url("poster_filename")} AS poster_url,
       coalesce(nullif(description, ''), 'No description.') AS description_text
FROM totals JOIN hits USING (search_text)
WHERE search_text = coalesce((FROM most_searched), '') AND position <= 20"""

SEARCH_TITLES = (
    f"WITH {SEARCH_HITS} SELECT search_text, row_no, position, id, name FROM hits"
)

SEARCH_TITLES_LITERAL = """
SELECT search_text, count(row_no) AS hits, min(row_no) AS first_row_no,
       first(name ORDER BY row_no) AS first_name
FROM (SELECT DISTINCT coalesce(search_text, '') AS search_text FROM search_requests)
LEFT JOIN movie_catalog ON search_text = '' OR contains(lower(name), lower(search_text))
GROUP BY search_text"""

SEARCH_PAGE_SUMMARY = f"""
WITH {_PAGES}
SELECT request_id, valid, total_hits, total_pages, page,
       if(total_hits > 0, (page - 1) * 20 + 1, NULL) AS first_shown,
       if(total_hits > 0, least(page * 20, total_hits), NULL) AS last_shown
FROM pages"""

PAGINATE_CATALOG = f"""
SELECT row_no, position, (position + 19) // 20 AS page, ((position - 1) % 20 + 1)::INT AS slot,
       (count(*) OVER () + 19) // 20 AS total_pages, id, name
FROM (SELECT *, row_number() OVER (ORDER BY row_no) AS position FROM {CATALOG})"""

MOVIE_DETAILS = f"""
SELECT row_no, nullif(name, '') AS name, nullif(tagline, '') AS tagline, {_CARD_TEXTS},
       nullif(actors, '') AS actors, nullif(studio, '') AS studio, nullif(country, '') AS country,
       coalesce(nullif(description, ''), 'No description.') AS description_text
FROM {CATALOG}"""

LIST_MODEL_TITLES = f"""
WITH {MOVIES}
SELECT row_number() OVER (ORDER BY name, id) AS position, name, id
FROM movies WHERE name IS NOT NULL"""

SHADOWED_TITLES = f"""
WITH {MOVIES}
SELECT id, name, min(id) OVER (PARTITION BY name) AS picked_id,
       count(*) OVER (PARTITION BY name) AS namesakes,
       (SELECT count(DISTINCT request_id) FROM title_requests WHERE title = name) AS requests
FROM movies WHERE name IS NOT NULL QUALIFY id <> picked_id"""
