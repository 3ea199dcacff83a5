"""DuckDB fragments shared by the SQL statements of the queries.

They favor plainness over speed: every pair is scored and every window is global.
"""

from collections.abc import Iterable

from reelkin.schema import ATTRIBUTE_COLUMNS, DECIMAL_COLUMNS, MOVIE_COLUMNS

DECIMAL = r"' *([+-]?[0-9]+)(\.[0-9]+)? *'"
COLUMNS = ", ".join(MOVIE_COLUMNS)
HEADER = repr(list(MOVIE_COLUMNS))


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Fill ``template`` with every name in turn."""
    return separator.join(template.format(name) for name in names)


def as_id(text: str) -> str:
    """Read an id."""
    whole = f"TRY_CAST(regexp_extract({text}, {DECIMAL}, 1) AS BIGINT)"
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL}) THEN {whole} END"


def as_decimal(text: str) -> str:
    """Read a decimal number."""
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL}) THEN TRY_CAST({text} AS DOUBLE) END"


def typed(rows: str) -> str:
    """Select rows with id, minute and rating as numbers."""
    decimals = f"{as_decimal('minute')} AS minute, {as_decimal('rating')} AS rating"
    return f"(SELECT * REPLACE ({as_id('id')} AS id, {decimals}) FROM {rows})"


def through_csv(rows: str) -> str:
    """Select typed movies as they come back from CSV, with empty text as null."""
    texts = [name for name in ATTRIBUTE_COLUMNS if name not in DECIMAL_COLUMNS]
    replaced = each("nullif({0}, '') AS {0}", texts)
    return f"(SELECT * REPLACE ({replaced}) FROM {rows})"


def one_per_id(rows: str, order: str) -> str:
    """Select each non-null id's first row in the given order."""
    first = f"row_number() OVER (PARTITION BY id ORDER BY {order}) = 1"
    return f"(SELECT * FROM {rows} WHERE id IS NOT NULL QUALIFY {first})"


def csv(files: str) -> str:
    """Define ``csv_rows``, ``headed`` (the files with the right header) and their ``records``."""
    columns = ", ".join(
        f"cells[{at}] AS {name}" for at, name in enumerate(MOVIE_COLUMNS, 1)
    )
    return rf"""
csv_lines AS (
    SELECT file_path, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM (SELECT file_path,
                 regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n]|\r[^"\n])+') AS lines FROM {files})),
csv_rows AS (
    SELECT file_path, record_no,
           [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS cells
    FROM csv_lines),
headed AS (SELECT file_path FROM csv_rows WHERE record_no = 0 AND cells = {HEADER}),
records AS (
    SELECT file_path, record_no, len(cells) AS cell_count, {columns}
    FROM csv_rows JOIN headed USING (file_path) WHERE record_no > 0)"""


def words(text: str) -> str:
    """List the words of a text that are not stop words; ``stop`` must be in the FROM clause."""
    found = f"regexp_extract_all(lower(coalesce({text}, '')), '[a-z0-9_]+')"
    return f"[word FOR word IN {found} IF NOT list_contains(stop.words, word)]"


STOP = "(SELECT coalesce(list(word), []) AS words FROM stop_words) AS stop"
GENRE_TAGS = "string_split(coalesce(genre, ''), ' ')"
THEME_TAGS = "string_split(coalesce(theme, ''), ' ')"
TAGS = f"{words('description')} || {GENRE_TAGS} || {THEME_TAGS}"


def tag_counts(items: str, key: str = "id", tags: str = TAGS) -> str:
    """Select ``key``, ``term`` and its count ``n``."""
    listed = f"SELECT {key} AS key, unnest({tags}) AS term FROM {items}, {STOP}"
    return f"(SELECT key, term, count(*) AS n FROM ({listed}) GROUP BY ALL)"


def features(items: str = "movies", key: str = "id", prefix: str = "") -> str:
    """Define ``keys``, the ``vocabulary`` and the ``counts`` of its terms."""
    return f"""
{prefix}keys AS (SELECT {key} AS key FROM {items}),
{prefix}tags AS {tag_counts(items, key)},
{prefix}vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY sum(n) DESC, term) - 1)::INT AS term_index,
           sum(n)::BIGINT AS occurrences, count(*) AS movies
    FROM {prefix}tags GROUP BY term HAVING count(*) >= 2 QUALIFY term_index < 5000),
{prefix}counts AS (SELECT * FROM {prefix}tags SEMI JOIN {prefix}vocabulary USING (term))"""


def scores(
    queries: str,
    query_counts: str = "counts",
    keys: str = "keys",
    counts: str = "counts",
) -> str:
    """Select ``query``, ``key``, ``dot`` and ``score`` for every query with every key."""
    return f"""(
    SELECT q.key AS query, c.key, coalesce(dot, 0) AS dot,
           coalesce(dot / nullif(sqrt(q_norm.squared * c_norm.squared), 0), 0) AS score
    FROM {queries} q CROSS JOIN {keys} c
    LEFT JOIN (SELECT a.key AS a, b.key AS b, sum(a.n * b.n)::DOUBLE AS dot
               FROM {query_counts} a JOIN {counts} b USING (term)
               WHERE a.key IN (SELECT key FROM {queries}) GROUP BY ALL) ON a = q.key AND b = c.key
    LEFT JOIN (SELECT key, sum(n * n)::DOUBLE AS squared FROM {query_counts} GROUP BY key) q_norm
           ON q_norm.key = q.key
    LEFT JOIN (SELECT key, sum(n * n)::DOUBLE AS squared FROM {counts} GROUP BY key) c_norm
           ON c_norm.key = c.key)"""


def best(
    scored: str, where: str = "query <> key", k: int = 5, by: str = "score"
) -> str:
    """Select each query's ``k`` best scores with their ``rank``."""
    rank = f"row_number() OVER (PARTITION BY query ORDER BY {by} DESC, key)::INT"
    return f"(SELECT *, {rank} AS rank FROM {scored} WHERE {where} QUALIFY rank <= {k})"


def earlier_model(days: int, prefix: str) -> str:
    """Define ``movies`` and features of the rows that landed ``days`` or more before the last."""
    day = "epoch_us(landed_at) // 86400000000"
    rows = (
        f"(FROM {LANDED} WHERE {day} + {days} <= (SELECT max({day}) FROM landed_rows))"
    )
    movies = f"{prefix}movies"
    return (
        f"{movies} AS {one_per_id(rows, 'seq DESC')}, {features(movies, prefix=prefix)}"
    )


def poster_url(name: str) -> str:
    """Link to a poster or the placeholder; ``posters`` must be defined."""
    available = f"{name} IN (SELECT poster_name FROM posters)"
    return f"CASE WHEN {available} THEN '/movies/posters/' || {name} ELSE 'placeholder' END"


BATCH_RECORDS = csv("(SELECT * FROM batch_files WHERE ends_with(file_path, '.csv'))")
CATALOG = typed("movie_catalog")
LANDED = typed("landed_rows")
MOVIES = f"movies AS {one_per_id(LANDED, 'seq DESC')}"
MODEL = f"{MOVIES}, {features()}"
NEIGHBORS = f"neighbors AS {best(scores('keys'))}"

OLD_MODEL = earlier_model(1, "old_")

PICKS = """
picks AS (
    SELECT name AS title, min(id) AS query FROM movies
    WHERE name IN (SELECT title FROM title_requests) GROUP BY name),
picked AS (SELECT query AS key FROM picks)"""
PICKED_NEIGHBORS = f"{PICKS}, neighbors AS {best(scores('picked'))}"
MOST_REQUESTED = f"""{PICKS},
most_requested AS (
    SELECT query AS key FROM picks JOIN title_requests USING (title)
    GROUP BY title, query ORDER BY count(DISTINCT request_id) DESC, title LIMIT 1)"""

POSTERS = """
posters AS (
    SELECT string_split(object_name, '/')[-1] AS poster_name, * FROM bucket_objects
    WHERE starts_with(object_name, 'posters/') AND ends_with(object_name, '.jpg'))"""

HITS = f"""
texts AS (
    SELECT search_text, try(regexp_matches('', search_text, 'i')) IS NOT NULL AS valid
    FROM (SELECT DISTINCT coalesce(search_text, '') AS search_text FROM search_requests)),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY search_text ORDER BY row_no) AS position
    FROM texts, {CATALOG}
    WHERE search_text = '' OR (valid AND regexp_matches(name, if(valid, search_text, ''), 'i')))"""

_FIELD = (
    "if(json_extract(body, '$.{0}')::VARCHAR = 'NaN', NULL, body ->> '$.{0}') AS {0}"
)
MESSAGES = f"""
decoded AS MATERIALIZED (SELECT *, try(decode(payload)) AS text FROM topic_messages),
bodies AS (
    SELECT *, if(try(json_type(text)) = 'OBJECT', text, NULL) AS body,
           to_timestamp(epoch_us(sent_at) // 120000000 * 120) AS window_start
    FROM decoded),
fields AS (SELECT *, {each(_FIELD, MOVIE_COLUMNS)} FROM bodies WHERE body IS NOT NULL),
messages AS {typed("fields")}"""
