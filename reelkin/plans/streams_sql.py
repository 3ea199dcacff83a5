"""The final results of the streaming queries in DuckDB SQL."""

from reelkin.plans.common_sql import (
    CATALOG,
    COLUMNS,
    MESSAGES,
    MODEL,
    PICKED_NEIGHBORS,
    POSTERS,
    best,
    features,
    one_per_id,
    poster_url,
    scores,
    tag_counts,
    through_csv,
)

_TOPIC_MODEL = (
    f"{MESSAGES}, movies AS {one_per_id('messages', 'seq DESC')}, {features()}"
)

# Without ``batch_label``, which depends on when the job runs.
LAND_MESSAGE_STREAM = f"WITH {MESSAGES} SELECT {COLUMNS} FROM {through_csv('messages')}"

# Without ``seq``, which may be that of any copy.
STREAM_DROP_REPLAYS = f"""
WITH {MESSAGES} SELECT DISTINCT sha256(payload) AS payload_sha256, id, name FROM messages"""

TOPIC_TO_RECOMMENDATIONS = f"""
WITH {MESSAGES},
movies AS (SELECT * REPLACE (nullif(name, '') AS name) FROM {one_per_id("messages", "seq DESC")}),
{features()}, {PICKED_NEIGHBORS}
SELECT title, rank, query AS id, key AS neighbor_id, name AS neighbor_name, score
FROM picks JOIN neighbors USING (query) JOIN movies ON movies.id = key"""

STREAM_RUNNING_TOTAL = (
    f"WITH {MESSAGES} SELECT count(*) AS total_messages FROM messages"
)

STREAM_BATCH_TAIL = f"""
WITH {MESSAGES},
kept AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY seq DESC) <= 5)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY seq)::INT AS position,
       seq, name, genre, rating
FROM kept"""

STREAM_DASHBOARD = f"""
WITH {MESSAGES},
open_batch AS (
    SELECT window_start, count(*) AS batch_messages FROM messages
    GROUP BY window_start ORDER BY window_start DESC LIMIT 1)
SELECT position, seq, name, genre, rating, (SELECT count(*) FROM messages) AS total_messages,
       window_start, batch_messages
FROM ({STREAM_BATCH_TAIL}) JOIN open_batch USING (window_start)"""

STREAM_BATCH_COUNTS = f"""
WITH {MESSAGES}
SELECT window_start,
       strftime(make_timestamp(epoch_us(window_start) + 120000000), 'batch_%Y%m%d_%H%M%S')
           AS batch_label,
       count(body) AS messages, count(*) - count(body) AS malformed,
       sum(count(body)) OVER (ORDER BY window_start)::BIGINT AS running_total
FROM bodies GROUP BY window_start"""

STREAM_LATE_MESSAGES = """
SELECT seq, sent_at,
       max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS high_water,
       epoch_us(high_water) - epoch_us(sent_at) AS late_micros
FROM topic_messages QUALIFY late_micros > 120000000"""

STREAM_PRODUCER_RUNS = """
WITH paused AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (ORDER BY sent_at, seq)) AS pause
    FROM topic_messages),
numbered AS (
    SELECT *, count(*) FILTER (pause > 120000000) OVER (ORDER BY sent_at, seq) AS run FROM paused)
SELECT min(sent_at) AS run_start, max(sent_at) AS run_end, count(*) AS messages,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM numbered GROUP BY run"""

STREAM_UPSERT_CATALOG = f"""
WITH {MESSAGES},
listed AS {one_per_id(CATALOG, "row_no")},
sent AS {one_per_id("messages", "seq DESC")}
SELECT {COLUMNS}, seq AS last_seq, if(id IN (SELECT id FROM listed), 'both', 'topic') AS origin
FROM sent
UNION ALL SELECT {COLUMNS}, NULL, 'catalog' FROM listed ANTI JOIN sent USING (id)"""

STREAM_ENRICH_ARRIVALS = f"""
WITH {MESSAGES}, {POSTERS},
matched AS (
    SELECT seq, id, row_no IS NOT NULL AS in_catalog, coalesce(c.name, m.name) AS name,
           coalesce(c.poster_filename, m.poster_filename) AS poster_filename
    FROM messages m LEFT JOIN {one_per_id(CATALOG, "row_no")} c USING (id))
SELECT *, {poster_url("poster_filename")} AS poster_url FROM matched"""

STREAM_VOCABULARY = f"WITH {_TOPIC_MODEL} SELECT * FROM vocabulary"

STREAM_RECOMMEND_REQUESTS = f"""
WITH {MODEL}, {PICKED_NEIGHBORS}
SELECT request_id, title, query AS id, string_agg(key, ',' ORDER BY rank) AS neighbor_ids
FROM (SELECT DISTINCT request_id, title FROM title_requests)
LEFT JOIN picks USING (title) LEFT JOIN neighbors USING (query)
GROUP BY request_id, title, query"""

STREAM_SCORE_ARRIVALS = f"""
WITH {MODEL}, {MESSAGES},
arrivals AS (SELECT seq AS key, * FROM messages ANTI JOIN movies USING (id) WHERE id IS NOT NULL),
arrival_counts AS (SELECT * FROM {tag_counts("arrivals", "seq")} SEMI JOIN vocabulary USING (term))
SELECT seq, id, ranked.key AS neighbor_id, score
FROM arrivals
LEFT JOIN {best(scores("arrivals", "arrival_counts"), where="true", k=1)} ranked ON query = seq"""
