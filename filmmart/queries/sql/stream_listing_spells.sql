WITH marked AS (
    SELECT
        id, ingest_seq, popularity, make_timestamp(epoch_us(fetched_at)) AS seen,
        seen - INTERVAL 48 HOURS > lag(seen) OVER (PARTITION BY id ORDER BY seen, ingest_seq)
            AS after_gap
    FROM clean_rows WHERE id IS NOT NULL
)
SELECT
    id AS movie_id,
    min(seen) AS first_seen,
    max(seen) AS last_seen,
    count(*) AS times_seen,
    max(popularity) AS peak_popularity
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY seen) AS spell FROM marked
)
GROUP BY id, spell
