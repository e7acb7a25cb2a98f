WITH marked AS (
    SELECT
        *,
        (vote_average, status, budget, revenue) AS tracked,
        tracked IS DISTINCT FROM lag(tracked) OVER timeline AS starts_version
    FROM clean_rows WHERE id IS NOT NULL
    WINDOW timeline AS (PARTITION BY id ORDER BY fetched_at, ingest_seq)
), versioned AS (
    SELECT *, count_if(starts_version) OVER timeline AS version_no FROM marked
    WINDOW timeline AS (PARTITION BY id ORDER BY fetched_at, ingest_seq)
)
SELECT
    id AS movie_id, version_no::BIGINT AS version_no, vote_average, status, budget, revenue,
    make_timestamp(epoch_us(min(fetched_at))) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS times_seen
FROM versioned
GROUP BY id, version_no, vote_average, status, budget, revenue
