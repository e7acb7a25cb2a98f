SELECT
    id AS movie_id,
    count(*) AS row_count,
    count(DISTINCT (
        title, original_language, overview, popularity, vote_average, vote_count,
        nullif(date_text, ''), genre_ids, runtime, budget, revenue, status, tagline, director
    )) AS variant_count,
    min(ingest_seq) AS kept_seq,
    first(vote_count ORDER BY ingest_seq) AS kept_vote_count,
    last(vote_count ORDER BY fetched_at, ingest_seq) AS newest_vote_count,
    first(coalesce(budget, 0) ORDER BY ingest_seq) <= 0
        AND coalesce(max(budget), 0) > 0 AS budget_lost
FROM clean_rows
JOIN (SELECT ingest_seq, release_date AS date_text FROM raw_movies) USING (ingest_seq)
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
