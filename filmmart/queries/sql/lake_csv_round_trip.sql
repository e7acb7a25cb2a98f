SELECT c.* EXCLUDE (fetched_at, too_long) REPLACE (nullif(r.release_date, '') AS release_date)
FROM clean_rows c JOIN raw_movies r ON c.ingest_seq = r.ingest_seq
