SELECT ingest_seq, id, title, 'null_id' AS reason FROM raw_movies WHERE id IS NULL
UNION ALL
SELECT ingest_seq, r.id, r.title, too_long
FROM raw_movies r JOIN first_rows USING (ingest_seq)
WHERE too_long <> ''
