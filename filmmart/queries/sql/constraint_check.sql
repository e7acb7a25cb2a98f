WITH checked AS (
    SELECT
        'raw_movies' AS table_name, id, title, original_language, status, director, genre_ids,
        release_date <> ''
            AND release_date NOT IN (SELECT full_date::VARCHAR FROM release_dates) AS is_unknown
    FROM raw_movies
    UNION ALL
    SELECT
        'movies', movie_id, title, original_language, status, director, genre_ids,
        date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM release_dates)
    FROM movies
), counts AS (
    SELECT
        t.table_name,
        count(checked.table_name) - count(id) AS null_id,
        count(id) - count(DISTINCT id) AS repeated_id,
        count(*) FILTER (is_unknown) AS unknown_date,
        count(*) FILTER (length(title) > 500) AS title_length,
        count(*) FILTER (length(original_language) > 10) AS original_language_length,
        count(*) FILTER (length(status) > 50) AS status_length,
        count(*) FILTER (length(director) > 200) AS director_length,
        count(*) FILTER (length(genre_ids) > 200) AS genre_ids_length
    FROM (VALUES ('raw_movies'), ('movies')) t(table_name)
    LEFT JOIN checked ON t.table_name = checked.table_name
    GROUP BY ALL
)
SELECT * FROM counts UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE table_name)))
