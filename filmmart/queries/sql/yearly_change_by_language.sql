WITH years AS (
    SELECT
        original_language,
        unnest(generate_series(min(release_year), max(release_year)))::INT AS release_year
    FROM facts WHERE original_language IS NOT NULL GROUP BY original_language
), figures AS (
    SELECT
        y.original_language,
        y.release_year,
        count(*) FILTER (f.release_year = y.release_year) AS movie_count,
        favg(vote_average) FILTER (f.release_year = y.release_year) AS avg_rating,
        favg(vote_average) AS avg_rating_5y
    FROM years y LEFT JOIN facts f
        ON f.original_language = y.original_language
        AND f.release_year BETWEEN y.release_year - 4 AND y.release_year
    GROUP BY ALL
)
SELECT
    original_language, release_year, movie_count,
    movie_count - lag(movie_count) OVER so_far AS count_change,
    (sum(movie_count) OVER so_far)::BIGINT AS running_count,
    avg_rating, avg_rating_5y
FROM figures
WINDOW so_far AS (PARTITION BY original_language ORDER BY release_year)
