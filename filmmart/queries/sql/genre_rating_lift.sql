SELECT
    genre_name,
    count(*) FILTER (has_genre) AS movie_count,
    favg(vote_average) FILTER (has_genre) AS avg_rating,
    favg(vote_average) FILTER (NOT has_genre) AS avg_other,
    nullif(corr(has_genre::INT, vote_average), 'nan') AS correlation
FROM (
    SELECT r.genre_name, r.vote_average, i.movie_id IS NOT NULL AS has_genre
    FROM (
        SELECT movie_id, vote_average, unnest((SELECT list(genre_name) FROM genres)) AS genre_name
        FROM facts WHERE vote_count > 0 AND vote_average IS NOT NULL
    ) r
    LEFT JOIN genre_items i ON i.movie_id = r.movie_id AND i.genre_name = r.genre_name
)
GROUP BY genre_name
HAVING movie_count > 0
