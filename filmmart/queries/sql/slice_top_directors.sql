SELECT
    slice_id,
    row_number() OVER (
        PARTITION BY slice_id ORDER BY avg_rating DESC NULLS FIRST, director
    )::INT AS place,
    director, movie_count, avg_rating
FROM (
    SELECT
        slice_id,
        director,
        count(*) AS movie_count,
        round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating
    FROM slice_members WHERE vote_count > 50 GROUP BY ALL
)
WHERE director IS NOT NULL AND movie_count >= 2
QUALIFY place <= 10
