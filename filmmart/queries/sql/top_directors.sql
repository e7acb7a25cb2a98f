SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, director)::INT AS place, *
FROM (
    SELECT
        director,
        count(*) AS movie_count,
        round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating
    FROM facts WHERE vote_count > 50 GROUP BY ALL
)
WHERE director IS NOT NULL AND movie_count >= 2
QUALIFY place <= 10
ORDER BY place
