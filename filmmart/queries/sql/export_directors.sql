SELECT
    director,
    count(*) AS movie_count,
    round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating,
    round(printf('%.14e', favg(popularity))::DECIMAL(38, 18), 2)::DOUBLE AS avg_popularity
FROM facts WHERE director IS NOT NULL
GROUP BY ALL
ORDER BY avg_rating DESC NULLS FIRST, director
LIMIT 30
