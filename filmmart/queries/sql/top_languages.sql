SELECT row_number() OVER (ORDER BY movie_count DESC, original_language NULLS LAST)::INT AS place, *
FROM (
    SELECT
        original_language,
        count(*) AS movie_count,
        round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating
    FROM facts GROUP BY ALL
)
QUALIFY place <= 10
ORDER BY place
