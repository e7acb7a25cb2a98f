SELECT
    decade,
    count(*) AS movie_count,
    round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating
FROM facts JOIN decades USING (date_id)
GROUP BY ALL
ORDER BY decade
