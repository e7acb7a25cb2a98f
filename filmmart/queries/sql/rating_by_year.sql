SELECT
    release_year,
    round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating,
    count(*) AS total_movies
FROM facts WHERE release_date IS NOT NULL
GROUP BY ALL
ORDER BY release_year DESC
