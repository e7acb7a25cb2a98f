SELECT
    year(release_date)::INT AS release_year,
    count(*) AS movie_count,
    round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating,
    round(printf('%.14e', favg(popularity))::DECIMAL(38, 18), 2)::DOUBLE AS avg_popularity,
    sum(greatest(budget, 0))::BIGINT AS total_budget,
    sum(greatest(revenue, 0))::BIGINT AS total_revenue
FROM facts WHERE release_date >= DATE '1990-01-01'
GROUP BY ALL
ORDER BY release_year
