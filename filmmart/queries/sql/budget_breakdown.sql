SELECT
    budget_category,
    count(*) AS movie_count,
    round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating,
    round(printf('%.14e', avg(revenue))::DECIMAL(38, 18), 0)::BIGINT AS avg_revenue
FROM facts
GROUP BY ALL
ORDER BY movie_count DESC, budget_category
