SELECT
    decile,
    count(*) AS movie_count,
    min(budget) AS min_budget,
    max(budget) AS max_budget,
    favg(vote_average) AS avg_rating,
    median(revenue / budget) AS median_roi,
    avg((revenue > budget)::INT) AS profitable_share
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY budget) - 1) // count(*) OVER ())::INT AS decile
    FROM facts WHERE budget > 0 AND revenue > 0
)
GROUP BY ALL
