WITH points AS (
    SELECT 'rating' AS outcome, budget, vote_average AS value FROM facts WHERE vote_count > 0
    UNION ALL
    SELECT 'revenue', budget, revenue FROM facts WHERE revenue > 0
    UNION ALL
    SELECT 'roi', budget, revenue / nullif(budget, 0) FROM facts WHERE revenue > 0
), ranked AS (
    SELECT
        *,
        (rank() OVER by_budget + count(*) OVER by_budget) / 2 AS budget_rank,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank
    FROM points WHERE budget > 0 AND value IS NOT NULL
    WINDOW
        by_budget AS (PARTITION BY outcome ORDER BY budget),
        by_value AS (PARTITION BY outcome ORDER BY value)
)
SELECT
    outcome,
    count(value) AS movie_count,
    nullif(corr(budget, value), 'nan') AS pearson,
    nullif(corr(budget_rank, value_rank), 'nan') AS spearman
FROM (VALUES ('rating'), ('revenue'), ('roi')) outcomes(outcome) LEFT JOIN ranked USING (outcome)
GROUP BY ALL
