WITH members AS (
    SELECT
        vote_average,
        unnest(['original_language', 'release_year', 'budget_category', 'has_votes']) AS baseline,
        unnest([
            original_language, release_year::VARCHAR, budget_category, if(vote_count > 0, 'y', 'n')
        ]) AS member_of
    FROM eligible
), errors AS (
    SELECT
        baseline,
        vote_average,
        vote_average - avg(vote_average) OVER (
            PARTITION BY baseline, member_of
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS miss
    FROM members
    QUALIFY miss IS NOT NULL
)
SELECT
    baseline,
    count(miss) AS movie_count,
    avg(abs(miss)) AS mae,
    1 - avg(miss * miss) / nullif(var_pop(vote_average), 0) AS r2
FROM unnest(['original_language', 'release_year', 'budget_category', 'has_votes']) names(baseline)
LEFT JOIN errors USING (baseline)
GROUP BY ALL
