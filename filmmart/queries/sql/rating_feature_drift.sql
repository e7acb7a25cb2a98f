WITH sides AS (
    SELECT 1 AS movie, 0 AS plan, * FROM eligible
    UNION ALL BY NAME
    SELECT 0 AS movie, 1 AS plan, * FROM planned_movies
), totals AS (
    SELECT coalesce(sum(movie), 0)::BIGINT AS movie_count, coalesce(sum(plan), 0)::BIGINT AS plan_count
    FROM sides
), numbers AS (
    SELECT
        feature, plan,
        sum(movie) OVER upward AS movies, sum(plan) OVER upward AS plans,
        sum(movie) OVER (PARTITION BY feature ORDER BY value DESC) AS movies_from_here
    FROM (
        SELECT
            movie, plan,
            unnest(['popularity', 'runtime', 'budget', 'vote_count', 'release_year']) AS feature,
            unnest([
                if(NOT isnan(number), number, 0)
                FOR number IN [popularity, runtime, budget, vote_count, release_year]
            ]) AS value
        FROM sides
    )
    WINDOW upward AS (PARTITION BY feature ORDER BY value)
), categories AS (
    SELECT 'original_language' AS feature, sum(movie) AS movies, sum(plan) AS plans
    FROM sides GROUP BY original_language
    UNION ALL
    SELECT 'budget_category', sum(movie), sum(plan) FROM sides GROUP BY budget_category
), drift AS (
    SELECT
        feature,
        max(abs(movies / movie_count - plans / plan_count)) AS distance,
        sum(if(movies = 0 OR movies_from_here = 0, plan, 0)) AS unseen_count
    FROM numbers, totals GROUP BY feature
    UNION ALL
    SELECT
        feature, sum(abs(movies / movie_count - plans / plan_count)) / 2, sum(if(movies = 0, plans, 0))
    FROM categories, totals GROUP BY feature
)
SELECT f.feature, movie_count, plan_count, distance, unseen_count::BIGINT AS unseen_count
FROM unnest([
    'popularity', 'runtime', 'budget', 'vote_count', 'release_year',
    'original_language', 'budget_category'
]) f(feature)
CROSS JOIN totals
LEFT JOIN drift d ON d.feature = f.feature AND movie_count > 0 AND plan_count > 0
