SELECT movie_id, decade, budget, revenue, roi, if(ln(roi) < q1, 'low', 'high') AS direction
FROM (
    SELECT
        movie_id, coalesce(release_decade, 'Unknown') AS decade, budget, revenue,
        revenue / budget AS roi,
        quantile_cont(ln(roi), 0.25) OVER (PARTITION BY decade) AS q1,
        quantile_cont(ln(roi), 0.75) OVER (PARTITION BY decade) AS q3
    FROM facts WHERE budget > 0 AND revenue > 0
)
WHERE ln(roi) NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
