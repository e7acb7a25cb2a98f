SELECT
    rating_category,
    count(*) AS total,
    ((2000 * total + sum(total) OVER ()) // (2 * sum(total) OVER ())) / 10 AS percentage
FROM facts
GROUP BY rating_category
ORDER BY total DESC, rating_category
