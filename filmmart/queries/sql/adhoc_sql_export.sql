SELECT
    decade,
    month(full_date)::INT AS release_month,
    count(*) AS movie_count,
    sum(revenue)::BIGINT AS total_revenue
FROM movies JOIN release_dates USING (date_id) JOIN decades USING (date_id)
WHERE revenue > 0
GROUP BY ALL
ORDER BY decade, release_month
