SELECT
    movie_id,
    director,
    count(*) OVER earlier AS prior_movies,
    avg(vote_average) OVER earlier AS prior_avg_rating,
    coalesce(sum(greatest(revenue, 0)) OVER earlier, 0)::BIGINT AS prior_revenue,
    (release_date - max(release_date) OVER earlier)::INT AS days_since_previous
FROM facts WHERE director IS NOT NULL AND release_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY director ORDER BY release_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
