SELECT
    movie_id, title, vote_average, vote_count, budget, release_date, budget_category,
    coalesce(rating_category, 'Unknown') AS rating_category,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    times_seen
FROM newest_rows
JOIN budget_bands ON coalesce(budget, 0) >= budget_from AND coalesce(budget, 0) < budget_below
LEFT JOIN rating_bands ON vote_average >= rating_from AND vote_average < rating_below
