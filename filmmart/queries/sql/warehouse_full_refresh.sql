SELECT
    movie_id, title, original_language, overview, popularity, vote_average, vote_count, runtime,
    budget, revenue, status, tagline, director, genre_ids, date_id, release_date,
    year(release_date)::INT AS release_year,
    month(release_date)::INT AS release_month,
    budget_category,
    coalesce(rating_category, 'Unknown') AS rating_category
FROM first_rows
LEFT JOIN (
    SELECT full_date, row_number() OVER (ORDER BY first_seq) AS date_id FROM seen_dates
) ON full_date = release_date
JOIN budget_bands ON coalesce(budget, 0) >= budget_from AND coalesce(budget, 0) < budget_below
LEFT JOIN rating_bands ON vote_average >= rating_from AND vote_average < rating_below
WHERE too_long = ''
