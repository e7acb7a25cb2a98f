SELECT
    movie_id, nullif(title, '') AS title, nullif(original_language, '') AS original_language,
    popularity, vote_average, vote_count, runtime, budget, revenue,
    nullif(director, '') AS director,
    release_date, release_year, release_month, budget_category, rating_category,
    nullif(status, '') AS status, nullif(tagline, '') AS tagline, nullif(overview, '') AS overview,
    decade
FROM facts LEFT JOIN decades USING (date_id)
