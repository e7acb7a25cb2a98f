SELECT
    movie_id, title, vote_average, popularity, runtime, budget, vote_count, release_year,
    original_language, budget_category
FROM eligible
