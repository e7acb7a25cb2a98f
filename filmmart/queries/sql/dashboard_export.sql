SELECT 'movies' AS dataset_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'genres', count(DISTINCT genre_name) FROM genre_substrings
UNION ALL SELECT 'yearly_trends', count(DISTINCT release_year) FROM facts WHERE release_year >= 1990
UNION ALL SELECT 'budget_revenue', count(*) FROM facts WHERE budget > 0 AND revenue > 0
UNION ALL SELECT 'directors', least(count(DISTINCT director), 30) FROM facts
UNION ALL SELECT 'rating_budget_matrix', count(DISTINCT (rating_category, budget_category))
FROM facts
