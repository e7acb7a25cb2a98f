SELECT 1 AS statement_no, 'top_rated_movies' AS report_name, least(count(*), 10) AS row_count
FROM facts WHERE vote_count > 100
UNION ALL SELECT 2, 'movies_per_genre', count(DISTINCT genre_name) FROM genre_substrings
UNION ALL SELECT 3, 'rating_by_year', count(DISTINCT release_year) FROM facts
UNION ALL SELECT 4, 'budget_breakdown', count(DISTINCT budget_category) FROM facts
UNION ALL SELECT 5, 'popular_in_decade', least(count(*), 10)
FROM facts JOIN decades USING (date_id) WHERE decade = '2020s'
UNION ALL SELECT 6, 'top_directors', least(count(director), 10)
FROM (SELECT director FROM facts WHERE vote_count > 50 GROUP BY ALL HAVING count(*) >= 2)
UNION ALL SELECT 7, 'rating_share', count(DISTINCT rating_category) FROM facts
UNION ALL SELECT 8, 'top_roi', least(count(*), 10) FROM facts WHERE budget > 0 AND revenue > 0
UNION ALL SELECT 9, 'movies_per_decade', count(DISTINCT decade)
FROM facts JOIN decades USING (date_id)
UNION ALL SELECT 10, 'top_languages', least(count(*), 10)
FROM (SELECT DISTINCT original_language FROM facts)
ORDER BY statement_no
