SELECT movie_id, title, vote_average, budget, director, release_date, false AS is_new FROM movies
UNION ALL
SELECT movie_id, title, vote_average, budget, director, release_date, true
FROM first_rows ANTI JOIN movies USING (movie_id)
WHERE too_long = ''
