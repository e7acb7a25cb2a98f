SELECT
    movie_id, title, budget, revenue, revenue - budget AS profit,
    round(printf('%.14e', revenue / budget)::DECIMAL(38, 18), 2)::DOUBLE AS roi,
    budget_category, vote_average, release_year
FROM facts WHERE budget > 0 AND revenue > 0
ORDER BY revenue DESC, movie_id
