SELECT
    genre_name,
    coalesce(own_decade, 'All') AS decade,
    coalesce(f.budget_category, 'All') AS budget_category,
    coalesce(f.rating_category, 'All') AS rating_category,
    count(*) AS movie_count,
    favg(vote_average) AS avg_rating,
    sum(greatest(revenue, 0))::BIGINT AS total_revenue
FROM (SELECT *, coalesce(release_decade, 'Unknown') AS own_decade FROM facts) f
JOIN (
    SELECT movie_id, coalesce(genre_name, 'Unknown') AS genre_name
    FROM movies LEFT JOIN genre_items USING (movie_id)
    UNION ALL
    SELECT movie_id, 'All' FROM movies
) USING (movie_id)
GROUP BY genre_name, CUBE (own_decade, f.budget_category, f.rating_category)
