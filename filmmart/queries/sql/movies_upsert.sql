SELECT
    coalesce(m.movie_id, n.movie_id) AS movie_id,
    if(m.movie_id IS NULL, 'inserted', if(n.movie_id IS NULL, 'kept', 'updated')) AS origin,
    coalesce(n.title, m.title) AS title,
    coalesce(n.popularity, m.popularity) AS popularity,
    coalesce(n.vote_average, m.vote_average) AS vote_average,
    coalesce(n.vote_count, m.vote_count) AS vote_count,
    coalesce(n.runtime, m.runtime) AS runtime,
    coalesce(n.budget, m.budget) AS budget,
    coalesce(n.revenue, m.revenue) AS revenue,
    coalesce(n.status, m.status) AS status,
    coalesce(n.director, m.director) AS director,
    coalesce(n.genre_ids, m.genre_ids) AS genre_ids,
    coalesce(n.release_date, m.release_date) AS release_date
FROM movies m FULL JOIN newest_rows n ON m.movie_id = n.movie_id
