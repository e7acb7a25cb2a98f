SELECT
    coalesce(m.movie_id, n.movie_id) AS movie_id,
    if(m.movie_id IS NULL, 'added', if(n.movie_id IS NULL, 'removed', 'changed')) AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(
        ',',
        if(n.title IS DISTINCT FROM nullif(m.title, ''), 'title', NULL),
        if(n.original_language IS DISTINCT FROM nullif(m.original_language, ''),
            'original_language', NULL),
        if(n.overview IS DISTINCT FROM nullif(m.overview, ''), 'overview', NULL),
        if(n.popularity IS DISTINCT FROM m.popularity, 'popularity', NULL),
        if(n.vote_average IS DISTINCT FROM m.vote_average, 'vote_average', NULL),
        if(n.vote_count IS DISTINCT FROM m.vote_count, 'vote_count', NULL),
        if(n.release_date IS DISTINCT FROM m.release_date, 'release_date', NULL),
        if(n.genre_ids IS DISTINCT FROM nullif(m.genre_ids, ''), 'genre_ids', NULL),
        if(n.runtime IS DISTINCT FROM m.runtime, 'runtime', NULL),
        if(n.budget IS DISTINCT FROM m.budget, 'budget', NULL),
        if(n.revenue IS DISTINCT FROM m.revenue, 'revenue', NULL),
        if(n.status IS DISTINCT FROM nullif(m.status, ''), 'status', NULL),
        if(n.tagline IS DISTINCT FROM nullif(m.tagline, ''), 'tagline', NULL),
        if(n.director IS DISTINCT FROM nullif(m.director, ''), 'director', NULL)
    ) END AS changed_columns
FROM facts m FULL JOIN first_rows n ON m.movie_id = n.movie_id
WHERE changed_columns IS DISTINCT FROM ''
