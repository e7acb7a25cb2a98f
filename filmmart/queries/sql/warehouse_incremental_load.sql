WITH merged AS (
    SELECT
        movie_id,
        coalesce(n.title, f.title) AS title,
        coalesce(n.original_language, f.original_language) AS original_language,
        coalesce(n.overview, f.overview) AS overview,
        coalesce(n.popularity, f.popularity) AS popularity,
        coalesce(n.vote_average, f.vote_average) AS vote_average,
        coalesce(n.vote_count, f.vote_count) AS vote_count,
        coalesce(n.release_date, f.release_date) AS release_date,
        coalesce(n.genre_ids, f.genre_ids) AS genre_ids,
        coalesce(n.runtime, f.runtime) AS runtime,
        coalesce(n.budget, f.budget) AS budget,
        coalesce(n.revenue, f.revenue) AS revenue,
        coalesce(n.status, f.status) AS status,
        coalesce(n.tagline, f.tagline) AS tagline,
        coalesce(n.director, f.director) AS director,
        f.date_id AS stored_id,
        coalesce(n.release_date, f.release_date) IS NOT DISTINCT FROM f.release_date
            AND (f.date_id IS NULL OR f.date_id IN (SELECT date_id FROM release_dates)) AS keeps_id
    FROM facts f FULL JOIN (SELECT * FROM newest_rows WHERE too_long = '') n USING (movie_id)
), date_keys AS (
    SELECT full_date, min(date_id) AS date_id FROM release_dates GROUP BY ALL
    UNION ALL
    SELECT
        full_date,
        (SELECT coalesce(max(date_id), 0) FROM release_dates)
            + row_number() OVER (ORDER BY first_seq)
    FROM seen_dates ANTI JOIN release_dates USING (full_date)
)
SELECT
    movie_id, title, original_language, overview, popularity, vote_average, vote_count, runtime,
    budget, revenue, status, tagline, director, genre_ids,
    if(keeps_id, stored_id, date_id) AS date_id,
    release_date,
    year(release_date)::INT AS release_year,
    month(release_date)::INT AS release_month,
    budget_category,
    coalesce(rating_category, 'Unknown') AS rating_category
FROM merged
LEFT JOIN date_keys ON full_date = release_date
JOIN budget_bands ON coalesce(budget, 0) >= budget_from AND coalesce(budget, 0) < budget_below
LEFT JOIN rating_bands ON vote_average >= rating_from AND vote_average < rating_below
