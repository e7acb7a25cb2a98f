WITH firsts AS (
    SELECT * FROM enriched
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawl_id, page, slot) = 1
), loaded AS (
    SELECT
        id AS movie_id, nullif(title, '') AS title,
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        runtime, budget, revenue, nullif(director, '') AS director,
        CASE WHEN length(release_date) = 10
            AND try_cast(release_date AS DATE)::VARCHAR = release_date
            THEN try_cast(release_date AS DATE)
        END AS release_date
    FROM firsts
    WHERE (
        length(title) > 500 OR length(original_language) > 10 OR length(status) > 50
        OR length(director) > 200 OR length(genre_text) > 200
    ) IS NOT TRUE
)
SELECT
    loaded.*,
    budget_category,
    coalesce(rating_category, 'Unknown') AS rating_category,
    (year(release_date) // 10 * 10) || 's' AS decade
FROM loaded
JOIN budget_bands ON coalesce(budget, 0) >= budget_from AND coalesce(budget, 0) < budget_below
LEFT JOIN rating_bands ON vote_average >= rating_from AND vote_average < rating_below
