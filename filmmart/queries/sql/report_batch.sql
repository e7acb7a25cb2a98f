WITH lines(report_name, row_label, measure, leading_key, movie_id) AS (
    SELECT 'top_rated', title, vote_average, NULL, movie_id FROM facts WHERE vote_count > 100
    UNION ALL
    SELECT 'genres', genre_name, count(*), NULL, NULL FROM genre_substrings GROUP BY genre_name
    UNION ALL
    SELECT
        'recent_years', release_year::VARCHAR,
        round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE, release_year, NULL
    FROM facts WHERE release_date IS NOT NULL GROUP BY release_year
    UNION ALL
    SELECT 'budgets', budget_category, count(*), NULL, NULL FROM facts GROUP BY budget_category
    UNION ALL
    SELECT
        'top_roi', title,
        round(printf('%.14e', revenue / budget)::DECIMAL(38, 18), 2)::DOUBLE, NULL, movie_id
    FROM facts WHERE budget > 0 AND revenue > 0
)
SELECT
    report_name,
    row_number() OVER (
        PARTITION BY report_name
        ORDER BY leading_key DESC, measure DESC NULLS FIRST, movie_id, row_label
    )::INT AS place,
    row_label,
    measure
FROM lines
QUALIFY place <= 10 OR report_name = 'genres'
