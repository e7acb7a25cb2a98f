SELECT
    'all_rows' AS basis,
    count(*) AS row_count,
    count(director) AS with_director,
    count(*) FILTER (budget > 0 AND revenue > 0) AS with_money,
    count(runtime) AS with_runtime
FROM clean_rows
UNION ALL
SELECT
    'first_rows', count(*), count(director), count(*) FILTER (budget > 0 AND revenue > 0),
    count(runtime)
FROM first_rows
