SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
    count(*) AS row_count,
    count(DISTINCT id) AS movie_count,
    count(director) AS with_director,
    count(*) FILTER (budget > 0 AND revenue > 0) AS with_money,
    count(runtime) AS with_runtime
FROM clean_rows
GROUP BY ALL
