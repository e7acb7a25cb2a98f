SELECT
    row_count, movie_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE raw_movies)) AS column_names,
    min_rating, max_rating,
    titles[1] AS title_1, titles[2] AS title_2, titles[3] AS title_3,
    titles[4] AS title_4, titles[5] AS title_5
FROM (
    SELECT
        count(*) AS row_count,
        count(DISTINCT id) AS movie_count,
        min(if(isnan(vote_average), NULL, vote_average)) AS min_rating,
        max(if(isnan(vote_average), NULL, vote_average)) AS max_rating,
        list(title ORDER BY ingest_seq) AS titles
    FROM raw_movies
)
