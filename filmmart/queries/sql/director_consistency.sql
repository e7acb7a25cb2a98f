SELECT
    director,
    count(*) AS movie_count,
    favg(vote_average) AS avg_rating,
    min(vote_average) AS min_rating,
    stddev_samp(vote_average) AS rating_stddev,
    avg((vote_average >= 7)::INT) AS good_share,
    list_max([
        length(run) FOR run IN string_split(
            string_agg(if(vote_average >= 7, '+', '-'), '' ORDER BY release_date, movie_id),
            '-'
        )
    ]) AS longest_good_run
FROM facts
WHERE director IS NOT NULL AND vote_count > 50 AND vote_average IS NOT NULL
GROUP BY director
HAVING movie_count >= 2
