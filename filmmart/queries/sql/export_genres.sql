SELECT
    genre_name,
    count(*) AS movie_count,
    round(printf('%.14e', favg(vote_average))::DECIMAL(38, 18), 2)::DOUBLE AS avg_rating,
    round(printf('%.14e', favg(popularity))::DECIMAL(38, 18), 2)::DOUBLE AS avg_popularity
FROM genre_substrings
GROUP BY ALL
ORDER BY movie_count DESC, genre_name
