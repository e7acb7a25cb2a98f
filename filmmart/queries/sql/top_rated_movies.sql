SELECT
    row_number() OVER (ORDER BY vote_average DESC NULLS FIRST, movie_id)::INT AS place,
    movie_id, title, vote_average, vote_count, release_year, director
FROM facts WHERE vote_count > 100
QUALIFY place <= 10
ORDER BY place
