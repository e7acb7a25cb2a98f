SELECT
    row_number() OVER (ORDER BY popularity DESC NULLS FIRST, movie_id)::INT AS place,
    movie_id, title, popularity, vote_average, decade
FROM facts JOIN decades USING (date_id)
WHERE decade = '2020s'
QUALIFY place <= 10
ORDER BY place
