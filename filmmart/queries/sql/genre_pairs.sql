WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY genre_name) AS genre_movies FROM genre_items
)
SELECT
    a.genre_name AS genre_a,
    b.genre_name AS genre_b,
    count(*) AS movie_count,
    count(*) * (SELECT count(*) FROM movies) / (a.genre_movies * b.genre_movies) AS lift,
    favg(a.vote_average) AS avg_rating
FROM counted a JOIN counted b ON a.movie_id = b.movie_id AND a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name, a.genre_movies, b.genre_movies
