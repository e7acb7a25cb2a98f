SELECT
    release_decade AS decade,
    genre_name,
    count(*) AS movie_count,
    count(*) / decade_movies AS movie_share,
    fsum(greatest(revenue, 0) / genre_count) AS allocated_revenue,
    rank() OVER (PARTITION BY release_decade ORDER BY count(*) DESC)::INT AS place
FROM genre_items
JOIN (
    SELECT release_decade, count(*) AS decade_movies FROM facts GROUP BY ALL
) USING (release_decade)
GROUP BY release_decade, genre_name, decade_movies
