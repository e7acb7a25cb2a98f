SELECT
    genre_name,
    release_decade AS decade,
    row_number() OVER (
        PARTITION BY genre_name, decade ORDER BY vote_average DESC, movie_id
    )::INT AS place,
    movie_id, title, vote_average
FROM genre_items
WHERE vote_count > 100 AND vote_average IS NOT NULL AND release_date IS NOT NULL
QUALIFY place <= 10
