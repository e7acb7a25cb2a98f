SELECT
    movie_id, genre_id, genre_name,
    row_number() OVER (
        PARTITION BY movie_id ORDER BY list_position(items, genre_id::VARCHAR)
    )::INT AS genre_order,
    1 / genre_count AS weight
FROM genre_items
