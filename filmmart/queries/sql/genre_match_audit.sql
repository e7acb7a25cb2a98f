SELECT *, substring_count - item_count AS false_matches
FROM (
    SELECT
        genre_id, genre_name,
        (SELECT count(*) FROM genre_substrings WHERE genre_id = g.genre_id) AS substring_count,
        (SELECT count(*) FROM genre_items WHERE genre_id = g.genre_id) AS item_count
    FROM genres g
)
