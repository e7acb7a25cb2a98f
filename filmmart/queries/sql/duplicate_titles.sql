SELECT
    movie_id, title, release_year,
    min(movie_id) OVER film AS first_movie_id,
    count(*) OVER film AS group_size
FROM facts
WHERE release_year IS NOT NULL AND trim(title, ' ') <> ''
WINDOW film AS (
    PARTITION BY
        release_year, regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g')
)
QUALIFY group_size > 1
