WITH closing AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day FROM raw_movies
    WHERE id IS NOT NULL AND NOT isnan(popularity)
    QUALIFY row_number() OVER (
        PARTITION BY id, fetch_day ORDER BY fetched_at DESC, ingest_seq DESC
    ) = 1
), chart AS (
    SELECT
        fetch_day,
        row_number() OVER (PARTITION BY fetch_day ORDER BY popularity DESC, id)::INT AS place,
        id AS movie_id, title, popularity
    FROM closing
    QUALIFY place <= 20
)
SELECT today.*, yesterday.place AS previous_place
FROM chart today LEFT JOIN chart yesterday
    ON yesterday.movie_id = today.movie_id AND yesterday.fetch_day = today.fetch_day - 1
