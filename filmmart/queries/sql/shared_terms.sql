-- The terms that the definitions in this folder share. Only those that one uses are evaluated.
WITH budget_bands(budget_category, budget_from, budget_below) AS (
    VALUES
        ('Low', -1e19, 0), ('Unknown', 0, 1), ('Low', 1, 1e7),
        ('Medium', 1e7, 5e7), ('High', 5e7, 15e7), ('Blockbuster', 15e7, 1e19)
), rating_bands(rating_category, rating_from, rating_below) AS (
    VALUES
        ('Poor', '-inf'::DOUBLE, 5), ('Average', 5, 7),
        ('Good', 7, 8), ('Excellent', 8, 'inf'::DOUBLE)
), facts AS (
    SELECT
        m.*,
        year(release_date)::INT AS release_year,
        month(release_date)::INT AS release_month,
        (year(release_date) // 10 * 10) || 's' AS release_decade,
        budget_category,
        coalesce(rating_category, 'Unknown') AS rating_category
    FROM (
        SELECT * REPLACE (
            if(isnan(popularity), NULL, popularity) AS popularity,
            if(isnan(vote_average), NULL, vote_average) AS vote_average
        )
        FROM movies
    ) m
    JOIN budget_bands ON coalesce(budget, 0) >= budget_from AND coalesce(budget, 0) < budget_below
    LEFT JOIN rating_bands ON vote_average >= rating_from AND vote_average < rating_below
), decades AS (
    SELECT date_id, (year(full_date) // 10 * 10) || 's' AS decade FROM release_dates
), genre_items AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS genre_count
    FROM (
        SELECT *, [trim(item, ' ') FOR item IN string_split(genre_ids, ',')] AS items FROM facts
    )
    JOIN genres ON list_contains(items, genre_id::VARCHAR)
), genre_substrings AS (
    SELECT * FROM facts JOIN genres ON contains(genre_ids, genre_id::VARCHAR)
), eligible AS (
    SELECT * FROM facts
    WHERE vote_average + popularity + runtime + release_year IS NOT NULL
), slice_members AS (
    SELECT slice_id, f.*
    FROM saved_slices s JOIN facts f
        ON (year_from IS NULL OR release_year >= year_from)
        AND (year_to IS NULL OR release_year <= year_to)
        AND (s.original_language IS NULL OR s.original_language = f.original_language)
        AND (s.budget_category IS NULL OR s.budget_category = f.budget_category)
        AND (coalesce(len(any_genres), 0) = 0 OR list_has_any(
            any_genres::VARCHAR[], [trim(item, ' ') FOR item IN string_split(genre_ids, ',')]
        ))
), clean_rows AS (
    SELECT * REPLACE (
        nullif(title, '') AS title,
        nullif(original_language, '') AS original_language,
        nullif(overview, '') AS overview,
        if(isnan(popularity), NULL, popularity) AS popularity,
        if(isnan(vote_average), NULL, vote_average) AS vote_average,
        nullif(genre_ids, '') AS genre_ids,
        nullif(status, '') AS status,
        nullif(tagline, '') AS tagline,
        nullif(director, '') AS director,
        CASE WHEN length(release_date) = 10
            AND try_cast(release_date AS DATE)::VARCHAR = release_date
            THEN try_cast(release_date AS DATE)
        END AS release_date
    ),
    concat_ws(
        ',',
        CASE WHEN length(title) > 500 THEN 'title_length' END,
        CASE WHEN length(original_language) > 10 THEN 'original_language_length' END,
        CASE WHEN length(status) > 50 THEN 'status_length' END,
        CASE WHEN length(director) > 200 THEN 'director_length' END,
        CASE WHEN length(genre_ids) > 200 THEN 'genre_ids_length' END
    ) AS too_long
    FROM raw_movies
), first_rows AS (
    SELECT id AS movie_id, * FROM clean_rows
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1
), newest_rows AS (
    SELECT id AS movie_id, *, count(*) OVER (PARTITION BY id) AS times_seen FROM clean_rows
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ingest_seq DESC) = 1
), seen_dates AS (
    SELECT release_date AS full_date, min(ingest_seq) AS first_seq
    FROM clean_rows WHERE release_date IS NOT NULL GROUP BY ALL
), landed_pages AS (
    SELECT
        *,
        is_good AND page = count_if(is_good) OVER (PARTITION BY crawl_id ORDER BY page) AS is_kept
    FROM (
        SELECT DISTINCT ON (crawl_id, page)
            *, page >= 1 AND http_status = 200 AND results IS NOT NULL AS is_good
        FROM listing_pages
    )
), entries AS (
    SELECT
        crawl_id, page, slot::INT AS slot, fetched_at, is_kept, entry.*,
        coalesce(list_aggregate(entry.genre_ids, 'string_agg', ','), '') AS genre_text,
        row_number() OVER (PARTITION BY crawl_id, is_kept ORDER BY page, slot) AS crawl_seq
    FROM (
        SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS slot
        FROM landed_pages WHERE http_status = 200
    )
), details AS (
    SELECT
        lookup_id, id, fetched_at, http_status, doc IS NOT NULL AS is_usable,
        if(json_type(doc, '$.runtime') LIKE '%BIGINT', try_cast(doc ->> 'runtime' AS INT), NULL)
            AS runtime,
        if(json_type(doc, '$.budget') LIKE '%BIGINT', try_cast(doc ->> 'budget' AS BIGINT), NULL)
            AS budget,
        if(json_type(doc, '$.revenue') LIKE '%BIGINT', try_cast(doc ->> 'revenue' AS BIGINT), NULL)
            AS revenue,
        if(json_type(doc, '$.status') = 'VARCHAR', doc ->> 'status', NULL) AS status,
        if(json_type(doc, '$.tagline') = 'VARCHAR', doc ->> 'tagline', NULL) AS tagline
    FROM (
        SELECT DISTINCT
            *,
            if(http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL)
                AS doc
        FROM detail_responses
    )
), newest_details AS (
    SELECT id, runtime, budget, revenue, status, tagline FROM details
    WHERE is_usable
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY id)
), credits AS (
    SELECT DISTINCT ON (lookup_id)
        *,
        [member.name FOR member IN crew IF member.job = 'Director'] AS director_names,
        director_names[1] AS director
    FROM credit_responses WHERE http_status = 200
), newest_credits AS (
    SELECT id, lookup_id, crew, director_names, director FROM credits
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY id)
), responses AS (
    SELECT 'details' AS endpoint, lookup_id, id, fetched_at, http_status FROM detail_responses
    UNION
    SELECT 'credits', lookup_id, id, fetched_at, http_status FROM credit_responses
), enriched AS (
    SELECT * FROM entries
    LEFT JOIN newest_details USING (id)
    LEFT JOIN newest_credits USING (id)
    WHERE is_kept
)
