-- The standard analysis of the catalogue, and a starting point for scripts of your own.
--
-- Tables: fact_movies, dim_date, dim_genre. A name comment says under which name a result is kept.
-- Rankings cut to ten rows first and number them afterwards, so no ranking sorts the whole table.
-- Ratings are averaged in thousandths, whose sums don't drift with the order of the rows.

-- name: top_rated_movies
-- A few enthusiastic votes don't make a best movie, hence the floor.
WITH best AS (
    SELECT movie_id, title, vote_average, vote_count, release_year, director
    FROM fact_movies
    WHERE vote_count > 100
    ORDER BY vote_average DESC NULLS FIRST, movie_id
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY vote_average DESC NULLS FIRST, movie_id) AS place, *
FROM best
ORDER BY place;

-- name: movies_per_genre
-- A code counts wherever it stands in the text. Each distinct text is cut into the stretches that
-- could be a code, so the genres are found by an equi-join.
WITH texts AS (
    SELECT genre_ids, count(*) AS movies FROM fact_movies GROUP BY ALL
), stretches AS (
    SELECT movies, explode(array_distinct(flatten(transform(
        regexp_extract_all(genre_ids, '(?=(-?[0-9]{1,19}))'),
        tail -> transform(sequence(1, length(tail)), size -> left(tail, size))
    )))) AS code
    FROM texts
)
SELECT genre_name, sum(movies) AS movie_count
FROM stretches JOIN dim_genre ON code = string(genre_id)
GROUP BY ALL
ORDER BY movie_count DESC, genre_name;

-- name: rating_by_year
SELECT
    release_year,
    round_half_away(avg(vote_average * 1000) / 1000, 2) AS avg_rating,
    count(*) AS total_movies
FROM fact_movies
WHERE release_date IS NOT NULL
GROUP BY ALL
ORDER BY release_year DESC;

-- name: budget_breakdown
SELECT
    budget_category,
    count(*) AS movie_count,
    round_half_away(avg(vote_average * 1000) / 1000, 2) AS avg_rating,
    bigint(round_half_away(avg(CAST(revenue AS DECIMAL(28, 9))), 0)) AS avg_revenue
FROM fact_movies
GROUP BY ALL
ORDER BY movie_count DESC, budget_category;

-- name: popular_in_decade
WITH most_popular AS (
    SELECT movie_id, title, popularity, vote_average, decade
    FROM fact_movies JOIN dim_date USING (date_id)
    WHERE decade = '2020s'
    ORDER BY popularity DESC NULLS FIRST, movie_id
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY popularity DESC NULLS FIRST, movie_id) AS place, *
FROM most_popular
ORDER BY place;

-- name: top_directors
WITH records AS (
    SELECT
        director,
        count(*) AS movie_count,
        round_half_away(avg(vote_average * 1000) / 1000, 2) AS avg_rating
    FROM fact_movies
    WHERE director IS NOT NULL AND vote_count > 50
    GROUP BY ALL
), best AS (
    SELECT * FROM records
    WHERE movie_count >= 2
    ORDER BY avg_rating DESC NULLS FIRST, director
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, director) AS place, *
FROM best
ORDER BY place;

-- name: rating_share
WITH bands AS (
    SELECT rating_category, count(*) AS total FROM fact_movies GROUP BY ALL
)
SELECT *, round_half_away(100 * total / sum(total) OVER (), 1) AS percentage
FROM bands
ORDER BY total DESC, rating_category;

-- name: top_roi
-- The return is the gross multiple of the budget, so 1 means breaking even.
WITH best AS (
    SELECT
        movie_id, title, budget, revenue,
        revenue - budget AS profit,
        round_half_away(revenue / budget, 2) AS roi
    FROM fact_movies
    WHERE budget > 0 AND revenue > 0
    ORDER BY roi DESC, movie_id
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY roi DESC, movie_id) AS place, *
FROM best
ORDER BY place;

-- name: movies_per_decade
SELECT
    decade,
    count(*) AS movie_count,
    round_half_away(avg(vote_average * 1000) / 1000, 2) AS avg_rating
FROM fact_movies JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY decade;

-- name: top_languages
WITH languages AS (
    SELECT
        original_language,
        count(*) AS movie_count,
        round_half_away(avg(vote_average * 1000) / 1000, 2) AS avg_rating
    FROM fact_movies
    GROUP BY ALL
), most_common AS (
    SELECT * FROM languages ORDER BY movie_count DESC, original_language NULLS LAST LIMIT 10
)
SELECT row_number() OVER (ORDER BY movie_count DESC, original_language NULLS LAST) AS place, *
FROM most_common
ORDER BY place;
