SELECT
    slice_id,
    count(movie_id) AS movie_count,
    count(DISTINCT director) AS director_count,
    favg(vote_average) AS avg_rating,
    sum(greatest(revenue, 0))::BIGINT AS total_revenue
FROM saved_slices LEFT JOIN slice_members USING (slice_id)
GROUP BY ALL
