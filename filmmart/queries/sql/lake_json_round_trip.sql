SELECT
    crawl_id, page, slot, id, title, overview,
    if(isnan(vote_average), NULL, vote_average) AS vote_average,
    release_date,
    len(genre_ids)::INT AS genre_count,
    if(genre_ids IS NULL, NULL, genre_text) AS genre_ids
FROM entries
