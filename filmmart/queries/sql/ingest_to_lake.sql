SELECT
    crawl_id, page, slot, id, title, original_language, overview, popularity, vote_average,
    vote_count, release_date, genre_text AS genre_ids,
    runtime, budget, revenue, status, tagline, director
FROM enriched
