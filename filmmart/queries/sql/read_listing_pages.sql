SELECT crawl_id, crawl_seq, page, id, title, popularity, release_date, genre_text AS genre_ids
FROM entries WHERE is_kept
