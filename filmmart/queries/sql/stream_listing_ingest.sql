SELECT crawl_id, page, slot, id, title, director
FROM entries LEFT JOIN newest_credits USING (id)
WHERE is_kept
