SELECT crawl_id, page, slot, e.id, lookup_id, budget, revenue
FROM entries e ASOF LEFT JOIN (
    SELECT * FROM details
    WHERE is_usable
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY id, fetched_at)
) d ON e.id = d.id AND e.fetched_at >= d.fetched_at
