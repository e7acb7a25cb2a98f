SELECT
    c.crawl_id, pages_landed, pages_kept, entries_kept,
    (SELECT count(DISTINCT id) FROM entries WHERE is_kept AND crawl_id = c.crawl_id) AS movies_kept,
    entries_lost,
    CASE
        WHEN pages_kept = pages_landed THEN NULL
        WHEN stop.page IS NULL THEN 'missing'
        WHEN stop.http_status <> 200 THEN 'http_error'
        ELSE 'unreadable'
    END AS stop_reason
FROM (
    SELECT
        crawl_id,
        count(*) AS pages_landed,
        count(*) FILTER (is_kept) AS pages_kept,
        coalesce(sum(len(results)) FILTER (is_kept), 0)::BIGINT AS entries_kept,
        coalesce(sum(len(results)) FILTER (NOT is_kept), 0)::BIGINT AS entries_lost
    FROM landed_pages GROUP BY ALL
) c
LEFT JOIN landed_pages stop ON stop.crawl_id = c.crawl_id AND stop.page = pages_kept + 1
