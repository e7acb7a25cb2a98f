SELECT
    crawl_id, crawl_seq, id, crawl_seq <= 400 AS within_quota,
    if(within_quota, runtime, NULL) AS runtime,
    if(within_quota, budget, NULL) AS budget,
    if(within_quota, revenue, NULL) AS revenue,
    if(within_quota, status, NULL) AS status,
    if(within_quota, tagline, NULL) AS tagline,
    if(within_quota, director, NULL) AS director
FROM enriched
