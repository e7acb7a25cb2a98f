SELECT
    lookup_id, id,
    if(http_status <> 200, 'http_error', if(is_usable, 'ok', 'unreadable')) AS outcome,
    runtime, budget, revenue, status, tagline
FROM details
