SELECT
    id, endpoint, times_listed,
    count(lookup_id) AS attempts,
    arg_max(http_status, lookup_id) AS last_http_status
FROM (
    SELECT id, count(*) AS times_listed, unnest(['details', 'credits']) AS endpoint
    FROM entries WHERE id IS NOT NULL GROUP BY id
)
LEFT JOIN responses USING (id, endpoint)
GROUP BY id, endpoint, times_listed
HAVING count(*) FILTER (http_status = 200) = 0
