SELECT lookup_id, d.id, runtime, budget, revenue, director
FROM details d JOIN credits c USING (lookup_id)
WHERE d.http_status = 200 AND abs(epoch_us(d.fetched_at) - epoch_us(c.fetched_at)) <= 600e6
