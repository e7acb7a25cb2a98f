SELECT
    endpoint,
    time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(fetched_at)))
        - to_minutes(minutes_back) AS window_start,
    count(*) AS response_count,
    count(*) FILTER (http_status <> 200) AS failed_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    failed_count / response_count AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM responses)
GROUP BY endpoint, window_start
