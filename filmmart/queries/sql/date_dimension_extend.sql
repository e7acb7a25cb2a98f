SELECT
    date_id,
    full_date,
    year(full_date)::INT AS release_year,
    month(full_date)::INT AS release_month,
    day(full_date)::INT AS release_day,
    (year(full_date) // 10 * 10) || 's' AS decade,
    is_new
FROM (
    SELECT date_id, full_date, false AS is_new FROM release_dates
    UNION ALL
    SELECT
        (SELECT coalesce(max(date_id), 0) FROM release_dates)
            + row_number() OVER (ORDER BY first_seq),
        full_date,
        true
    FROM seen_dates ANTI JOIN release_dates USING (full_date)
)
