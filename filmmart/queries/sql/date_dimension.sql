SELECT
    row_number() OVER (ORDER BY first_seq) AS date_id,
    full_date,
    year(full_date)::INT AS release_year,
    month(full_date)::INT AS release_month,
    day(full_date)::INT AS release_day,
    (year(full_date) // 10 * 10) || 's' AS decade
FROM seen_dates
