SELECT
    id, lookup_id, director,
    coalesce(len(director_names), 0)::INT AS director_entries,
    coalesce(len(crew), 0)::INT AS crew_size
FROM (SELECT DISTINCT id FROM credit_responses) LEFT JOIN newest_credits USING (id)
