SELECT genre_name, count(*) AS movie_count FROM genre_substrings
GROUP BY ALL
ORDER BY movie_count DESC, genre_name
