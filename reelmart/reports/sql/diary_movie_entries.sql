SELECT *
FROM diary_entries
WHERE lower(film_name) = 'the quillmere lantern'
