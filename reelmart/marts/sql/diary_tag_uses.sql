-- One row per use of a tag.
SELECT *
FROM (SELECT *, lower(trim(unnest(string_split(tags, ',')), ' ')) AS tag FROM diary_entries)
WHERE tag <> ''
