SELECT file_name, dump, string_agg(name, ',' ORDER BY name) FILTER (NOT present) AS missing_columns,
       bool_and(present) AS passed
FROM (
    SELECT file_name, dump, name, list_contains(header, name) AS present
    FROM folder_files
    JOIN (VALUES
        ('title.basics',
         'tconst titleType primaryTitle originalTitle isAdult startYear endYear runtimeMinutes genres'),
        ('title.ratings', 'tconst averageRating numVotes'),
        ('title.akas', 'titleId ordering title region language types attributes isOriginalTitle'),
        ('name.basics', 'nconst primaryName birthYear deathYear primaryProfession knownForTitles'),
        ('title.crew', 'tconst directors writers'),
        ('title.episode', 'tconst parentTconst seasonNumber episodeNumber'),
        ('title.principals', 'tconst ordering nconst category job characters')
    ) AS dumps(dump, required) ON starts_with(file_name, dump || '.'),
    unnest(string_split(required, ' ')) AS required_names(name)
)
GROUP BY ALL
