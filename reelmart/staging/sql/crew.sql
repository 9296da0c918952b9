SELECT tconst, nullif(directors, '\N') AS directors, nullif(writers, '\N') AS writers
FROM raw_crew
WHERE tconst <> '\N'
QUALIFY line_no = min(line_no) OVER (PARTITION BY tconst)
