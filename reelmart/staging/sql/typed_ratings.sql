-- Every accepted row of the ratings dump, repeats included.
WITH cells AS (
    SELECT *, try_cast(regexp_extract(average_rating,
        '^[\s\v\x85\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v\x85\pZ]*$', 1
    ) AS DOUBLE) AS score
    FROM raw_ratings
    WHERE tconst <> '\N'
)
SELECT line_no, dump_date, tconst,
       CASE WHEN score BETWEEN 0 AND 10 THEN score END AS average_rating,
       try_cast(regexp_extract(num_votes, '^[\s\v\x85\pZ]*([0-9]+)[\s\v\x85\pZ]*$', 1) AS INTEGER) AS num_votes
FROM cells
