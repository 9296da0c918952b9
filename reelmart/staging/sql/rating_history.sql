WITH states AS (
    SELECT * FROM typed_ratings QUALIFY line_no = min(line_no) OVER (PARTITION BY tconst, dump_date)
), changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY tconst ORDER BY dump_date)
    QUALIFY row_number() OVER in_time = 1
         OR average_rating IS DISTINCT FROM lag(average_rating) OVER in_time
         OR num_votes IS DISTINCT FROM lag(num_votes) OVER in_time
)
SELECT tconst, dump_date AS valid_from, lead(dump_date) OVER (PARTITION BY tconst ORDER BY dump_date) AS valid_to,
       average_rating, num_votes
FROM changes
