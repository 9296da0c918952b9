SELECT tconst, average_rating, num_votes
FROM typed_ratings
QUALIFY line_no = min(line_no) OVER (PARTITION BY tconst)
