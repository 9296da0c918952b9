SELECT nconst, count(*) AS approx_credits, (sum(count(*)) OVER ())::BIGINT AS total_credits
FROM principals
WHERE nconst <> ''
GROUP BY nconst
QUALIFY 1000 * approx_credits >= total_credits
