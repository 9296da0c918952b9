SELECT left(tag, 100) AS metric_key, tag, count(*) AS uses,
       count(*) OVER (PARTITION BY left(tag, 100)) AS merged_tags
FROM diary_tag_uses
GROUP BY tag
QUALIFY merged_tags > 1
