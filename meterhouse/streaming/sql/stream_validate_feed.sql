-- uses: screened_feed
SELECT batch_id,
       CASE
           WHEN NOT in_range THEN 'skipped'
           WHEN over_limit THEN 'over_limit'
           WHEN tag_problem IS NOT NULL THEN 'bad_tags'
           ELSE 'staged'
       END AS route,
       count(*) AS row_count, sum(cost) AS cost
FROM screened_feed
GROUP BY ALL
