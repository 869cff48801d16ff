-- uses: folded_records, visible_tags
SELECT usage_month, department_id, coalesce(value, lower(rtrim(cost_center, ' '))) AS charged_to,
       CASE
           WHEN value IS NOT NULL THEN 'tag'
           WHEN rtrim(cost_center, ' ') <> '' THEN 'account'
           ELSE 'none'
       END AS basis,
       count(*) AS records, sum(cost) AS cost
FROM folded_records
LEFT JOIN (FROM visible_tags WHERE name = 'costcenter' AND value <> '') USING (record_id)
GROUP BY ALL
