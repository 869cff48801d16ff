-- uses: folded_records, visible_tags
SELECT year_month, name AS tag_name, value AS tag_value,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM folded_records JOIN visible_tags USING (record_id)
WHERE name IN ('env', 'team', 'app')
GROUP BY ALL
