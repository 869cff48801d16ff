-- uses: folded_records, visible_tags
SELECT (2 - grouping(value))::INTEGER AS depth, name AS tag_name, value AS tag_value,
       sum(cost) AS cost, sum(consumed_quantity) AS quantity,
       count(*) AS records, count(DISTINCT resource) AS instances
FROM folded_records JOIN visible_tags USING (record_id)
GROUP BY name, ROLLUP (value)
UNION ALL
SELECT 0, NULL, NULL, sum(cost), sum(consumed_quantity), count(*), count(DISTINCT resource)
FROM folded_records
