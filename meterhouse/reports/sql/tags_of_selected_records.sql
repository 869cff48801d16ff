-- uses: folded_records, visible_tags
SELECT name AS tag_name, value AS tag_value, count(cost) AS selected_records,
       coalesce(sum(cost), 0) AS selected_cost
FROM visible_tags
LEFT JOIN (
    FROM folded_records
    WHERE usage_date >= DATE '2024-01-01' AND meter_category IN ('compute', 'storage')
) USING (record_id)
GROUP BY ALL
