-- uses: folded_records, visible_tags
WITH members AS (
    SELECT 'record' AS key_name, [record_id] AS key FROM usage_records
    UNION ALL
    SELECT 'record_tag', [record_id, name] FROM folded_tags
    UNION ALL
    SELECT 'meter', [concat_ws(':', meter_category, meter_subcategory, meter_name)]
    FROM folded_records GROUP BY meter_category, meter_subcategory, meter_name
    UNION ALL
    SELECT 'org', [concat_ws(':', department_id, account_id, subscription_guid, resource_group)]
    FROM folded_records GROUP BY department_id, account_id, subscription_guid, resource_group
    UNION ALL
    SELECT 'tag', [name || ':' || value] FROM visible_tags GROUP BY name, value
)
SELECT key_name, coalesce(sum(holders), 0)::BIGINT AS members, count(holders) AS distinct_keys,
       count(*) FILTER (holders > 1) AS repeated_keys
FROM unnest(['record', 'record_tag', 'meter', 'org', 'tag']) AS names(key_name)
LEFT JOIN (SELECT key_name, key, count(*) AS holders FROM members GROUP BY ALL) USING (key_name)
GROUP BY ALL
