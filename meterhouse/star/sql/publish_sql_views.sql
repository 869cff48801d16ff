-- uses: named_records, visible_tags
SELECT subscription_guid, subscription_name, string_split(resource, '/')[-1] AS resource_name,
       value AS team, count(*) AS records, sum(cost) AS cost
FROM named_records JOIN visible_tags USING (record_id)
WHERE name = 'team'
GROUP BY ALL
