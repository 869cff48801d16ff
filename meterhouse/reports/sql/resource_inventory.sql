-- uses: folded_records
SELECT resource AS instance_id, string_split(resource, '/')[-1] AS resource_name,
       CASE WHEN resource LIKE '/subscriptions/%' THEN split_part(resource, '/', 7) ELSE '' END
           AS provider,
       min(usage_date) AS first_seen, max(usage_date) AS last_seen,
       count(DISTINCT usage_date) AS active_days, count(*) AS records, sum(cost) AS cost
FROM folded_records
WHERE resource <> ''
GROUP BY resource
