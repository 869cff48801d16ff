-- uses: folded_records, visible_tags
SELECT subscription_guid, usage_month, name AS tag_name, count(*) AS records, sum(cost) AS cost,
       count(*) FILTER (value IS NULL) AS uncovered_records,
       coalesce(sum(cost) FILTER (value IS NULL), 0) AS uncovered_cost,
       count(value) / count(*) AS coverage
FROM (SELECT *, unnest(['env', 'team', 'owner', 'costcenter']) AS name FROM folded_records)
LEFT JOIN (FROM visible_tags WHERE value <> '') USING (record_id, name)
GROUP BY ALL
