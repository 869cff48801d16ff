SELECT org_level, org_id, name AS current_name, usage_date AS last_seen
FROM (
    SELECT usage_date, unnest(['department', 'account', 'subscription']) AS org_level,
           unnest([department_id::VARCHAR, account_id::VARCHAR, subscription_guid]) AS org_id,
           lower(rtrim(unnest([department_name, account_name, subscription_name]), ' ')) AS name
    FROM (FROM usage_records UNION ALL BY NAME FROM usage_feed)
)
WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY org_level, org_id ORDER BY usage_date DESC, name) = 1
